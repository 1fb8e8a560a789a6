"""Best-fit packing of documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most one entry per length. A configuration says how many pieces of each
length share a sequence. The linear program that covers the histogram with as
few configurations as possible is solved by multiplicative weights: each round
prices configurations by a knapsack dynamic program over the weighted lengths
and lowers the weight of the lengths that they cover. The solution is rounded
down to whole sequences; what is left goes best-fit, longest first.

Where documents have an order, each configuration is spread over all of it,
pieces of equal length are dealt out in it, and sequences are numbered by the
mean position of their pieces.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.running import running_total
from tastemap.llm.tokens import shared_encoder, tokenizer_file
from tastemap.operators.ids import dense_index
from tastemap.session import materialize

ROUNDS = 150
LEARNING_RATE = 0.5
#: Configurations priced within this share of the best one are used together.
PRICE_SLACK = 0.1

#: Stretches of an order that configurations are spread over.
STRETCHES = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it to pieces.

    A document longer than ``capacity`` becomes full pieces after a first one
    that takes the remainder; all others stay whole. A null text counts as
    empty. Repeated rows and null ids are kept as rows of their own. ``order``
    names a column of whole numbers that pieces keep as ``position``.
    """
    path, end = tokenizer_file(tokenizer), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(path)
        for batch in batches:
            rows = []
            for doc, text, *position in zip(*[batch[c] for c in batch.columns]):
                ids = encoder.encode(text) + end
                size, start, piece = len(ids) // 4, 0, 0
                doc = None if pd.isna(doc) else int(doc)
                while start < size:
                    length = size % capacity or capacity if start == 0 else capacity
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc, piece, start, length, crc, *position))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    columns, schema = [F.col("doc_id").cast("long"), F.col("text")], PIECES
    if order:
        names, schema = [*names, "position"], PIECES + ", position long"
        columns.append(F.col(order).cast("long").alias("position"))
    return docs.select(*columns).mapInPandas(cut, schema)


def _price(weights: np.ndarray, capacity: int) -> np.ndarray:
    """For each free room, the length to add next in the most valuable filling (0: none)."""
    value, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        filled = weights[1 : room + 1] + value[room - 1 :: -1]
        best = int(filled.argmax())
        if filled[best] > value[room - 1]:
            value[room], pick[room] = filled[best], best + 1
        else:
            value[room], pick[room] = value[room - 1], pick[room - 1]
    return pick


def _fill(pick: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """One configuration per length: that length and the best filling beside it."""
    out = np.zeros((len(lengths), capacity + 1), np.int32)
    rows = np.arange(len(lengths))
    out[rows, lengths] = 1
    room = capacity - lengths
    while (add := pick[room]).any():
        np.add.at(out, (rows[add > 0], add[add > 0]), 1)
        room = room - add
    return out


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations {length: pieces} and how many sequences use each.

    Together they hold exactly the pieces of ``histogram``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [({capacity: 1}, int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    lengths = np.nonzero(left)[0]
    if len(lengths):
        need = left[lengths].astype(float)
        least = float((lengths * need).sum() / capacity)
        covered, used = np.zeros(len(lengths)), {}
        for _ in range(ROUNDS):
            weight = np.maximum(np.exp(LEARNING_RATE * (covered.min() - covered)), 1e-9)
            value = np.full(capacity + 1, -1.0)
            value[lengths] = weight * lengths / capacity
            found = _fill(_price(value, capacity), lengths, capacity)[:, lengths]
            worth = found @ value[lengths]
            share = np.where(worth >= (1 - PRICE_SLACK) * worth.max(), need * weight, 0)
            share *= least / share.sum()
            covered += (share @ found) / need
            for row in np.nonzero(share)[0]:
                key = found[row].tobytes()
                used[key] = used.get(key, 0.0) + share[row] / ROUNDS
        for key, amount in sorted(used.items(), key=lambda x: (-x[1], x[0])):
            each = np.frombuffer(key, np.int32)
            within = each > 0
            times = min(int(amount), int((left[lengths[within]] // each[within]).min()))
            if times:
                left[lengths] -= times * each
                plan.append(({int(a): int(b) for a, b in zip(lengths, each) if b}, times))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Pack what remains, longest first, each piece where the least room stays.

    Sequences with the same content are handled as one entry with a count.
    """
    open_: list[dict[tuple, int]] = [{} for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for room in range(length, capacity):
            while count and open_[room]:
                content, times = open_[room].popitem()
                fits = min(room // length, count)
                taken = min(times, count // fits)
                if taken < times:
                    open_[room][content] = times - taken
                new = (*content, (length, fits))
                bucket = open_[room - fits * length]
                bucket[new] = bucket.get(new, 0) + taken
                count -= taken * fits
        if count:
            fits = capacity // length
            for each, times in ((fits, count // fits), (count % fits, 1)):
                if each and times:
                    bucket = open_[capacity - each * length]
                    bucket[((length, each),)] = bucket.get(((length, each),), 0) + times
    return [(dict(content), times) for same in open_ for content, times in same.items()]


def _spread(
    plan: list[tuple[dict[int, int], int]], stretches: int
) -> Iterator[tuple[dict[int, int], int]]:
    """The plan in stretches, each with an equal share of every configuration."""
    times = np.array([n for _, n in plan], float)
    # Rare configurations start at different places, or one stretch would get them all.
    shift = np.arange(len(plan)) * ((5**0.5 - 1) / 2) % 1
    done = np.zeros(len(plan), np.int64)
    for i in range(1, stretches + 1):
        upto = np.floor(times * i / stretches + shift).astype(np.int64)
        for at in np.nonzero(upto > done)[0]:
            yield plan[at][0], int(upto[at] - done[at])
        done = upto


def pack(pieces: DataFrame, capacity: int = 1024, order: str | None = None) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has ``length`` between 1 and ``capacity`` and any other columns;
    all of them are kept. Sequences follow the column ``order``, if one is named.
    An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    counts = pieces.groupBy("length").count().collect()  # one row per length at most
    starts, each, first, at = (array("q") for _ in range(4))
    taken = dict.fromkeys(range(capacity + 1), 0)
    sequence = 0
    plan = plan_sequences({r["length"]: r["count"] for r in counts}, capacity)
    for content, times in _spread(plan, STRETCHES) if order else plan:
        offset = 0
        for length, copies in content.items():
            starts.append((length << 48) + taken[length])
            each.append(copies)
            first.append(sequence)
            at.append(offset)
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    by_start = np.argsort(np.array(starts, np.int64))
    # Bounded by the number of configurations; sent once instead of with every task.
    slots = pieces.sparkSession.sparkContext.broadcast(
        [np.array(x, np.int64)[by_start] for x in (starts, each, first, at)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, each, first, at = slots.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            key = (length << 48) + rank
            slot = np.searchsorted(starts, key, side="right") - 1
            within = key - starts[slot]
            batch["sequence_id"] = first[slot] + within // each[slot]
            batch["offset"] = at[slot] + within % each[slot] * length
            yield batch

    keys = [c for c in pieces.columns if c != "length"]
    if order:
        keys.sort(key=lambda c: c != order)
        ranked = dense_index(pieces, ["length", *keys], "_rank", as_int=False)
        shorter = np.cumsum([0, *[taken[n] for n in range(capacity)]]).tolist()
        ranked = ranked.withColumn(
            "_rank", F.col("_rank") - F.get(F.lit(shorter), F.col("length").cast("int")))
    else:
        ranked = running_total(pieces, "length", keys, F.lit(1), "_rank")
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    packed = ranked.mapInPandas(place, schema)
    if not order:
        return packed
    packed = materialize(packed)
    means = packed.groupBy("sequence_id").agg(F.avg(order).alias("_mean"))
    numbers = dense_index(means, ["_mean", "sequence_id"], "_number", as_int=False)
    return (
        packed.join(numbers.drop("_mean"), "sequence_id")
        .withColumn("sequence_id", F.col("_number")).select(*packed.columns)
    )


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """Encode documents, cut the long ones and pack all pieces into sequences.

    Sequences follow the column ``order`` of the documents, if one is named.
    """
    pieces = token_pieces(docs, capacity, end_id, tokenizer, order)
    packed = pack(pieces, capacity, "position" if order else None)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
