"""Cosines of many titles with a whole catalogue, without a table of shared terms.

Queried titles and catalogue titles meet in blocks. A task adds up all terms that
two blocks share, so a pair of titles appears only with its whole score. What is
shuffled grows with the number of blocks that meet, not with the pairs, and a term
of every title burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Titles of one block, and queried titles of one block.
TITLES = 1 << 16
QUERIES = 1 << 14
#: Scores that a task holds at once.
AT_ONCE = 1 << 22
#: The best score of so many neighbouring titles is looked at first.
STRIDE = 64

PACKED = "block long, ids array<string>, terms array<string>, codes binary, places binary, weights binary"


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block: its ids in order, its terms, and (code, place, weight) by term."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        places, ids = pd.factorize(rows["productId"], sort=True)
        codes, terms = pd.factorize(rows["term"])
        order = np.lexsort((places, codes))
        return pd.DataFrame({
            "block": rows["block"].iloc[:1], "ids": [list(ids)], "terms": [list(terms)],
            "codes": [codes[order].astype(np.int32).tobytes()],
            "places": [places[order].astype(np.int32).tobytes()],
            "weights": [rows["weight"].to_numpy(np.float64)[order].tobytes()]})

    block = F.pmod(F.xxhash64("productId"), F.lit(blocks)).alias("block")
    return vectors.select(block, "productId", "term", "weight").groupBy("block").applyInPandas(pack, PACKED)


def best_places(scores: np.ndarray, n: int, floor: float) -> np.ndarray:
    """Flat places of the n best scores of each row from ``floor`` on, ties by column."""
    rows, width = scores.shape
    least = np.full(rows, floor)
    if width // STRIDE >= n:
        tops = scores[:, : width - width % STRIDE].reshape(rows, -1, STRIDE).max(axis=2)
        least = np.maximum(np.partition(tops, -n, axis=1)[:, -n] - 1e-9, floor)
    flat = np.flatnonzero(scores >= least[:, None])
    row = flat // width
    order = np.lexsort((flat, -np.round(scores.reshape(-1)[flat], 9), row))
    return flat[order[np.arange(len(flat)) - np.searchsorted(row, row) < n]]


def _score(n: int | None, shared_terms: bool):
    """A function from meetings of two blocks to the scores of their pairs."""

    def meet(row: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        def numbers(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name].as_py(), kind)

        asked, ids = row["q_ids"].values, row["ids"].values
        places, weights = numbers("places", np.int32), numbers("weights", np.float64)
        ends = np.searchsorted(numbers("codes", np.int32), np.arange(len(row["terms"].values) + 1))
        shared = pc.fill_null(pc.index_in(row["q_terms"].values, value_set=row["terms"].values), -1).to_numpy()
        own = pc.fill_null(pc.index_in(asked, value_set=ids), -1).to_numpy()
        codes, at = shared[numbers("q_codes", np.int32)], numbers("q_places", np.int32)
        order = np.argsort(at, kind="stable")
        order = order[codes[order] >= 0]
        codes, at, factors = codes[order], at[order], numbers("q_weights", np.float64)[order]
        size = max(1, AT_ONCE // len(ids))
        for start in range(0, len(asked), size):
            scores = np.zeros((min(size, len(asked) - start), len(ids)))
            counts = np.zeros(scores.shape if shared_terms else 0, np.int32)
            for i in range(*np.searchsorted(at, [start, start + size])):
                term = slice(ends[codes[i]], ends[codes[i] + 1])
                scores[at[i] - start][places[term]] += factors[i] * weights[term]
                if shared_terms:
                    counts[at[i] - start][places[term]] += 1
            mine = own[start : start + size]
            scores[np.flatnonzero(mine >= 0), mine[mine >= 0]] = 0
            found = np.flatnonzero(scores > 0) if n is None else best_places(
                scores, n, np.finfo(float).tiny)
            columns = {
                "queryProductId": asked.take(pa.array(found // len(ids) + start)),
                "productId": ids.take(pa.array(found % len(ids))), "cosine": pa.array(scores.reshape(-1)[found])}
            if shared_terms:
                columns["shared_terms"] = pa.array(counts.reshape(-1)[found].astype(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from meet({name: batch[name][i] for name in batch.schema.names})

    return score


def meetings(queries: DataFrame, vectors: DataFrame, block: int | None = None) -> DataFrame:
    """One row for each two blocks of queried titles (columns ``q_...``) and of all titles.

    Blocks hold ``block`` titles if given, on both sides: larger blocks of queries mean
    fewer copies of long vectors.
    """
    titles, asked = (x.select("productId").distinct().count() for x in (vectors, queries))
    title_blocks = max(1, -(-titles // (block or TITLES)))
    # Few titles still keep all cores busy.
    spread = -(-4 * vectors.sparkSession.sparkContext.defaultParallelism // title_blocks)
    query_blocks = max(1, -(-asked // (block or QUERIES)), min(spread, asked // STRIDE))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    tasks, pair = min(query_blocks * title_blocks, 1 << 14), ["q_block", "block"]
    left = _packed(queries, query_blocks)
    left = left.toDF(*[f"q_{name}" for name in left.columns]).withColumn("block", every(title_blocks))
    right = _packed(vectors, title_blocks).withColumn("q_block", every(query_blocks))
    # Blocks are far larger than their number suggests, so they are never broadcast.
    return left.repartition(tasks, *pair).hint("merge").join(right.repartition(tasks, *pair), pair)


def block_scores(
    queries: DataFrame, vectors: DataFrame, n: int | None = None, shared_terms: bool = False,
    block: int | None = None,
) -> DataFrame:
    """(queryProductId, productId, cosine) of all pairs that share a term.

    ``queries`` and ``vectors`` have (productId, term, weight) with positive weights.
    With ``n``, only the n best of each block of titles are given, ties by productId.
    With ``shared_terms``, a column of that name counts them. ``block`` is as for ``meetings``.
    """
    counted = ", shared_terms long" if shared_terms else ""
    return meetings(queries, vectors, block).mapInArrow(
        _score(n, shared_terms), f"queryProductId string, productId string, cosine double{counted}")
