"""Near-duplicate documents by Order MinHash and banded alignment.

A text is its sequence of five-word shingles, repeated ones told apart by their
occurrence number. A sketch keeps the smallest shingles under one hash function
in their order in the text, so that it reacts to moved text as well as to
changed words. Texts with a common sketch are candidates. An alignment of the shingles
of both, each at its first place, confirms them: the words in matched shingles must
make up the threshold's share of the longer text. A changed word thus counts once,
though it spoils five shingles.
Exact copies are one text from the start. Linked texts form a group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components
from tastemap.llm.shingles import WordHasher, label_repeats, mix, portions, shingles
from tastemap.session import materialize, written

WORDS = 5
SIMILARITY = 0.8
#: Texts whose common shingles are a smaller share of all are not compared. Evenly
#: spread changes of a tenth of the words leave 0.4.
SHARED = 0.35
#: Texts that share 0.4 of their shingles have one of so many sketches of ``KEPT``
#: shingles in common with a probability of 80 %, those that share 0.6 with 99.7 %.
SKETCHES = 24
KEPT = 3
#: Texts of a bucket that are compared at once.
BLOCK = 1024


def order_sketches(values: np.ndarray, limits: np.ndarray, sketches: int) -> np.ndarray:
    """Per text, one hash for each function: its smallest shingles in text order."""
    sizes = np.diff(limits)
    some = np.flatnonzero(sizes)
    starts, sizes = limits[some], sizes[some]
    out = np.zeros((len(some), sketches), np.uint64)
    owner = np.repeat(np.arange(len(some)), sizes)
    for i in range(sketches):
        v = mix(values, i + 1)
        # Shingles above a bound that leaves each text enough of them can't be picked.
        bound = np.where(sizes > 64, (24.0 / sizes * 2.0**64), 2.0**64 - 2048).astype(np.uint64)
        low = np.flatnonzero(v <= bound[owner])
        order = low[np.lexsort((v[low], owner[low]))]
        counts = np.bincount(owner[low], minlength=len(some))
        ends = np.cumsum(counts)
        picks = np.full((len(some), KEPT), -1, np.int64)
        for j in range(KEPT):
            has = counts > j
            picks[has, j] = order[(ends - counts)[has] + j]
        picks.sort(axis=1)
        sketch = np.full(len(some), i, np.uint64)
        for j in range(KEPT):
            value = np.where(picks[:, j] < 0, np.uint64(0), v[picks[:, j]])
            sketch = mix(sketch * np.uint64(3) + value)
        out[:, i] = sketch
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Share of the longer text's words that lie in shingles of the best alignment.

    ``a`` and ``b`` are sequences of distinct shingles. Only matches inside the band
    that the threshold leaves open are used. As a shingle occurs once in a
    sequence, the alignment is a longest increasing run.
    """
    if not len(a) or not len(b):
        return 0.0
    words = max(len(a), len(b)) + WORDS - 1
    _, at, to = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at - to) <= (1 - threshold) * words + 1e-6
    order = np.argsort(at[near])
    at, to = at[near][order], to[near][order]
    if not (np.diff(to) > 0).all():
        run = _longest_run(to.tolist())
        at, to = at[run], to[run]
    if not _enough(len(to), len(a) + len(b)):
        return 0.0
    return (WORDS + np.minimum(np.minimum(np.diff(at), np.diff(to)), WORDS).sum()) / words


def _enough(shared, sizes):
    """Whether texts of so many shingles together share enough of them."""
    return (shared > 0) & (shared * (1 + SHARED) >= SHARED * sizes - 0.01)


def _longest_run(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    ends, places, before = [], [], []
    for i, value in enumerate(values):
        at = bisect_left(ends, value)
        ends[at : at + 1], places[at : at + 1] = [value], [i]
        before.append(places[at - 1] if at else -1)
    run, i = [], places[-1]
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def _sketch_texts(texts: DataFrame) -> DataFrame:
    """(text_id, keys) of the texts with a word in ``texts`` (text_id, text)."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["text_id"].to_numpy()
            for start, end in portions(texts):
                values, limits = shingles(*hasher.words(texts[start:end]), WORDS)
                values = label_repeats(values, limits)
                some = np.flatnonzero(np.diff(limits))
                if len(some):
                    keys = order_sketches(values, limits, SKETCHES).view(np.int64)
                    yield pd.DataFrame({"text_id": ids[start:end][some], "keys": list(keys)})

    return texts.mapInPandas(sketch, "text_id binary, keys array<long>")


def _sequences(texts: DataFrame) -> DataFrame:
    """(text_id, seq): each text's shingles at their first places, as 32-bit hashes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["text_id"].to_numpy()
            for start, end in portions(texts):
                values, limits = shingles(*hasher.words(texts[start:end]), WORDS)
                first = label_repeats(values, limits) == values
                short = (values[first] >> np.uint64(32)).astype(np.uint32)
                limits = np.concatenate([[0], np.cumsum(first)])[limits]
                seqs = [short[a:b].tobytes() for a, b in zip(limits, limits[1:])]
                yield pd.DataFrame({"text_id": ids[start:end], "seq": seqs})

    return texts.mapInPandas(read, "text_id binary, seq binary")


def _verified(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    @F.pandas_udf("double")
    def similarity(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([
            aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), threshold)
            for a, b in zip(x, y)
        ], dtype=float)

    left = sequences.toDF("a", "seq_a")
    right = sequences.toDF("b", "seq_b")
    return (
        pairs.join(left, "a").join(right, "b")
        .filter(similarity("seq_a", "seq_b") >= threshold).select("a", "b")
    )


def _shared(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Number of common shingles of each two texts."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    again = counts[column] > 1
    owner, column = owner[again], (np.cumsum(counts > 1) - 1)[column[again]]
    out = np.zeros((texts, texts), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((texts, 4096), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        out += has @ has.T
    return out


def _rarest(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of each text's rarest shingles, so many that texts that share enough share one."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    order, sizes = np.lexsort((column, counts[column], owner)), np.bincount(owner)
    rank = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    return order[rank <= (sizes - np.ceil(SHARED * sizes - 1e-6))[owner]]


def similar_pairs(
    seqs: list[np.ndarray], allowed: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """The ``allowed`` pairs of sequences that align well enough.

    Texts that share only a common passage have no rare shingle in common, and
    so cost next to nothing.
    """
    sizes = np.array([len(x) for x in seqs])
    words = sizes + WORDS - 1
    allowed = allowed & (np.minimum.outer(words, words) >= threshold * np.maximum.outer(words, words))
    values, owner = np.concatenate(seqs), np.repeat(np.arange(len(seqs)), sizes)
    rare = _rarest(values, owner)
    alike = allowed & (_shared(values[rare], owner[rare], len(seqs)) > 0)
    some = np.flatnonzero(alike.any(axis=0) | alike.any(axis=1))
    if not len(some):
        return []
    values, sizes = np.concatenate([seqs[x] for x in some]), sizes[some]
    shared = _shared(values, np.repeat(np.arange(len(some)), sizes), len(some))
    enough = _enough(shared, np.add.outer(sizes, sizes))
    return [(x, y) for x, y in some[np.argwhere(enough & alike[np.ix_(some, some)])].tolist()
            if aligned_similarity(seqs[x], seqs[y], threshold) >= threshold]


def _links_across(rest: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """Similar texts (a, b) of different groups in the same bucket.

    ``rest`` has each text's bucket ``key``, its group, whether that is the
    bucket's main group, and the numbers of texts in the main group and beside
    it. A bucket is cut into blocks, and each two of them meet in a task of
    their own, but for blocks of the main group, whose texts are linked.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        seqs = [np.frombuffer(x, np.uint32) for x in block["seq"]]
        part, group = block["part"].to_numpy(), pd.factorize(block["group"])[0]
        allowed = group[:, None] < group[None, :]
        if block["low"].iloc[0] != block["high"].iloc[0]:
            allowed &= part[:, None] != part[None, :]
        ids = block["text_id"].to_numpy()
        found = [(ids[x], ids[y]) for x, y in similar_pairs(seqs, allowed, threshold)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=object)

    beside, inside = F.ceil(F.col("others") / BLOCK), F.ceil(F.col("linked") / BLOCK)
    place = F.xxhash64("text_id")
    part = F.when(F.col("in_main"), beside + F.pmod(place, inside)).otherwise(F.pmod(place, beside))
    last = F.when(F.col("in_main"), beside).otherwise(beside + inside) - 1
    return (
        rest.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("key", "text_id", "group", "part",
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(sequences, "text_id").groupBy("key", "low", "high")
        .applyInPandas(compare, "a binary, b binary").distinct()
    )


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def text_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(text_id, group): the group of every text that has a near duplicate.

    In each bucket all texts are first compared with the one that has the most
    company over all buckets, as the original of edited copies does. Where that
    leaves several groups in a bucket, its texts are compared across groups in
    blocks. A large group of copies thus costs one comparison a text, and no
    link between candidates is lost.
    """
    named = docs.filter(F.col("text").isNotNull()).select(
        _text_id(F.col("text")).alias("text_id"), "text")
    sketches = written(_sketch_texts(named).dropDuplicates(["text_id"]), "sketches")
    keys = sketches.select("text_id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = written(keys.join(sizes, "key"), "buckets")
    central = members.groupBy("text_id").agg(F.sum("size").alias("company"))
    leads = members.join(central, "text_id").groupBy("key").agg(
        F.max(F.struct("company", "text_id"))["text_id"].alias("lead"))
    members = written(members.select("key", "text_id").join(leads, "key"), "leads")
    involved = members.select("text_id").distinct()
    sequences = written(
        _sequences(named.join(involved, "text_id", "left_semi").groupBy("text_id")
                   .agg(F.first("text").alias("text"))), "sequences")
    star = members.select(F.col("lead").alias("a"), F.col("text_id").alias("b"))
    star = star.filter("a <> b").distinct()
    links = written(_verified(star, sequences, threshold), "links")
    groups = connected_components(links).toDF("text_id", "group")
    placed = members.join(groups, "text_id", "left").select(
        "key", "text_id", F.coalesce("group", "text_id").alias("group"),
        (F.col("text_id") == F.col("lead")).alias("leads"))
    placed = written(placed, "placed")
    main = placed.filter("leads").select("key", F.col("group").alias("main"))
    placed = placed.join(main, "key").select(
        "key", "text_id", "group", (F.col("group") == F.col("main")).alias("in_main"))
    mixed = placed.groupBy("key").agg(
        F.count_if("in_main").alias("linked"), F.count_if(~F.col("in_main")).alias("others"))
    rest = placed.join(mixed.filter("others > 0"), "key")
    links = links.unionByName(_links_across(rest, sequences, threshold))
    return connected_components(links).toDF("text_id", "group")


def duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Every document's ``group_id``: the smallest doc_id among its duplicates.

    A document without duplicates is a group of its own. Empty texts are copies
    of each other; a null text equals no other document.
    """
    keyed = materialize(docs.select(
        F.col("doc_id").cast("long"), _text_id(F.col("text")).alias("text_id")))
    groups = text_groups(docs, threshold)
    placed = keyed.join(groups, "text_id", "left").withColumn(
        "group", F.coalesce("group", "text_id"))
    leads = placed.filter("`group` is not null").groupBy("group").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(leads, "group", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each group, unchanged; documents with null text all stay.

    The one with the smallest doc_id stays. Of equal rows the first one read does.
    """
    # Rows with the same id and text are one row; a checksum of both names it.
    own = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    row = _text_id(F.concat_ws(":", own, F.md5(F.col("text").cast("binary"))))
    keyed = materialize(docs.select(
        "doc_id", row.alias("_row"), _text_id(F.col("text")).alias("text_id")))
    keyed = keyed.filter("text_id is not null")
    groups = text_groups(docs, threshold)
    chosen = (
        keyed.join(groups, "text_id", "left")
        .groupBy(F.coalesce("group", "text_id").alias("group"))
        .agg(F.min(F.struct("doc_id", "_row")).alias("_first"))
    )
    repeated = keyed.groupBy("_row").count().filter("count > 1").select("_row")
    single = chosen.select("_first._row").join(repeated, "_row", "left_anti")
    texts = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("_row"))
    rows = texts.filter(F.col("doc.text").isNull()).unionByName(
        texts.filter(F.col("doc.text").isNotNull()).join(single, "_row", "left_semi"))
    copies = (
        texts.join(chosen.select("_first._row").join(repeated, "_row"), "_row", "left_semi")
        .dropDuplicates(["_row"])
    )
    return rows.unionByName(copies).select("doc.*")
