"""Exact top-k search by inner product with MaxScore pruning.

A vector's components are the terms of its document, and one row of a block's
transposed matrix is a term's postings. For each query the terms are sorted by
the most that they can add to a score. The essential ones, without which no
vector reaches the k-th score found so far, are read for all vectors of the
block; the others are read only for vectors that can still get there. The best
rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of vectors are dealt to so many groups, and each query block visits each group.
GROUPS = 96
#: Terms read before the first threshold is set, and read at once afterwards.
TERM_STEP = 8

_BLOCK = "size int, width int, ids binary, terms binary"


def usable(vector: Column) -> Column:
    """Neither null nor with a null or non-finite component."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vector.isNotNull() & finite


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows (``id``, ``vector`` of integers) packed into matrices of one row each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                width = max(map(len, batch["vector"]))
                terms = np.zeros((width, len(batch)))
                for i, vector in enumerate(batch["vector"]):
                    terms[: len(vector), i] = vector
                ids = batch["id"].to_numpy(np.int64)
                yield pd.DataFrame(
                    {"size": [len(ids)], "width": [width], "ids": [ids.tobytes()],
                     "terms": [terms.tobytes()]}
                )

    return vectors.mapInPandas(pack, _BLOCK)


def _best(query: np.ndarray, terms: np.ndarray, high, low, allowed: np.ndarray, k: int):
    """Positions and exact scores of the block's rows that may be among the k best."""
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-bound)
    after = np.append(np.cumsum(bound[order][::-1])[::-1], 0.0)
    head = order[:TERM_STEP]
    score = query[head] @ terms[head]
    sample = allowed[np.argpartition(-score[allowed], min(k, len(allowed)) - 1)[:k]]
    least = np.sort(query @ terms[:, sample])[-k] if len(sample) >= k else -np.inf
    essential = max(TERM_STEP, int(np.argmax(after < least)) if (after < least).any() else 0)
    score += query[order[TERM_STEP:essential]] @ terms[order[TERM_STEP:essential]]
    alive = allowed[score[allowed] + after[min(essential, len(query))] >= least]
    score = score[alive]
    for at in range(essential, len(query), TERM_STEP):
        more = order[at : at + TERM_STEP]
        score = score + query[more] @ terms[np.ix_(more, alive)]
        fits = score + after[min(at + TERM_STEP, len(query))] >= least
        alive, score = alive[fits], score[fits]
    return alive, score


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have a long ``id`` and a ``vector`` of integers, held exactly;
    a shorter vector counts as padded with zeros. A vector with the query's own
    id is no candidate. Ties go to the smaller id. ``rank`` starts at 1.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                width = max(row.width, row.q_width)
                terms, asked = np.zeros((width, row.size)), np.zeros((width, row.q_size))
                terms[: row.width] = np.frombuffer(row.terms).reshape(row.width, -1)
                asked[: row.q_width] = np.frombuffer(row.q_terms).reshape(row.q_width, -1)
                ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                high, low, found = terms.max(axis=1), terms.min(axis=1), []
                for i, query_id in enumerate(q_ids):
                    allowed = np.flatnonzero(ids != query_id)
                    if len(allowed):
                        at, got = _best(asked[:, i], terms, high, low, allowed, k)
                        best = np.lexsort((ids[at], -got))[:k]
                        found.append(pd.DataFrame(
                            {"query_id": query_id, "vec_id": ids[at[best]],
                             "score": got[best].astype(np.int64)}))
                if found:
                    yield pd.concat(found)

    parts = _blocks(vectors).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(GROUPS)))
    asked = _blocks(queries).toDF("q_size", "q_width", "q_ids", "q_terms").withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GROUPS - 1).cast("long"))))
    found = parts.join(asked, "group").drop("group").mapInPandas(
        score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` best matches of every row whose id is divisible by ``every``.

    Components become floor(1024 * x). Unusable vectors take no part.
    """
    vectors = embeddings.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_k(vectors.filter(F.col("id") % every == 0), vectors, k)
