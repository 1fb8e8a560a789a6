"""Exact ranked search for words by NRA over impact-sorted postings.

Documents are indexed in blocks. A word's postings in a block are sorted by what
they add to a score. For each query the lists of its words are read from the top,
side by side. What was read of a document is its lowest possible score; what the
unread lists can still add at their present places gives the highest one. Reading
goes on until the documents that may be among the best have one possible score
each. No document is looked up outside the order of the lists. The best ones of
all blocks are merged.

A document's score for a query is the sum over the query's words, repeats
included, of ``w * ((10**9 * tf) // (1000 * tf + 8 * m))``: ``tf`` counts the word
in the document, ``m`` grows with the document's length, and ``w`` is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for ``N`` documents, of which
``df`` hold the word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.shingles import PLAIN, WordHasher, portions
from tastemap.session import written

#: Bytes of queries that are searched for at once; more go round by round.
QUERY_BYTES = 8 << 20
#: A block of the index has at most about so many documents and postings.
BLOCK_DOCS = 1 << 14
BLOCK_POSTINGS = 1 << 22
#: Postings read of each list at first; each further step doubles what was read.
FIRST_READ = 64

_INDEX = (
    "docs long, words long, ids binary, sizes binary, terms array<int>, counts array<int>, "
    "places binary, tf binary"
)
#: Stands for a null doc_id, which comes before all others.
_NO_ID = np.iinfo(np.int64).min


def _index(docs: DataFrame, vocabulary) -> DataFrame:
    """Blocks of documents with the postings of the words in ``vocabulary``."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, hasher = vocabulary.value, WordHasher(PLAIN)
        ids, sizes, terms, places, tf = [], [], [], [], []

        def block() -> pd.DataFrame:
            term, place = np.concatenate(terms), np.concatenate(places)
            order, length = np.argsort(term, kind="stable"), np.concatenate(sizes)
            known, counts = np.unique(term, return_counts=True)
            row = {
                "docs": np.count_nonzero(length), "words": length.sum(),
                "ids": np.concatenate(ids).tobytes(), "sizes": length.tobytes(),
                "terms": known.astype(np.int32), "counts": counts.astype(np.int32),
                "places": place[order].astype(np.int32).tobytes(),
                "tf": np.concatenate(tf)[order].astype(np.int32).tobytes(),
            }
            for part in (ids, sizes, terms, places, tf):
                part.clear()
            return pd.DataFrame([row])

        for batch in batches:
            texts = batch["text"].tolist()
            own = batch["doc_id"].to_numpy(np.int64)
            for start, end in portions(texts):
                hashes, bounds = hasher.words(texts[start:end])
                owner = np.repeat(np.arange(end - start), np.diff(bounds))
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                hit = words[at] == hashes if len(words) else np.zeros(len(at), bool)
                keys, counts = np.unique(owner[hit] * len(words) + at[hit], return_counts=True)
                places.append(keys // max(1, len(words)) + sum(map(len, ids)))
                terms.append(keys % max(1, len(words)))
                tf.append(counts)
                ids.append(own[start:end])
                sizes.append(np.diff(bounds))
                if sum(map(len, ids)) >= BLOCK_DOCS or sum(map(len, tf)) >= BLOCK_POSTINGS:
                    yield block()
        if ids:
            yield block()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID)))
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(index, _INDEX)


@dataclass
class Postings:
    """Documents of one word in a block and what it adds to them, highest first."""

    places: np.ndarray
    values: np.ndarray


def best_of_block(
    lists: list[Postings], weights: list[int], docs: int, k: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that may be among the ``k`` best.

    Only scores of at least ``least`` count.
    """
    lower, upper = np.zeros(docs, np.int64), np.zeros(docs, np.int64)
    done, size = [0] * len(lists), FIRST_READ
    while True:
        left, known = 0, np.zeros(docs, np.int64)
        for i, (found, weight) in enumerate(zip(lists, weights)):
            end = min(size, len(found.places))
            new = slice(done[i], end)
            lower[found.places[new]] += weight * found.values[new]
            done[i] = end
            if end < len(found.places):
                following = weight * int(found.values[end])
                left += following
                known[found.places[:end]] += following
        upper = lower + (left - known)
        reached = np.partition(lower, docs - k)[docs - k] if docs > k else 0
        open_ = np.flatnonzero(upper >= max(least, reached, 1))
        if (upper[open_] == lower[open_]).all():
            return open_, lower[open_]
        size *= 2


def _search(blocks: DataFrame, queries: list[dict[int, int]], n_docs: int, n_words: int, k: int):
    """(query, doc_id, score): the best documents of each task for each query."""
    shared = blocks.sparkSession.sparkContext.broadcast(queries)  # bounded by QUERY_BYTES

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                m = 25 + 75 * np.frombuffer(row.sizes, np.int64) * n_docs // max(1, n_words)
                places = np.frombuffer(row.places, np.int32)
                tf = np.frombuffer(row.tf, np.int32).astype(np.int64)
                values = 10**9 * tf // (1000 * tf + 8 * m[places])
                ends = np.cumsum(row.counts)
                lists = {}
                for term, start, end in zip(row.terms, ends - row.counts, ends):
                    order = np.argsort(-values[start:end], kind="stable")
                    lists[term] = Postings(places[start:end][order], values[start:end][order])
                for i, weights in enumerate(asked):
                    held = [x for x in weights if x in lists]
                    least = best[i][0][-1] if len(best[i][0]) == k else 1
                    at, scores = best_of_block(
                        [lists[x] for x in held], [weights[x] for x in held], len(ids), k, least)
                    if len(at):
                        scores = np.append(best[i][0], scores)
                        own = np.append(best[i][1], ids[at])
                        order = np.lexsort((own, -scores))[:k]
                        best[i] = scores[order], own[order]
        for i, (scores, own) in enumerate(best):
            yield pd.DataFrame({"query": i, "doc_id": own, "score": scores})

    return blocks.mapInPandas(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text in ``items`` (item_id, text).

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; only ASCII letters lose their case. Documents without a common word
    are left out, so an item may have fewer rows, or none. Equal scores go by
    ascending doc_id, a null one first. A repeated document counts each time, a
    repeated item once.
    """
    spark = docs.sparkSession
    asked = items.filter("text is not null").select("item_id", "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    rounds, results = max(1, math.ceil(size / QUERY_BYTES)), []
    for turn in range(rounds):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == turn).collect()
        hashes, bounds = WordHasher(PLAIN).words([row["text"] for row in rows])
        vocabulary = np.unique(hashes)
        terms = np.searchsorted(vocabulary, hashes)
        blocks = written(_index(docs, spark.sparkContext.broadcast(vocabulary)), "postings")
        n_docs, n_words = blocks.agg(F.sum("docs"), F.sum("words")).first()
        held = dict(
            blocks.select(F.inline(F.arrays_zip("terms", "counts")))
            .groupBy("terms").agg(F.sum("counts")).collect())  # at most the queries' words
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                  for t, df in held.items()}
        queries = [
            {t: n * weight[t] for t, n in Counter(terms[start:end].tolist()).items()
             if weight.get(t, 0) > 0}
            for start, end in zip(bounds, bounds[1:])]
        found = _search(blocks, queries, n_docs or 0, n_words or 0, k)
        names = spark.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(rows)],
            f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        results.append(
            found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "query")  # as many rows as queries at once
            .select("item_id", "rank", F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id"))
                    .alias("doc_id"), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
