"""Language identification by cross-parsing with suffix automata.

A bounded sample of labelled text per language becomes a suffix automaton,
which recognises every substring of the sample. A text is parsed greedily into
the longest phrases that the automaton knows. The language that needs the
fewest phrases, each weighted by the logarithm of its sample's length, wins.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sample per language: so many documents at most, so many characters of each
#: and of all together.
SAMPLE_DOCS = 256
SAMPLE_CHARS = 400
LANGUAGE_CHARS = 25_600
#: Samples hold texts of so many characters if there are enough of them.
LONG_TEXT = 100
#: A shorter sample makes phrases as costly as one of so many characters, or it
#: would win texts in languages that it doesn't know.
LEAST_WEIGHED = 1000
#: Characters of all samples together; many languages get shorter ones.
ALL_CHARS = 1_000_000
#: Texts are parsed in parallel stretches of so many characters.
STRETCH = 1024
#: Characters that a task parses at once.
AT_ONCE = 1 << 22
#: A text is in no known language if its cost is above this multiple of what 99 %
#: of the labelled texts outside the samples stay below; short texts, whose cost varies more, may have more.
CLEARLY_ABOVE = 1.2

UNKNOWN = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows all substrings of ``codes``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new, state = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


def packed_moves(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, ...]:
    """Transitions laid over each other in one table, as most states have few.

    Each state gets a number of its own, so that the move for ``code`` lies at
    number + code; ``owner`` tells whose move lies there. Returns ``owner``,
    ``target`` and, for each code, where the next phrase starts: the complement
    of the first state's move. The first state has number 0.
    """
    pick, room = random.Random(0), 4 * sum(map(len, moves)) + len(moves)
    owner, target = np.full(room + width, -1, np.int32), np.zeros(room + width, np.int32)
    taken, numbers, used = bytearray(room + width), [0] * len(moves), bytearray(room)
    for state in [0, *sorted(range(1, len(moves)), key=lambda x: -len(moves[x]))]:
        number = 0
        while used[number] or any(taken[number + code] for code in moves[state]):
            number = int(pick.random() * room)
        numbers[state], used[number] = number, 1
        for code in moves[state]:
            taken[number + code] = 1
    for number, known in zip(numbers, moves):
        for code, state in known.items():
            owner[number + code], target[number + code] = number, numbers[state]
    restart = np.full(width, ~0, np.int32)
    for code, state in moves[0].items():
        restart[code] = ~numbers[state]
    return owner, target, restart


@lru_cache
def _lower_case() -> np.ndarray:
    """The lower-case letter of every letter; 0 for other characters.

    0x110000 stands for letters whose lower case is more than one character.
    """
    out = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            out[point] = ord(char.lower()) if len(char.lower()) == 1 else 0x110000
    return out


class LanguageModel:
    """Automata of all languages as tables over a common alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({x for text in samples.values() for x in text.lower() if x.isalpha()})
        self.width = len(letters) + 2  # 0: no letter; the last: a letter that no sample has
        self.letters = {x: i + 1 for i, x in enumerate(letters)}
        self.tables, self.weights = [], []
        self.usual: dict[str, float] = {}  # the cost that most texts stay below
        limit = ALL_CHARS // max(1, len(samples))
        codes = self._codes()
        for name in self.languages:
            text = samples[name][:limit]
            moves = suffix_automaton(self._read(text, codes).tolist())
            self.tables.append(packed_moves(moves, self.width))
            self.weights.append(math.log2(max(len(text), LEAST_WEIGHED) + 2))

    def _codes(self) -> np.ndarray:
        """Code of every character."""
        codes = np.full(0x110001, self.width - 1, np.int32)
        codes[0] = 0
        for char, code in self.letters.items():
            codes[ord(char)] = code
        return codes[_lower_case()]

    @staticmethod
    def _read(text: str, codes: np.ndarray) -> np.ndarray:
        """Codes of a text, with each run of other characters as one."""
        found = codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return found[(found > 0) | np.append(True, found[:-1] > 0)] if len(found) else found

    def parse(self, texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weighted phrases per character for each text and language; letters per text."""
        cost = np.zeros((len(texts), len(self.languages)))
        letters, sizes = np.zeros(len(texts), np.int64), np.ones(len(texts), np.int64)
        part: list[tuple[int, np.ndarray]] = []
        held = 0

        def run() -> None:
            part.sort(key=lambda x: -len(x[1]))
            lengths = np.array([len(x) for _, x in part])
            grid = np.zeros((lengths[0], len(part)), np.int32)
            for i, (_, x) in enumerate(part):
                grid[: len(x), i] = x
            owners = np.array([i for i, _ in part])
            for at, (owner, target, restart) in enumerate(self.tables):
                state, phrases = np.zeros(len(part), np.int32), np.ones(len(part), np.int32)
                for step in range(lengths[0]):
                    alive = int(np.searchsorted(-lengths, -step, side="left"))
                    now, code = state[:alive], grid[step, :alive]
                    place = now + code
                    # A step that the automaton lacks ends the phrase.
                    move = np.where(owner[place] == now, target[place], restart[code])
                    ended = move >> 31
                    phrases[:alive] -= ended
                    state[:alive] = move ^ ended
                np.add.at(cost[:, at], owners, phrases * self.weights[at])
            part.clear()

        for i, text in enumerate(texts):
            found = self._read(text, codes)
            letters[i], sizes[i] = np.count_nonzero(found), max(1, len(found))
            if letters[i]:
                for start in range(0, len(found), STRETCH):
                    part.append((i, found[start : start + STRETCH]))
                held += len(found)
            if held > AT_ONCE:
                run()
                held = 0
        if part:
            run()
        return cost / sizes[:, None], letters


def _sample(labelled: DataFrame) -> DataFrame:
    """The starts of up to ``SAMPLE_DOCS`` texts of each language, long ones first."""
    order = Window.partitionBy("lang").orderBy("short", "hash", "size")
    return (
        labelled.filter("lang is not null and text <> ''")
        .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text").alias("hash"),
                F.length("text").alias("size"), (F.length("text") < LONG_TEXT).alias("short"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= SAMPLE_DOCS)
        .select("lang", "text", "rank")
    )


def learn_languages(labelled: DataFrame, least: int = 1) -> LanguageModel:
    """Fit on a bounded sample of rows with ``text`` and non-null ``lang``.

    Languages with fewer than ``least`` characters in the sample aren't learned.
    """
    before = Window.partitionBy("lang").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))
    rows = (_sample(labelled).withColumn("held", held)
            .filter(F.col("held") < LANGUAGE_CHARS).collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["rank"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    joined = {name: "\n".join(texts) for name, texts in samples.items()}
    return LanguageModel({name: text for name, text in joined.items() if len(text) >= least})


def learn_usual_costs(model: LanguageModel, labelled: DataFrame) -> None:
    """Let the model reject texts that cost clearly more than ``labelled`` ones.

    These must not be in the model's sample. All of them count, each with its whole
    text. A language that they lack rejects nothing.
    """
    predict = _predictor(labelled.sparkSession, model)
    costs = (
        labelled.filter("lang is not null and text <> ''").select("lang", predict("text").alias("_p"))
        # Rounded costs have few values, however many texts there are.
        .filter("lang = _p.lang_pred").groupBy("lang", F.round("_p.cost", 3).alias("cost"))
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("lang").agg(F.percentile("cost", 0.99, F.col("texts")).alias("cost"))
    )
    model.usual = {r["lang"]: r["cost"] for r in costs.collect()}


def _predictor(spark, model: LanguageModel):
    """A function from texts to their language, score and cost, for use in tasks."""
    shared = spark.sparkContext.broadcast(model)  # bounded by ALL_CHARS

    @F.pandas_udf("lang_pred string, score double, cost double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        codes, names = known._codes(), np.array([*known.languages, UNKNOWN], object)
        limits = np.array([CLEARLY_ABOVE * known.usual.get(x, np.inf) for x in known.languages])
        for batch in batches:
            texts = [x or "" for x in batch]
            if not known.languages:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "cost": 0.0})
                continue
            cost, letters = known.parse(texts, codes)
            best = cost.argmin(axis=1)
            least, limit = cost.min(axis=1), limits[best]
            phrases = limit * np.maximum(letters, 1) / np.array(known.weights)[best]
            found = (letters > 0) & (least <= limit * (1 + 2 / np.sqrt(phrases)))
            ranked = np.sort(np.column_stack([cost, np.full(len(cost), cost.max() + 1)]), axis=1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12)
            yield pd.DataFrame({
                "lang_pred": names[np.where(found, best, len(names) - 1)],
                "score": np.where(found, score, 0.0),
                "cost": least,
            })

    return predict


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predicted language of every document, learned without the held-out fold.

    The score is the share of phrases that the best language saves against the
    second best. A text without letters, or a null one, is ``und`` with score 0.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    held_out = held_out % folds == 0
    model = learn_languages(docs.filter(~held_out))
    predict = _predictor(docs.sparkSession, model)
    return docs.select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), predict("text").alias("_p")
    ).select("doc_id", "held_out", "_p.lang_pred", "_p.score")


def keep_known_languages(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """The documents in one of ``languages`` (default: all labelled ones), unchanged.

    Texts without letters and texts that are clearly unlike the labelled ones are
    dropped. Where too little labelled text is there to learn from, documents
    stay: all without any, else those labelled with a language without a sample.
    """
    outside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = learn_languages(docs.filter(~outside), least=LONG_TEXT)
    if not model.languages:
        return docs
    learn_usual_costs(model, docs.filter(outside))
    unlearned = F.col("lang").isNotNull() & ~F.col("lang").isin(model.languages)
    if languages is not None:
        unlearned = unlearned & F.col("lang").isin(languages)
    wanted = model.languages if languages is None else languages
    predict = _predictor(docs.sparkSession, model)
    found = docs.select(F.struct(*docs.columns).alias("doc"), unlearned.alias("unlearned"),
                        predict("text").alias("found"))
    return found.filter(F.col("found.lang_pred").isin(wanted) | F.col("unlearned")).select("doc.*")
