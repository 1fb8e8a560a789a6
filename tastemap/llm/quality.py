"""Quality rules whose cut-offs hold a promise about good documents.

Each rule rejects documents on one side of a cut-off. In each stratum
(language) the rules are tightened together, in a fixed order from lax to
strict. Labelled documents show how many good ones all rules of a step would
reject together; the steps go on as long as an exact binomial test rules out a
loss above ``max_loss``. As the first failure ends them, the steps need no
correction for their number; only the strata share the error probability
``risk``. With probability 1 - ``risk`` at most ``max_loss`` of the good
documents of any stratum are rejected.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize, written

MAX_LOSS = 0.02
RISK = 0.05
#: Cut-offs of so many strata at most are sent to all executors.
SENT_STRATA = 10_000
WORD = r"[^\x20\x09-\x0D]+"

#: Measures of a text and their cut-offs from strict to lax. A document is
#: rejected if a measure is above its cut-off.
RULES: dict[str, list[float]] = {
    "symbols_per_word": [0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "duplicate_lines_per_word": [0.002, 0.005, 0.01, 0.02, 0.05, 0.1],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5],
    "word_length": [5.5, 6.0, 6.5, 7.0, 8.0, 10.0, 12.0],
    "capital_share": [0.1, 0.2, 0.3, 0.5, 0.7],
}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once and then used many times."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def windows(h: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(h) - 2)
        return F.transform(
            places,
            lambda i: F.struct(
                F.xxhash64(F.get(h, i - 1), F.get(h, i), F.get(h, i + 1)).alias("h"), i.alias("i")
            ),
        )

    def repeated(s: Column) -> Column:
        """Places of windows whose neighbour in hash order is the same window."""
        same = F.filter(
            s,
            lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
        )
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            places,
            start,
            lambda a, i: F.struct(
                (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")
            ),
            lambda a: a["n"],
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = _let(hashes, lambda h: _let(F.array_sort(windows(h)), lambda s: covered(repeated(s))))
    return F.when(F.size(words) >= 4, found).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """Counts over a whole text as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    return _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words repeated."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _values(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / words,
        "duplicate_lines_per_word": m["n_dup_lines"] / words,
        "repeated_word_share": m["n_repeat_words"] / words,
        "word_length": m["word_chars"] / words,
        "capital_share": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
    }


def _at_most(n: Column, k: Column, rate: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` tries of chance ``rate``.

    Summed as logarithms, so it does not underflow for large ``n``.
    """
    odds = float(rate / (1 - rate))
    first = n * F.ln(F.lit(float(1 - rate)))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.ln((n - i + 1) / i * odds)
        high = F.greatest(term, a["sum"])
        total = high + F.ln(F.exp(term - high) + F.exp(a["sum"] - high))
        return F.struct(term.alias("term"), total.alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(
        steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda a: F.exp(a["sum"])
    )


def tightening_steps() -> list[tuple[str, float]]:
    """All (rule, cut-off) from lax to strict; the rules take turns."""
    turns = zip_longest(*[[(rule, x) for x in reversed(RULES[rule])] for rule in RULES])
    return [step for turn in turns for step in turn if step]


def safe_cutoffs(
    measured: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, risk: float = RISK
) -> DataFrame:
    """Per ``stratum``: a map from rule to its strictest safe cut-off.

    ``measured`` has ``doc_id``, ``stratum`` and ``m``; documents whose
    ``quality`` label is 1 and that pass the base rules are the holdout. A rule
    without a safe cut-off is left out, and so is a stratum without any: one with
    fewer good documents than the test needs (217 for four strata).
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    values = [value.alias(name) for name, value in _values(F.col("m")).items()]
    steps = tightening_steps()
    rejects = [F.when(F.col(rule) > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(steps)]
    lost = [
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                 F.count_if(F.col("first") <= i).alias("k"))
        for i, (rule, cutoff) in enumerate(steps)
    ]
    tries = (
        measured.filter(~base_failed(F.col("m"))).join(good, "doc_id")
        .select("stratum", *values)
        .select("stratum", F.coalesce(*rejects, F.lit(len(steps))).alias("first"))
        .groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*lost).alias("steps"))
        .select("stratum", "n", F.inline("steps"))
    )
    strata = tries.select(F.count_distinct("stratum").alias("strata"))
    likely = F.col("k") < F.col("n") * max_loss
    # The loss only grows from step to step, so the steps that pass come first.
    chance = _at_most(F.col("n"), F.col("k"), max_loss)
    return (
        tries.crossJoin(F.broadcast(strata))  # one row
        .filter(likely).filter(chance <= F.lit(risk) / F.col("strata"))
        .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def kept(m: Column, cutoffs: Column) -> Column:
    """Whether a document passes the base rules and all cut-offs of its stratum."""
    over = F.lit(False)
    for name, value in _values(m).items():
        over = over | F.coalesce(value > F.try_element_at(cutoffs, F.lit(name)), F.lit(False))
    return ~base_failed(m) & ~over


def _stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("stratum")


def _with_cutoffs(rows: DataFrame, measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with ``stratum`` and the ``cutoffs`` learned from ``measured``.

    A stratum may hold most rows, so they aren't dealt out by it as long as the
    cut-offs are few.
    """
    cutoffs = materialize(safe_cutoffs(measured, labels))
    few = cutoffs.count() <= SENT_STRATA
    return rows.join(F.broadcast(cutoffs) if few else cutoffs, "stratum", "left")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document; strata are languages.

    Documents of a stratum without labels face only the base rules. Every row,
    repeated ones included, gives one row; an empty table gives none.
    """
    m = F.col("m")
    measured = materialize(docs.select(
        F.col("doc_id").cast("long"), _stratum(), measures(F.col("text")).alias("m")))
    return _with_cutoffs(measured, measured, labels).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        "m.n_repeat_words", base_failed(m).alias("base_failed"),
        kept(m, F.col("cutoffs")).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, whatever their names.

    Texts are measured once, written beside their counts and never shuffled.
    """
    rows = written(docs.select(
        F.struct(*docs.columns).alias("doc"), _stratum(),
        measures(F.col("text")).alias("m")), "measured")
    measured = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "stratum", "m")
    found = _with_cutoffs(rows, measured, labels)
    return found.filter(kept(F.col("m"), F.col("cutoffs"))).select("doc.*")
