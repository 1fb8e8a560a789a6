"""A quality classifier of few rules, compiled into Spark column expressions.

Small decision trees over statistics of the texts are fitted first. Each path
from a root to a node is a rule: a conjunction of comparisons. A logistic model
with an L1 penalty then weighs all rules, which leaves most of them at zero. The
rest, with their weights, become one column expression, so that scoring needs
neither Python nor a model file.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.quality import measures
from tastemap.session import materialize

#: At most about so many labelled documents are learned from.
LABELS = 50_000
TREES, DEPTH = 24, 3
#: Strength of the L1 penalty; more leaves fewer rules.
PENALTY = 0.001

_NODE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+\w.]+)\)")


def statistics(text: Column) -> Column:
    """Measures of a whole text as a struct of doubles; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    found = F.struct(
        measures(text).alias("m"), F.regexp_count(text, F.lit("!")).alias("exclamations"))

    def ratios(x: Column) -> Column:
        m = x["m"]
        words, letters = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
        return F.struct(
            m["n_words"].cast("double").alias("words"),
            (m["word_chars"] / words).alias("word_length"),
            (m["n_symbols"] / words).alias("symbols_per_word"),
            (x["exclamations"] / words).alias("exclamations_per_word"),
            (m["n_capitals"] / letters).alias("capital_share"),
            (m["n_dup_lines"] / words).alias("duplicate_lines_per_word"),
            (m["n_repeat_words"] / words).alias("repeated_word_share"),
        )

    return F.transform(F.array(found), ratios)[0]


@dataclass(frozen=True)
class Rule:
    """A conjunction: each statistic lies above its ``low`` and at most at its ``high``."""

    limits: tuple[tuple[str, float, float], ...]

    def holds(self, stats: Column) -> Column:
        tests = [stats[name] > low for name, low, _ in self.limits if low > -float("inf")]
        tests += [stats[name] <= high for name, _, high in self.limits if high < float("inf")]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; without any it gives every text the same score."""

    base: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        """The probability that a text is good, as a column expression."""
        total = F.lit(self.base)
        for rule, weight in self.weights:
            total = total + rule.holds(stats) * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """One rule for each node below a root in MLlib's description of a forest."""
    path, rules = [], {}
    for line in description.splitlines():
        node = _NODE.match(line)
        if not node:
            continue
        depth, at, sign, value = node.groups()
        path = [step for step in path if step[0] < len(depth)]
        path.append((len(depth), names[int(at)], sign, float(value)))
        limits: dict[str, tuple[float, float]] = {}
        for _, name, sign, value in path:
            low, high = limits.get(name, (-float("inf"), float("inf")))
            limits[name] = (max(low, value), high) if sign == ">" else (low, min(high, value))
        rules[Rule(tuple((name, *limits[name]) for name in sorted(limits)))] = None
    return list(rules)


def learn_rules(labelled: DataFrame) -> RuleModel:
    """Fit on rows with ``stats`` and ``label`` (0 or 1).

    Where one of the labels is missing, the score is the smoothed share of ones.
    """
    counts = {int(r["label"]): r["count"] for r in labelled.groupBy("label").count().collect()}
    good, total = counts.get(1, 0), sum(counts.values())
    if len(counts) < 2:
        return RuleModel(math.log((good + 1) / (total - good + 1)), ())
    names = labelled.schema["stats"].dataType.names
    share = min(1.0, LABELS / total)
    spread = F.pmod(F.xxhash64("stats"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = materialize(labelled.filter(spread).select("stats", F.col("label").cast("double")))
    vectors = sample.select("label", array_to_vector(
        F.array(*[F.col("stats")[name] for name in names])).alias("features"))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, maxBins=64, featureSubsetStrategy="onethird", seed=1)
    rules = tree_rules(forest.fit(vectors).toDebugString, names)
    held = materialize(sample.select("label", array_to_vector(
        F.array(*[rule.holds(F.col("stats")) for rule in rules])).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(held)
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleModel(lasso.intercept, tuple((rule, w) for rule, w in weights if w))


def score_documents(
    docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Every document's chance to be of good quality, learned without the held-out fold.

    ``labels`` marks documents by ``doc_id`` with ``quality`` 0 or 1; others and null
    ones teach nothing. Every row, repeated ones included, gives one row, and an
    empty table none. Empty and null texts are scored like any other.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    measured = materialize(docs.select(
        F.col("doc_id").cast("long"), (fold == 0).alias("held_out"),
        statistics(F.col("text")).alias("stats")))
    marks = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = learn_rules(measured.filter("not held_out").join(marks, "doc_id").select("stats", "label"))
    return measured.select("doc_id", "held_out", model.score(F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
