"""Typing and validation of raw reviews; all rows are made up."""

from __future__ import annotations

from tastemap.functions.text import WHITE_SPACE
from tastemap.operators import cleaning

SCHEMA = ("row_seq long, productId string, title string, price string, userId string, "
          "helpfulness string, score string, timestamp string")


def test_numbers_and_titles_keep_their_rules(spark):
    prices = {"12.50": 12.5, "$1,299": 1299.0, "1.2.3": None, ".": None, "": None, "-3": 3.0, "5.": 5.0,
              ".5": 0.5, "unknown": None, "free": None, None: None, "4/5": 45.0, "1e3": 13.0}
    title = f"{WHITE_SPACE}A　 b​{WHITE_SPACE}"
    rows = [(i, "p", title, price, f"u{i}", None, "4", None) for i, price in enumerate(prices)]
    typed = cleaning.typed_reviews(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.price for r in sorted(typed)] == list(prices.values())
    assert {r.title for r in typed} == {"A　 b​"}


def test_rules_do_not_parse_numbers_anew(spark):
    raw = spark.createDataFrame([(1, "p", "a", "2", "u", None, "4", None)], SCHEMA).repartition(2)
    valid = cleaning.valid_reviews(raw)
    assert valid.count() == 1
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2  # price and score
