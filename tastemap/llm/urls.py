"""URL verdicts from block and allow rules, spread over redirects.

A rule fits its host and all subdomains if the URL's path starts with the
rule's path; the longest fitting rule decides. Pages that redirect to another
URL or name a canonical one are aliases of it. A URL without a rule gets the
verdict of its connected component of aliases: allow if any member is allowed
by a rule, else block if any is blocked, else allow.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tastemap.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: A character reference in an attribute. A name without ``;`` is none if a letter,
#: digit or ``=`` follows, as in ``?a=1&copy=2``.
_REFERENCE = re.compile(
    r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9]))))")


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: The list that ``judge_pages`` applies by default.
RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """A URL without scheme and fragment, null if it has no host."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as (rule, verdict), null without one."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"),
                         F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits, found).otherwise(out)
    return out


def resolved(page: str, target: str) -> str:
    """The full URL of a link target as it stands in the HTML of ``page``."""
    target = _REFERENCE.sub(
        lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), target)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        return urljoin(page, target)
    except ValueError:  # a malformed host
        return target


@F.pandas_udf(StringType())
def _resolved(pages: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([resolved(*x) for x in zip(pages, targets)], dtype=object)


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses joined by a canonical link or an immediate redirect."""
    html = F.col("html")
    tag = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    tag = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    redirect = F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.explode(F.array(canonical, redirect)).alias("target")
    return (
        pages.select("url", target).filter("url IS NOT NULL AND target <> ''")
        .select("url", _resolved("url", "target").alias("full"))
        .select(_address(F.col("url")).alias("a"), _address(F.col("full")).alias("b"))
    )


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page.

    A null URL, or one without ``://``, has an empty host and path, no rule and
    no alias, so it is allowed. Rows with the same URL get the same verdict.
    """
    host, path, url = F.col("host"), F.col("path"), F.col("url")
    judged = pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"),
        _address(url).alias("address"),
    ).withColumn("_rule", fitting_rule(host, path, rules))
    groups = connected_components(alias_links(pages))
    known_host = F.regexp_extract("node", r"^[^/?#]*", 0)
    known_path = F.regexp_extract("node", r"^[^/?#]*([^?#]*)", 1)
    own = fitting_rule(known_host, known_path, rules)["verdict"]
    spread = groups.withColumn("own", own).groupBy("component").agg(
        F.max(F.col("own") == "allow").alias("allowed"),
        F.max(F.col("own") == "block").alias("blocked"))
    spread = groups.join(spread, "component").select(
        F.col("node").alias("address"),
        F.when(F.col("blocked") & ~F.coalesce("allowed", F.lit(False)), "block")
        .otherwise("allow").alias("spread"))
    return judged.join(spread, "address", "left").select(
        "page_id", "host", "path", "_rule.rule",
        F.coalesce("_rule.verdict", "spread", F.lit("allow")).alias("verdict"))
