"""Typing rules for raw review fields, as JVM-side column expressions.

Two cleaning profiles share these rules:

* the *lenient* profile (recommender input) treats a set of spellings of
  "missing" as null ids, parses prices and scores to doubles and trims
  titles;
* the *strict* profile (batch ETL) keeps every id spelling as an ordinary id
  and parses numbers to 32-bit floats.

Everything here is a plain ``Column`` built from Spark SQL functions, so it
runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in an id field under the lenient profile:
# the empty string plus the default missing-value markers of common CSV
# readers, compared exactly (case and spaces count).
MISSING_ID_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property, as a regex class that
# Java regex and RE2 both read the same way.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as text.
WHITE_SPACE = "".join(map(chr, (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_id(c: str | Column) -> Column:
    """The id, or null when it is null or one of ``MISSING_ID_TOKENS``."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*MISSING_ID_TOKENS), F.lit(None)).otherwise(c)


def _digits_and_dots(c: Column) -> Column:
    """What a number is read from; a cast gives null if it is empty or has two dots."""
    return F.regexp_replace(c, r"[^0-9.]", "")


def lenient_number(c: str | Column) -> Column:
    """Lenient price/score parsing to double.

    Null or the sentinel ``unknown`` is missing; otherwise every character but
    ASCII digits and '.' is deleted and the rest read as a decimal. Empty text
    or more than one '.' is missing. Signs and separators are lost on purpose
    (``-3`` reads as 3, ``4/5`` as 45, ``12,50`` as 1250).
    """
    c = _col(c)
    parsed = _digits_and_dots(c).try_cast("double")
    return F.when(c.isNull() | (c == "unknown"), F.lit(None).cast("double")).otherwise(parsed)


def strict_number(c: str | Column) -> Column:
    """Strict price/score parsing: the same stripping, rounded to a 32-bit float."""
    return _digits_and_dots(_col(c)).try_cast("float")


def clean_title(c: str | Column) -> Column:
    """Null becomes ''; leading and trailing Unicode white space is removed."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITE_SPACE))
