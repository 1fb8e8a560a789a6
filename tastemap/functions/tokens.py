"""Title tokenisation for TF-IDF similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of at least two letters, digits or underscores.
TOKEN_PATTERN = r"[\pL\pN_]{2,}"


def title_tokens(title: str | Column) -> Column:
    """Array of the lower-cased title's tokens, in order, repeats kept."""
    t = F.col(title) if isinstance(title, str) else title
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)
