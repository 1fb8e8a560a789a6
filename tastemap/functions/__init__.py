"""Column expressions shared by all jobs."""

from tastemap.functions.text import (
    MISSING_ID_TOKENS,
    WHITE_SPACE_CLASS,
    clean_title,
    lenient_id,
    lenient_number,
    strict_number,
)
from tastemap.functions.tokens import TOKEN_PATTERN, title_tokens
