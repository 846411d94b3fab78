"""Column expressions: text clean-up, missing-value tests and parsers."""

from .parse import (
    MISSING_TOKENS,
    STAGING_NULL_TOKENS,
    is_missing,
    is_nan_text,
    null_staging_tokens,
    parse_integer,
    parse_number,
    parse_year_month,
)
from .text import canonical_text, is_blank, match_key, strip_whitespace, title_case

__all__ = [
    "MISSING_TOKENS",
    "STAGING_NULL_TOKENS",
    "canonical_text",
    "is_blank",
    "is_missing",
    "is_nan_text",
    "match_key",
    "null_staging_tokens",
    "parse_integer",
    "parse_number",
    "parse_year_month",
    "strip_whitespace",
    "title_case",
]
