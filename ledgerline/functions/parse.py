"""Missing-value tests and text parsers for raw feeds delivered as text.

A raw value is *missing* or it is *present*; a present value either parses
into its declared type or it does not. The parsers return null for both
missing and unparsable text, so callers tell the two apart with the
``is_missing`` test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_whitespace

# Tokens that a loader reading CSV text turns into nulls when it stages raw
# columns as text (the default NA strings of the pandas CSV reader).
STAGING_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Tokens that schema enforcement treats as a missing value when written
# exactly; 'nan' in any letter case and blank text are missing as well.
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "None", "n/a", "null",
)

# Characters a decimal number may contain. Text made of these alone that
# the cast accepts is a decimal number with an optional exponent; this rules
# out what a float cast also reads (NaN, Infinity, hex, 'd'/'f' suffixes)
# and comma-decimal text such as '1.234,56'.
_NUMBER_CHARS = r"\A[0-9.eE+-]*\z"
# Year and month as six digits, optionally followed by '.0'.
_YEAR_MONTH = r"^([0-9]{4})([0-9]{2})(\.0)?$"


def null_staging_tokens(col: Column, tokens: tuple[str, ...] = STAGING_NULL_TOKENS) -> Column:
    """Stage a raw text value: exact null tokens become null, everything
    else (white space and case included) is kept as written."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def is_missing(col: Column, stripped: Column | None = None, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for null, blank, 'nan' in any case, or an exact missing token.

    ``stripped`` is ``col`` without surrounding white space, when the caller
    has it already.
    """
    stripped = strip_whitespace(col) if stripped is None else stripped
    return (
        col.isNull()
        | (stripped == F.lit(""))
        | ((F.octet_length(col) == 3) & (F.lower(col) == F.lit("nan")))
        | col.isin(list(tokens))
    )


def is_nan_text(stripped: Column) -> Column:
    """True when text (without surrounding white space) reads as a float NaN."""
    return F.coalesce(F.lower(stripped).isin("nan", "+nan", "-nan"), F.lit(False))


def _number_text(stripped: Column) -> Column:
    """True when the text uses only the characters of a decimal number."""
    return stripped.rlike(_NUMBER_CHARS)


def parse_number(stripped: Column) -> Column:
    """Parse a finite decimal number into a double; null otherwise.

    Expects text without surrounding white space (see ``strip_whitespace``).
    """
    value = stripped.try_cast("double")
    return F.when(_number_text(stripped) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_integer(stripped: Column) -> Column:
    """Parse a finite decimal number, truncated toward zero, into a 64-bit
    integer; null when it does not parse or does not fit.

    Expects text without surrounding white space.
    """
    # A cast rounds what lies beyond its scale, so further decimals are cut first.
    # Only a text of 20 characters or more can have so many.
    cut = F.when(F.length(stripped) < 20, stripped).otherwise(F.regexp_replace(stripped, r"(\.\d{18})\d+$", "$1"))
    # Plain digits, nearly all values, need no decimal.
    plain = F.when(~stripped.contains("."), stripped.try_cast("bigint"))
    return F.when(_number_text(stripped), F.coalesce(plain, cut.try_cast("decimal(38,18)").try_cast("bigint")))


def parse_year_month(stripped: Column) -> Column:
    """Parse ``YYYYMM`` (optionally ``YYYYMM.0``) into the month's first day.

    Expects text without surrounding white space.
    """
    month = F.substring(stripped, 5, 2)
    valid = stripped.rlike(_YEAR_MONTH) & month.between("01", "12")
    return F.when(valid, F.make_date(F.substring(stripped, 1, 4).cast("int"), month.cast("int"), F.lit(1)))
