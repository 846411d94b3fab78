"""Column expressions on hand-built values, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    canonical_text,
    is_missing,
    match_key,
    null_staging_tokens,
    parse_integer,
    parse_number,
    parse_year_month,
    strip_whitespace,
    title_case,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_strip_removes_unicode_white_space(spark):
    values = [" a ", "\tb\n", " c　", "  ", None, "d e"]
    assert _one(spark, values, strip_whitespace) == ["a", "b", "c", "", None, "d e"]


def test_title_case_starts_words_after_any_non_letter(spark):
    values = ["kamar-taj", "BANCO T.U.C.A.N.O", "o'neil 2nd_x", "émpréstimo PESSOAL", "", None]
    assert _one(spark, values, title_case) == [
        "Kamar-Taj", "Banco T.U.C.A.N.O", "O'Neil 2Nd_X", "Émpréstimo Pessoal", "", None,
    ]


def test_match_key_drops_accented_letters(spark):
    assert _one(spark, ["Empréstimo", "Capital-De-Giro", "Banco  Tucano"], match_key) == [
        "emprstimo", "capitaldegiro", "bancotucano",
    ]


def test_canonical_text_strips_then_title_cases(spark):
    assert _one(spark, ["\tBanco  tucano\n", "  VEÍCULOS "], canonical_text) == ["Banco  Tucano", "Veículos"]


@pytest.mark.parametrize("value,missing", [
    (None, True), ("", True), ("   ", True), ("\t", True), ("NAN", True), ("nan", True),
    ("N/A", True), ("NULL", True), ("None", True), ("-", False), ("0", False), (" NA ", False),
])
def test_missing_values(spark, value, missing):
    assert _one(spark, [value], lambda c: is_missing(c)) == [missing]


def test_parse_integer_truncates_and_rejects(spark):
    values = ["1013", "1013.0", "1e3", "1.5", "-1.5", "abc", " 7 ", "1.234,56", "9.3e18", "0x10", "1d", "Infinity"]
    got = _one(spark, values, lambda c: parse_integer(strip_whitespace(c)))
    assert got == [1013, 1013, 1000, 1, -1, None, 7, None, None, None, None, None]


def test_parse_number_accepts_finite_decimals_only(spark):
    values = ["1.5", "-0.01", ".5", "2.", "1e-3", "1e400", "NaN", "1.234,56", "1,5", "1.5f", "--1"]
    got = _one(spark, values, lambda c: parse_number(strip_whitespace(c)))
    assert got == [1.5, -0.01, 0.5, 2.0, 0.001, None, None, None, None, None, None]


def test_parse_year_month(spark):
    values = ["202501", "202501.0", "202513", "202500", "2025-01", "20251", " 202412 "]
    got = _one(spark, values, lambda c: parse_year_month(strip_whitespace(c)))
    assert got == [
        datetime.date(2025, 1, 1), datetime.date(2025, 1, 1), None, None, None, None, datetime.date(2024, 12, 1),
    ]


def test_staging_tokens_become_null_and_other_text_is_kept(spark):
    values = ["", "NaN", "-nan", "n/a", " NA", "x", "nan "]
    assert _one(spark, values, null_staging_tokens) == [None, None, None, None, " NA", "x", "nan "]


def test_integers_are_truncated_beyond_eighteen_decimals(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.parse import parse_integer

    rows = spark.createDataFrame([("0.99999999999999999999",), ("-1.99999999999999999999",), ("2.0",)], "x string")
    assert [r[0] for r in rows.select(parse_integer(F.col("x"))).collect()] == [0, -1, 2]
