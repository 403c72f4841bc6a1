"""Readers of dirty text: numbers, integers, dates and place names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from incidentlab.functions.parsing import iso_date, month_of, parse_decimal, parse_int, place_key


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_decimal_accepts_plain_numbers_only(spark):
    values = [" 7 ", "3.0", "-99", "1e2", ".5", "", "n/a", "unknown", None, "1d", "NaN", "0x10", "Infinity"]
    got = [r[0] for r in _one_col(spark, values).select(parse_decimal("v")).collect()]
    assert got == [7.0, 3.0, -99.0, 100.0, 0.5, None, None, None, None, None, None, None, None]


def test_parse_int_truncates_toward_zero_within_32_bits(spark):
    values = ["1", "1.9", "-1.9", " 7 ", "x", "", "3000000000", "2147483647", "-2147483648", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_int("v")).collect()]
    assert got == [1, 1, -1, 7, None, None, None, 2147483647, -2147483648, None]


def test_iso_dates_must_be_real(spark):
    values = ["2001-03-04", "2001-00-00", "3/4/2001", "2001-02-30", "2001-03-04 00:00:00", "2000-02-29", None, " 2001-03-04"]
    df = _one_col(spark, values).select(iso_date("v").alias("d"), month_of("v").alias("m"))
    assert [r["m"] for r in df.collect()] == [3, None, None, None, 3, 2, None, None]


def test_nothing_but_a_time_may_follow_a_date(spark):
    values = ["2001-05-03\n", "2001-05-03 99:99", "2001-05-03 24:00", "2001-05-03 23:59:60", "2001-05-03 23:59", "2001-05-03T07:08:09.5", "2001-05-03 "]
    assert [r.m for r in _one_col(spark, values).select(month_of("v").alias("m")).collect()] == [None] * 4 + [5, 5, None]


def test_place_keys_ignore_case_padding_and_unicode_form(spark):
    composed = "São  Paulo"
    decomposed = unicodedata.normalize("NFD", " SÃO PAULO ")
    values = [composed, decomposed, "  unknown ", "", "Unknown", None]
    got = [r[0] for r in _one_col(spark, values).select(place_key("v")).collect()]
    assert got[0] == got[1] == "são paulo"
    assert unicodedata.is_normalized("NFC", got[0])
    assert got[2:] == [None, None, None, None]


def test_parsers_never_raise_in_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = _one_col(spark, ["x", "9" * 40, "1e999"])
        rows = df.select(parse_int("v"), parse_decimal("v"), month_of(F.col("v"))).collect()
        assert [r[0] for r in rows] == [None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
