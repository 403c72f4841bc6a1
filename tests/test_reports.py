"""Grouped, sorted and top-k reports."""

from __future__ import annotations

from incidentlab.operators import reports


def test_top_countries_breaks_ties_by_name(spark):
    df = spark.createDataFrame([(c,) for c in "fedcba"], "country string")
    got = [r.country for r in reports.top_countries(df, 5).collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_attacks_by_region_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "region string")
    assert [tuple(r) for r in reports.attacks_by_region(df).collect()] == [("a", 2), (None, 1)]


def test_year_reports_sort_null_first(spark):
    df = spark.createDataFrame([(2001, 1.0), (None, 3.0), (2000, 2.0), (2000, 4.0)], "year int, casualties double")
    got = [tuple(r) for r in reports.casualties_by_year(df).collect()]
    assert got == [(None, 3.0, 3.0), (2000, 3.0, 6.0), (2001, 1.0, 1.0)]


def test_max_and_min_on_empty_input_give_null(spark):
    df = spark.createDataFrame([], "casualties double")
    assert reports.max_casualties(df).collect()[0][0] is None
    assert reports.min_casualties(df).collect()[0][0] is None


def test_describe_columns_covers_text_and_numbers(spark):
    df = spark.createDataFrame([(1, "10", "b"), (3, "x", "a"), (None, " 20 ", None)], "n int, t string, s string")
    got = {r.column_name: r for r in reports.describe_columns(df).collect()}
    assert (got["n"]["count"], got["n"].mean, got["n"].min, got["n"].max) == (2, 2.0, "1", "3")
    assert got["t"].mean == 15.0 and got["t"]["count"] == 3
    assert got["s"].mean is None and (got["s"].min, got["s"].max) == ("a", "b")
    assert got["n"].position == 1 and got["s"].position == 3


def test_top_per_group_ranks_within_group(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (1, "z"), (1, "w"), (2, "q"), (2, None)]
    df = spark.createDataFrame(rows, "country int, city string")
    got = [tuple(r) for r in reports.top_per_group(df, "country", "city", 3).orderBy("country", "rank").collect()]
    assert got == [(1, 1, "x", 2), (1, 2, "w", 1), (1, 3, "y", 1), (2, 1, "q", 1)]
