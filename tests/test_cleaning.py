"""Type repair, fill and drop steps of the cleaning chain."""

from __future__ import annotations

import math

from incidentlab.operators import cleaning


def test_null_to_zero_keeps_nan_and_negatives(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (2.0,), (-99.0,)], "casualties double")
    got = [r[0] for r in cleaning.null_to_zero(df, ["casualties"]).collect()]
    assert math.isnan(got[0]) and got[1:] == [0.0, 2.0, -99.0]


def test_fill_columns_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, 1), (2.0, -9)], "nkill double, property int")
    got = cleaning.fill_columns(df, {"nkill": 0.0, "property": 0}).collect()
    assert [tuple(r) for r in got] == [(0.0, 0), (0.0, 1), (2.0, -9)]


def test_drop_missing_keeps_blank_strings(spark):
    df = spark.createDataFrame([("a", "x"), (None, "x"), ("", "x"), ("b", None)], "country string, attacktype string")
    got = [r[0] for r in cleaning.drop_missing(df).collect()]
    assert got == ["a", ""]


def test_with_month_without_date_column_returns_input(spark):
    df = spark.createDataFrame([(1,)], "incident_id long")
    assert cleaning.with_month(df).columns == ["incident_id"]


def test_clean_incidents_orders_steps(spark):
    # Made-up extract rows: one unreadable count, one missing country, one bad date.
    rows = [
        (1, " 1995", "2001-03-04", "A", "R", "Bombing", "n/a", "2", "x"),
        (2, "unknown", "2001-00-00", None, "R", "Bombing", "1", "1", "2"),
        (3, "1996", "3/4/2001", "B", None, "Arson", " 7 ", "", "-99"),
    ]
    schema = "incident_id long, year string, date string, country string, region string, attacktype string, " \
             "nkill string, nwound string, casualties string"
    got = cleaning.clean_incidents(spark.createDataFrame(rows, schema)).orderBy("incident_id").collect()
    assert [r.incident_id for r in got] == [1, 3]
    assert (got[0].year, got[0].nkill, got[0].casualties, got[0].month) == (1995, 0.0, 0.0, 3)
    assert (got[1].nkill, got[1].nwound, got[1].casualties, got[1].month) == (7.0, 0.0, -99.0, None)
