"""The yearly backtest on a few rows whose answers can be told by hand."""

from __future__ import annotations

import numpy as np
import pytest

from incidentlab.operators import features, yearly
from incidentlab.plans.training import backtest_by_year

_SCHEMA = (
    "eventid long, iyear int, imonth int, iday int, country_txt string, region_txt string, city string, attacktype1_txt string, "
    "targtype1_txt string, weaptype1_txt string, nkill string, nwound string, property string, suicide string, success string"
)


def _row(i: int, year: int, killed: str, success: str | None) -> tuple:
    city = None if i % 3 == 0 else f"city {i % 4}"
    return (i, year, 1 + i % 12, 1, "A", "R", city, "Bombing", "Police", "Bomb", killed, "0", "0", "0", success)


def test_each_year_is_tested_on_all_earlier_years(spark):
    # Outcomes follow the number killed, which is always high in 2000 and 2004.
    rows = [_row(i, 2000, "9", "1") for i in range(10)]
    rows += [_row(100 + i, 2001, str(9 * (i % 2)), str(i % 2)) for i in range(40)]
    rows += [_row(200 + i, 2003, str(9 * (i % 2)), str(i % 2)) for i in range(20)]
    rows += [_row(300 + i, 2004, "9", "1") for i in range(5)]
    got = {r.iyear: r for r in backtest_by_year(spark.createDataFrame(rows, _SCHEMA)).collect()}
    assert {y: (r.train_rows, r.test_rows) for y, r in got.items()} == {2001: (10, 40), 2003: (50, 20), 2004: (70, 5)}
    # One label in training predicts that label everywhere: half right, and no order.
    assert (got[2001].accuracy, got[2001].auc) == (0.5, 0.5)
    assert (got[2003].accuracy, got[2003].auc) == (1.0, 1.0)
    assert (got[2004].accuracy, got[2004].auc) == (1.0, None)


def test_a_single_year_has_nothing_to_learn_from(spark):
    assert backtest_by_year(spark.createDataFrame([_row(1, 2000, "1", "1")], _SCHEMA)).count() == 0
