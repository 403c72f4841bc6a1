"""Odd text, time zones and new reports, with literal answers."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from incidentlab.operators import features
from incidentlab.sources.feed import parse_feed_lines

TEXTS = ["two\nlines", 'a "quoted, b" c', "back\\slash\\", '\\"', "x,y"]


def test_feed_rejects_digits_before_a_line_break_and_an_empty_id(spark):
    # Made-up feed lines.
    lines = ['"12\n",2024-01-02,A,B,C,D,E,1,1,1,x', ",2024-01-02,A,B,C,D,E,1,1,1,x", '5,2024-01-02,A,B,C,D,E,"5\n",1,1,x', "5,2024-01-02,A,B,C,D,E,5,1,1,"]
    parsed = parse_feed_lines(spark.createDataFrame(list(enumerate(lines)), "feed_id long, raw_line string"))
    assert [r.reason for r in parsed.orderBy("feed_id").collect()] == ["bad_eventid", "bad_eventid", "bad_count", None]


def test_dictionary_over_several_partitions(spark):
    rows = [(f"v{i:03d}",) for i in range(300) for _ in range(1 + i % 3)] + [(None,)]
    model = features.fit_category_index(spark.createDataFrame(rows, "city string").repartition(7), ["city"])
    got = [(r.value, r.category_index) for r in model.table.orderBy("category_index").collect()]
    expected = sorted((f"v{i:03d}" for i in range(300)), key=lambda v: (-(int(v[1:]) % 3), v))
    assert got == [(v, i) for i, v in enumerate(expected)] and model.sizes == {"city": 300}
