"""Every job with reference SQL gives the same rows as that SQL run on DuckDB.

Runs on the smallest scale and on the copy of the tables with odd rows
(NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from incidentlab.plans import eda, exports, feed, records, training
from tests.oracle import assert_same

ORDERED = {"sort_rows", "preview", "top_countries", "value_counts", "histogram", "density_curve"}

CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in (eda, records, training, feed, exports)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(module, name[:-4].lower(), None))
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, module, name, folder):
    data_dir = os.path.join(data_root, folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, data_dir), sql, data_dir, ordered=name in ORDERED)
