"""Every report that has a SQL statement of its own equals it (DuckDB)."""

import pytest

from geotrack.plans import export_jobs, ingest_reports, map_reports, store_reports, track_reports
from tests.oracle import assert_same

CASES = []
for module in (store_reports, ingest_reports, track_reports, export_jobs, map_reports):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            CASES.append((module, name[:-4].lower(), name))


@pytest.mark.parametrize("module,report,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_sql(spark, module, report, sql, scale):
    from tests.oracle import data_root
    root = data_root(scale)
    assert_same(getattr(module, report)(spark, root), getattr(module, sql), root)
