"""Every report with reference SQL matches DuckDB on the clean and the dirty tables."""

import pytest

from reelstats.plans import report_sql, reports
from tests.compare import assert_same_rows, duck

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(report_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in getattr(reports, name)(spark, data_dir).collect()]
    want = duck(data_dir).execute(getattr(report_sql, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)
