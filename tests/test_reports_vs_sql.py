"""Every report against its DuckDB statement, on the odd tables and the smallest scale."""

import pytest

from compare import compare, duck
from retailstar import runs
from retailstar.plans.report_sql import REPORT_SQL


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, tables, name):
    root, con = tables
    assert compare(getattr(runs, name)(spark, root), con, REPORT_SQL[name]) == []
