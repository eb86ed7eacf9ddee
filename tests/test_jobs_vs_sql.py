"""Checks, history, inventory, version and star jobs against their DuckDB statements."""

import pytest

from compare import compare, duck
from retailstar import runs
from retailstar.operators.operator_sql import OPERATOR_SQL, SUBSET_SQL
from retailstar.pipeline.history_sql import HISTORY_SQL
from retailstar.quality.check_sql import CHECK_SQL

EXACT = {**CHECK_SQL, **HISTORY_SQL, **OPERATOR_SQL}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(EXACT))
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    assert compare(getattr(runs, name)(spark, root), con, EXACT[name]) == []


@pytest.mark.parametrize("name", sorted(SUBSET_SQL))
def test_job_columns_match_sql(spark, tables, name):
    root, con = tables
    sql, columns = SUBSET_SQL[name]
    assert compare(getattr(runs, name)(spark, root), con, sql, columns=columns) == []
