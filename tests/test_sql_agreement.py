"""Test that every query with a SQL equivalent returns the same columns, types and rows as DuckDB.

Streaming queries are compared with their SQL in `test_streaming`, where input arrives incrementally.
"""

from importlib.resources import files

import pytest

from tests.support import assert_matches_sql, get_query_plan, get_scale_factor_dir
from tillroll.cli import get_query_registry
from tillroll.duckdb_sql import expand_sql, load_query_sql
from tillroll.errors import ReportError
from tillroll.plans.report import steps

QUERIES = get_query_registry()
STEP_SQL = {
    name.removesuffix("_SQL").lower(): sql
    for name, sql in vars(steps).items()
    if name.endswith("_SQL")
}
SQL_BY_QUERY = {
    **{
        path.stem: load_query_sql(QUERIES[path.stem])
        for path in sorted(files("tillroll.plans").glob("*/*.sql"))
    },
    **{name: expand_sql(sql) for name, sql in STEP_SQL.items()},
    "published_report": load_query_sql(QUERIES["total_by_available_dimension"]),
}
QUERIES_REQUIRING_PAIRS = {
    "total_by_available_dimension",
    "published_report",
    "order_details",
    "checked_cells",
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(spark, name):
    data_dir = get_scale_factor_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_with_large_table_plans(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    plan = get_query_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    assert_matches_sql(result, odd_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_PAIRS:
        with pytest.raises(ReportError, match="No order is left"):
            QUERIES[name](spark, empty_dir)
    else:
        assert_matches_sql(
            QUERIES[name](spark, empty_dir), empty_dir, SQL_BY_QUERY[name]
        )
