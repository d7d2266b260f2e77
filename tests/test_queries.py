"""Check that each built-in query exactly matches its DuckDB reference SQL, where one exists."""

import pytest

from basketmill.queries import (
    features_sql,
    intake_sql,
    pairs_sql,
    patterns_sql,
    predictions_sql,
    runs_sql,
    updates_sql,
)
from basketmill.queries.catalog import discover_queries
from tests.sql_check import assert_matches_sql

SQL_MODULES = (
    features_sql,
    intake_sql,
    pairs_sql,
    patterns_sql,
    predictions_sql,
    runs_sql,
    updates_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in discover_queries()
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    data_dir = tables("sf0.001")
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), STATEMENTS[name], data_dir
    )


def test_saved_sweep_totals_match_reference_sql_for_both_miners(spark, tables):
    data_dir = tables("sf0.001")
    speedup_df = discover_queries()["speedup_from_saved_sweeps"](spark, data_dir)
    assert speedup_df.where("speedup = time_baseline / time_one_pass").count() == 5
    totals = speedup_df.selectExpr(
        "min_sup", "m_rows", "min_count", "n_one_pass AS n_itemsets"
    )
    assert_matches_sql(totals, runs_sql.COLLISION_SWEEP_SUMMARY, data_dir)
    baseline_sql = (
        f"FROM ({runs_sql.BASELINE_SUPPORT_SWEEP}) WHERE dataset = 'collisions'"
    )
    expected_sql = f"SELECT min_sup, n_itemsets AS n_baseline {baseline_sql}"
    assert_matches_sql(
        speedup_df.select("min_sup", "n_baseline"), expected_sql, data_dir
    )
