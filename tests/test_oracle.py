"""Each job against its DuckDB statement, on the small and the odd tables."""

import pytest

from ratewise import jobs
from ratewise.oracle import oracle_queries
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

QUERIES = {name: sql for name, sql in oracle_queries().items() if hasattr(jobs, name)}
# Jobs that write several tables are slower; the odd tables run the plan-only reports.
ODD = ["replicate_feed_to_stage", "decode_change_events", "feed_schema_violations", "captured_source_state",
       "ignored_deletes", "late_feed_events", "stage_as_of", "currency_attribute_versions",
       "check_fact_foreign_keys", "incremental_dimension_loads", "quote_gaps", "alert_message_text",
       "latest_watchlist_rates", "duplicate_alerts", "rate_revision_history", "suspect_rates", "recheck_logged_alerts"]


def _check(spark, name, folder):
    expect_cols, expect = duckdb_rows(QUERIES[name], data_dir(folder))
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert df.columns == expect_cols
    got = spark_rows(df)
    assert not diff(got, expect), diff(got, expect)
    return got


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_oracle_sf0001(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", ODD)
def test_matches_oracle_odd(spark, name):
    _check(spark, name, "odd")


def test_main_queries_return_rows(spark):
    for name in ["build_fx_mart", "decode_change_events", "new_currencies", "quote_gaps", "refresh_mart_after_corrections",
                 "rate_revision_history", "suspect_rates", "build_currency_history", "alert_backfill_skip_existing"]:
        assert _check(spark, name, "sf0.01"), name


@pytest.mark.parametrize("name", ["build_fx_mart", "check_fact_foreign_keys", "new_dates", "latest_day_moves_all_currencies"])
def test_results_do_not_depend_on_broadcast_joins(spark, monkeypatch, name):
    # No broadcast hints and no automatic broadcasts: every join is a shuffle join.
    from ratewise.operators import joins
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _check(spark, name, "sf0.01")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
