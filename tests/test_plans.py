"""Physical plans: pushdown, pruning, broadcast joins and no Python in the hot path."""

from pyspark.sql import functions as F

from ratewise import jobs
from ratewise.plans import mart as M
from ratewise.plans import stage as ST
from ratewise.plans.warehouse import RateWarehouse
from ratewise.sources import feed as FD
from tests.conftest import data_dir
from tests.golden import landing_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _built(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"))
    wh.store.overwrite(landing_df(spark).withColumn("seq", F.lit(1).cast("long")), "stage")
    wh.refresh_from_stage()
    return wh


def test_mart_is_two_broadcast_joins_and_one_window_shuffle(spark, tmp_path):
    wh = _built(spark, tmp_path)
    plan = _plan(M.build_mart(wh.table("fact"), wh.table("dim_date"), wh.table("dim_currency")))
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" in plan


def test_feed_topic_filter_reaches_the_scan(spark):
    feed = jobs.rate_feed(spark, data_dir("sf0.001"))
    plan = _plan(FD.classified_events(feed))
    assert "EqualTo(topic,rawdb.fx.daily_rates_raw)" in plan


def test_stage_merge_reads_only_touched_months(spark, tmp_path):
    wh = _built(spark, tmp_path)
    winners = wh.store.with_partitions(ST.stage_from_feed(jobs.rate_feed(spark, data_dir("sf0.001"))))
    assert "dynamicpruning" in _plan(wh.store.touched_rows("stage", winners))


def test_no_python_evaluation_in_the_pipelines(spark):
    folder = data_dir("sf0.001")
    for df in [jobs.decode_change_events(spark, folder), jobs.parse_rate_documents(spark, folder),
               jobs.quote_gaps(spark, folder), jobs.stage_raw_round_trip(spark, folder)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
