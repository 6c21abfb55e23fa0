"""Change-feed replication into stage: batches, restarts, replays and bad records."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise import schemas as S
from ratewise.plans import stage as ST
from ratewise.plans.warehouse import RateWarehouse
from ratewise.sources import feed as FD
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

DAY = 20270  # 2025-07-01 as days since 1970-01-01


def _record(seq, op, code, value, table="daily_rates_raw", extra=None, offset=None):
    """A made-up change record in the feed's wire format."""
    key = json.dumps({"rate_date": DAY, "char_code": code}).encode()
    if op is None:
        return (key, None, FD.RATE_TOPIC, 0, offset or seq, dt.datetime(2025, 7, 1, 12), 0)
    image = {"rate_date": DAY, "num_code": "840", "char_code": code, "nominal": 1, "name": code,
             "value": value, "load_dttm": "2025-07-01T03:00:00Z"}
    image.update(extra or {})
    env = {"before": None if op in ("r", "c") else dict(image, value=0.0),
           "after": None if op == "d" else image,
           "source": {"db": "rawdb", "schema": "fx", "table": table}, "op": op, "seq": seq, "ts_ms": 0}
    return (key, json.dumps(env).encode(), FD.RATE_TOPIC, 0, offset or seq, dt.datetime(2025, 7, 1, 12), 0)


BATCHES = [
    [_record(1, "r", "USD", 80.0), _record(2, "c", "EUR", 90.0)],
    [_record(4, "u", "USD", 82.0), _record(3, "u", "USD", 81.0), _record(5, "u", "EUR", 91.0),
     _record(6, "d", "EUR", None)],
    [_record(7, None, "EUR", None), _record(3, "u", "USD", 81.0, offset=103),
     _record(8, "c", "CNY", 11.0, table="fetch_log")],
]


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, S.RATE_FEED).coalesce(1).write.parquet(f"{folder}/batch-{i}")


@pytest.mark.parametrize("buckets", [1, 4])
def test_batches_with_restarts_reach_expected_stage(spark, tmp_path, buckets):
    feed_dir, wh = str(tmp_path / "feed"), RateWarehouse(spark, str(tmp_path / "wh"), key_buckets=buckets)
    checkpoint = str(tmp_path / "ckpt")
    for i, rows in enumerate(BATCHES):
        _write_batch(spark, feed_dir, i, rows)
        stage = wh.replicate(feed_dir, "*.parquet", checkpoint=checkpoint)
    got = {r["char_code"]: (r["value"], r["seq"]) for r in stage.collect()}
    assert got == {"USD": (Decimal("82.000000"), 4), "EUR": (Decimal("91.000000"), 5)}
    # Re-running with nothing new changes nothing.
    again = wh.replicate(feed_dir, "*.parquet", checkpoint=checkpoint)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, stage.collect()))


def test_unknown_field_is_set_aside(spark):
    rows = [_record(1, "c", "USD", 80.0, extra={"rate_source": "manual"}), _record(2, "c", "EUR", 90.0),
            _record(3, "c", "GBP", 70.0, extra={"nominal": "1"}), _record(4, "c", "JPY", 70.0, extra={"name": None}),
            _record(5, "c", "CHF", 70.0, extra={"num_code": "0756"}), _record(6, "c", "SEK", 70.0,
                                                                         extra={"num_code": None})]
    feed = spark.createDataFrame(rows, S.RATE_FEED)
    reasons = {r["key_code"]: r["reason"] for r in ST.rejected_events(feed).collect()}
    assert reasons == {"USD": "unknown_field", "GBP": "bad_type", "JPY": "null_field", "CHF": "too_long"}
    assert sorted(r["char_code"] for r in ST.stage_from_feed(feed).collect()) == ["EUR", "SEK"]


def test_any_batching_gives_the_same_stage(spark, tmp_path):
    feed = spark.read.schema(S.RATE_FEED).parquet(f"{data_dir('sf0.001')}/rate_feed.parquet")
    folder = str(tmp_path / "feed")
    # One file per topic partition, delivered one file per micro-batch.
    feed.repartition(3, "partition").write.parquet(folder)
    wh = RateWarehouse(spark, str(tmp_path / "wh"), key_buckets=3)
    streamed = wh.replicate(folder, "*.parquet", max_files_per_trigger=1)
    streamed = streamed.select(*S.STAGE_COLUMNS)
    assert not diff(spark_rows(streamed), spark_rows(ST.stage_from_feed(feed)))


def test_stage_as_of_only_sees_earlier_records(spark):
    feed = spark.read.schema(S.RATE_FEED).parquet(f"{data_dir('sf0.01')}/rate_feed.parquet")
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp")
    early = ST.stage_as_of(feed, cut)
    assert not diff(spark_rows(early), spark_rows(ST.stage_from_feed(feed.where(F.col("timestamp") < cut))))
    assert early.count() < ST.stage_from_feed(feed).count()
