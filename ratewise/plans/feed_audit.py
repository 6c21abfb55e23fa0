"""Audits of the change feed: decoded records, rejects, deletes and late events.

These read the feed directly and explain what the stage replication did
with it: which records it decoded, which it set aside and why, what the
source table looks like with deletes applied, which deletes the stage
ignored, and which corrections arrived long after their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.latest import latest_per_key
from ratewise.operators.ordered import lag_by_position
from ratewise.plans.stage import stage_from_feed
from ratewise.schemas import RAW_COLUMNS
from ratewise.sources import feed as FD

RECORD_KEY = ["partition", "offset"]


def decoded_events(feed: DataFrame) -> DataFrame:
    """One typed row per delivered rate-table record (whole-row repeats count once)."""
    events = FD.classified_events(feed).dropDuplicates(RECORD_KEY)
    return events.select("partition", "offset", "broker_ts", "op", "seq", *RAW_COLUMNS)


def schema_violations(feed: DataFrame) -> DataFrame:
    """Records whose after image the stage cannot take, with the first broken rule."""
    bad = FD.classified_events(feed).where(F.col("has_after") & F.col("reason").isNotNull())
    return (bad.select("partition", "offset", "seq", F.col("key_code").alias("char_code"), "reason")
            .dropDuplicates(RECORD_KEY))


def source_state(feed: DataFrame) -> DataFrame:
    """The source raw table rebuilt from its feed with deletes applied.

    Per record key, the valid upsert or delete with the highest ``seq`` wins;
    a winning delete removes the key.  Tombstones are ignored.
    """
    events = FD.classified_events(feed)
    usable = events.where((F.col("has_after") & F.col("reason").isNull())
                          | (~F.col("has_after") & (F.col("op") == "d")))
    last = latest_per_key(
        usable.select(F.col("key_date").alias("k_date"), F.col("key_code").alias("k_code"),
                      "seq", "has_after", *RAW_COLUMNS),
        ["k_date", "k_code"], ["seq"])
    return last.where(F.col("has_after")).select(*RAW_COLUMNS, "seq")


def ignored_deletes(feed: DataFrame) -> DataFrame:
    """Keys whose last event is a delete but whose row the stage keeps."""
    events = FD.rate_events(feed).select(F.col("key_date").alias("rate_date"),
                                         F.col("key_code").alias("char_code"), "seq", "op")
    last = latest_per_key(events, ["rate_date", "char_code"], ["seq"]).where(F.col("op") == "d")
    deletes = last.select("rate_date", "char_code", F.col("seq").alias("delete_seq"))
    kept = stage_from_feed(feed).select("rate_date", "char_code", F.col("seq").alias("kept_seq"),
                                        F.col("value").alias("kept_value"))
    return deletes.join(kept, ["rate_date", "char_code"], "inner")


def late_events(feed: DataFrame, min_days: int = 30) -> DataFrame:
    """Valid events whose broker day (UTC) is at least ``min_days`` after their rate day.

    ``changes_value`` compares with the key's previous valid event by ``seq``;
    redeliveries share ``seq`` and value, so one row per (key, seq) is kept
    before looking back.
    """
    valid = FD.valid_upserts(feed)
    distinct_events = valid.dropDuplicates(RECORD_KEY)
    versions = valid.select("rate_date", "char_code", "seq", "value").dropDuplicates(
        ["rate_date", "char_code", "seq"])
    prev = lag_by_position(versions, ["rate_date", "char_code"], "seq", "value", "prev_value").drop("value")
    broker_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("broker_ts")) / 86400).cast("int"))
    late = (distinct_events.withColumn("days_late", F.datediff(broker_day, F.col("rate_date")).cast("int"))
            .where(F.col("days_late") >= min_days))
    return (late.join(prev, ["rate_date", "char_code", "seq"], "left")
            .select("partition", "offset", "seq", "rate_date", "char_code", "days_late",
                    F.coalesce(F.col("prev_value") != F.col("value"), F.lit(False)).alias("changes_value")))


def rejects_by_month(feed: DataFrame) -> DataFrame:
    """Records set aside per broken rule and month of their rate day.

    A summary for watching the replication's data quality over time; each
    delivered record (partition, offset) counts once.
    """
    bad = (FD.classified_events(feed).where(F.col("has_after") & F.col("reason").isNotNull())
           .dropDuplicates(RECORD_KEY))
    return (bad.groupBy(F.trunc("key_date", "month").alias("month_start"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))
