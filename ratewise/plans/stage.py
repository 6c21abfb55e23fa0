"""The stage table: the raw rate table replicated from its change feed.

Per key ``(rate_date, char_code)`` the valid event with the highest log
position (``seq``) wins.  Deletes and tombstones are ignored, so the stage
never loses a row; events that break the stage schema are set aside.
Because the winner is chosen by ``seq`` and never by arrival, any batching of
the feed, replays included, gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.latest import latest_per_key
from ratewise.schemas import STAGE_COLUMNS
from ratewise.sources import feed as feedlib
from ratewise.sources.tables import PARTITION_COLUMNS, TableStore

STAGE_KEY = ["rate_date", "char_code"]


def stage_from_events(events: DataFrame) -> DataFrame:
    """Winning row per key among valid upsert events (see ``feed.valid_upserts``)."""
    return latest_per_key(events.select(*STAGE_COLUMNS), STAGE_KEY, ["seq"])


def _valid(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("has_after") & F.col("reason").isNull())


def _rejected(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("has_after") & F.col("reason").isNotNull())
            .select("partition", "offset", "seq", "key_date", "key_code", "reason"))


def stage_from_feed(feed: DataFrame) -> DataFrame:
    """The stage that replicating all of ``feed`` produces, as one batch plan."""
    return stage_from_events(_valid(feedlib.classified_events(feed)))


def stage_as_of(feed: DataFrame, as_of: Column | str) -> DataFrame:
    """The stage as it stood at ``as_of``: only records with broker time before it."""
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return stage_from_feed(feed.where(F.col("timestamp") < cutoff))


def rejected_events(feed: DataFrame) -> DataFrame:
    """Rate-table upsert events the stage cannot take, with the broken rule."""
    return _rejected(feedlib.classified_events(feed))


def _latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return latest_per_key(stored.unionByName(updates), STAGE_KEY + PARTITION_COLUMNS, ["seq"])


def upsert_stage(store: TableStore, feed_batch: DataFrame, batch_id: int | None = None) -> None:
    """Merge one batch of feed records into the stored stage table.

    The batch is decoded once, into a temporary table, for its two uses
    (setting aside bad events, merging good ones).  Only the partitions the
    batch touches are read and rewritten.  The merge is idempotent: re-running
    a batch, or replaying older records, leaves the table unchanged because the
    highest ``seq`` always wins.
    """
    batch = batch_id if batch_id is not None else f"adhoc-{uuid.uuid4().hex[:12]}"
    with store.scratch(feedlib.classified_events(feed_batch), "events") as classified:
        _rejected(classified).write.mode("overwrite").parquet(f"{store.root}/stage_rejects/batch={batch}")
        store.merge("stage", stage_from_events(_valid(classified)), _latest)


def landing_from_feed(feed: DataFrame) -> DataFrame:
    """Landing as a plan over the feed, for reports that need no stored copy."""
    return stage_from_feed(feed).drop("seq")
