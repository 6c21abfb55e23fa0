"""Replicate the raw rate table's change feed into stage as a restartable stream.

The feed is read with an explicit schema from a folder of record files (the
form a topic archive or a Kafka landing job produces).  Each micro-batch is
merged into the stage table with ``upsert_stage``.  No watermark is used:
corrections to old days arrive months late and must still apply, and the
only state is the stage table itself.  The checkpoint records which files
were processed; together with the idempotent merge, a restart neither loses
nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans.stage import upsert_stage
from ratewise.schemas import RATE_FEED
from ratewise.sources.tables import TableStore

# Files per micro-batch unless set: a catch-up over a long backlog then runs as
# several bounded batches instead of one batch holding the whole backlog.
DEFAULT_FILES_PER_TRIGGER = 1000


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed straight from its topic; the Kafka source yields the same columns.

    Needs the Spark Kafka connector on the classpath (not exercised by the
    tests here).  ``failOnDataLoss`` stays on so a gap in retained offsets
    stops the stream instead of silently skipping records.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in RATE_FEED.fields])


def feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed from a folder of record files (e.g. a topic archive), explicit schema."""
    reader = spark.readStream.schema(RATE_FEED).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def replicate_feed(spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                   timeout_seconds: int | None = None) -> DataFrame:
    """Process every feed file not yet seen by ``checkpoint``, then stop.

    Returns the stage table as stored.
    """
    stream = feed_stream(spark, feed_dir, file_glob, max_files_per_trigger)
    return run_replication(spark, stream, store, checkpoint, timeout_seconds)


def run_replication(spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str,
                    timeout_seconds: int | None = None) -> DataFrame:
    """Merge every available record of ``stream`` into stage, then stop."""
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: upsert_stage(store, batch, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if timeout_seconds:
        query.awaitTermination(timeout_seconds)
        if query.isActive:
            query.stop()
            raise TimeoutError("feed replication did not finish in time")
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return store.read("stage")
