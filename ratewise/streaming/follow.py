"""Publishing the raw table's changes as a numbered log, and keeping a copy by following it.

The log itself tells what was published: each publication compares raw with the
latest row of every key in the log and adds what differs, under the next
number.  A stopped publication is completed by the next one.

A follower reads the log as a stream and remembers the numbers of the changes
it saw per key.  Batches may come in any order, and changes delivered again are
neither applied nor counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.cdc import table_changes
from ratewise.operators.latest import latest_per_key
from ratewise.schemas import CHANGES, RAW_COLUMNS
from ratewise.sources.tables import PARTITION_COLUMNS, TableStore, path_exists

KEY = ["rate_date", "char_code"]


def publish_changes(store: TableStore, log: str) -> None:
    """Add to the log what changed in raw since its last publication; at first, every row as a snapshot (``r``)."""
    raw, number, op = store.read("raw"), 0, F.lit("r")
    if path_exists(store.spark, log):
        told = store.spark.read.schema(CHANGES).option("recursiveFileLookup", "true").parquet(log)
        number = (told.agg(F.max("seq")).first()[0] or 0) + 1
        changes = table_changes(latest_per_key(told, KEY, ["seq"]).select(*RAW_COLUMNS), raw.select(*RAW_COLUMNS), KEY)
        # raw never loses a row
        raw, op = changes.where("op != 'd'").select("op", "after.*"), F.col("op")
    raw.select(*RAW_COLUMNS, op.alias("op"), F.lit(number).cast("long").alias("seq")).write.parquet(
        f"{log}/{number:08d}-{uuid.uuid4().hex[:8]}")


def _last_change(rows: DataFrame, key: list[str]) -> DataFrame:
    """Each key's latest row, with the numbers of all its changes."""
    row = F.struct(*[c for c in rows.columns if c not in (*key, "seqs")])
    return (rows.groupBy(*key).agg(F.max_by(row, "seq").alias("row"),
                                   F.array_distinct(F.flatten(F.collect_list("seqs"))).alias("seqs"))
            .select(*key, "row.*", "seqs"))


def _apply(store: TableStore, changes: DataFrame) -> None:
    seen = _last_change(changes.dropDuplicates([*KEY, "seq"]).withColumn("seqs", F.array("seq")), KEY)
    store.merge("replica", seen, lambda old, new: _last_change(old.unionByName(new), KEY + PARTITION_COLUMNS))


def follow_changes(store: TableStore, log: str, checkpoint: str) -> DataFrame:
    """Apply all changes that ``checkpoint`` hasn't seen to the store's copy of raw; returns the copy.

    ``last_op`` is what the latest change did, ``events`` how many changes the row has had.
    """
    stream = store.spark.readStream.schema(CHANGES).option("recursiveFileLookup", "true").parquet(log)
    query = (stream.writeStream.foreachBatch(lambda batch, _: _apply(store, batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    store.recover("replica")
    return store.read("replica").select(*RAW_COLUMNS, F.col("op").alias("last_op"),
                                        F.size("seqs").cast("long").alias("events"))
