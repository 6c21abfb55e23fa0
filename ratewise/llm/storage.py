"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.operators.joins import maybe_broadcast
from ratewise.sources.tables import new_run_root

#: Rows take several times the room of their files, and executors hold them beside their work.
BROADCAST_FILE_BYTES = 8 << 20
#: Drops a query's shuffle files when it ends; once its result is stored, nothing reads them again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder for one run of a job.

    Results written here survive lost executors and are computed once, however often they are read.
    """

    def __init__(self, like: DataFrame, job: str):
        self.spark = like.sparkSession
        self.folder = new_run_root(self.spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path, before = f"{self.folder}/{name}", self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a stored table for broadcast while its files are small; a larger one is joined by a shuffle."""
    return maybe_broadcast(df, BROADCAST_FILE_BYTES)
