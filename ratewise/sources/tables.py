"""Parquet-backed warehouse tables: create, read, reload, append and upsert.

Every table lives in a folder under one warehouse root, which should be a
shared filesystem path that all executors can reach.  Tables are read with
their declared schemas; nothing is inferred.

Parquet offers no MERGE, so keyed upserts rewrite only the partitions they
touch: the merged partitions are first written to a staging folder and then
published with dynamic partition overwrite.  Keyed tables are partitioned by
month of their day and, optionally, by a hash bucket of ``char_code``
inside each month, so a batch of scattered late corrections rewrites only
the (month, bucket) folders it touches.  Tables rebuilt from their own
contents (the dimensions) are also written through a staging folder, because
Spark refuses to overwrite a path it is reading.

A run can stop while it replaces stored rows.  Until a staged copy is in place,
a small file names it; the next writer finds the name and publishes the copy
again.  One writer at a time may change a table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise import schemas as S
from ratewise.operators.quality import TableSpec, require_valid

PARTITION_COLUMN = "rate_month"
BUCKET_COLUMN = "key_bucket"
PARTITION_COLUMNS = [PARTITION_COLUMN, BUCKET_COLUMN]
ALL_MONTHS = "all"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without either gets a fresh local folder; on a
    cluster, where executors couldn't reach it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ratewise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/ratewise/{job}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, in place of an earlier one."""
    fs, hpath = _file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """A text file's contents; empty if there is none."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return ""
    file = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    file.close()
    return text


def month_of(date_col: Column) -> Column:
    """Partition value of a rate day: the month as ``yyyymm``."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _by_month(df: DataFrame) -> DataFrame:
    """Cluster rows by partition before a partitioned write.

    A rebalance rather than a plain repartition: adaptive execution merges
    small partitions into one writer and splits a large one over several, so
    files stay few and sized near the advisory partition size.
    """
    return df.hint("rebalance", *PARTITION_COLUMNS)


def partitioned_schema(schema: T.StructType) -> T.StructType:
    """A keyed table's schema with its partition columns, for reading its folder."""
    return T.StructType(schema.fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])


class TableStore:
    """Named Parquet tables under one root folder.

    ``PARTITIONED`` names the tables stored by month and by hash bucket of
    ``char_code``, with the column that holds their day, so that upserts
    rewrite only the partitions they touch and readers filtering on
    ``rate_month`` prune the rest.
    """

    SCHEMAS = {
        "raw": S.RAW,
        "responses": S.RATE_DOCS,
        "stage": S.STAGE,
        "landing": S.LANDING,
        "dim_date": S.DIM_DATE,
        "dim_currency": S.DIM_CURRENCY,
        "currency_history": S.DIM_CURRENCY,
        "fact": S.FACT,
        "wide_fact": S.WIDE_FACT,
        "mart": S.MART,
        "alerts": S.ALERTS,
        "replica": S.REPLICA,
    }
    PARTITIONED = {"raw": "rate_date", "stage": "rate_date", "mart": "full_date", "replica": "rate_date"}

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None,
                 key_buckets: int | None = None):
        """``key_buckets`` holds for the life of the tables: it is stored, and a different one is refused later."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths = dict(paths or {})
        self._seeds: dict[str, DataFrame] = {}
        stored = read_note(spark, f"{self.root}/_key_buckets")
        if stored and key_buckets not in (None, int(stored)):
            raise ValueError(f"{self.root} has {stored} key buckets, not {key_buckets}")
        self.key_buckets = int(stored) if stored else key_buckets or 1
        if not stored:
            write_note(spark, f"{self.root}/_key_buckets", str(self.key_buckets))

    def seed(self, name: str, df: DataFrame) -> None:
        """Contents a table has until it is first written (e.g. an earlier run's copy).

        The seed is read in place, so no copy is made before the first write.
        """
        self._seeds[name] = conform(df, self.schema(name))

    # ---- partitions ----------------------------------------------------------

    def with_partitions(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Add the partition columns of a keyed table to its rows."""
        bucket = F.pmod(F.xxhash64(F.col("char_code")), F.lit(self.key_buckets)).cast("int")
        return (df.withColumn(PARTITION_COLUMN, month_of(F.col(self.PARTITIONED[name])))
                .withColumn(BUCKET_COLUMN, bucket))

    def touched_rows(self, name: str, updates: DataFrame) -> DataFrame:
        """Stored rows of the partitions ``updates`` touches (with partition columns).

        The set of touched partitions is bounded by months times buckets, so
        it is broadcast; the semi join lets the scan prune every other folder.
        """
        touched = updates.select(*PARTITION_COLUMNS).distinct()
        return self.read(name, keep_partition=True).join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi")

    # ---- reading ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.root}/{name}")

    def schema(self, name: str) -> T.StructType:
        return S.nullable(self.SCHEMAS[name])

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def read(self, name: str, keep_partition: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        A table not written yet reads as its seed, or empty without one.
        """
        partitioned = name in self.PARTITIONED
        if not self.exists(name):
            df = self._seeds.get(name, self.empty(name))
            return self.with_partitions(df, name) if partitioned and keep_partition else df
        df = self._read_folder(name, self.path(name))
        return df.drop(*PARTITION_COLUMNS) if partitioned and not keep_partition else df

    def _read_folder(self, name: str, path: str) -> DataFrame:
        schema = self.schema(name)
        return self.spark.read.schema(partitioned_schema(schema) if name in self.PARTITIONED else schema).parquet(path)

    # ---- writing ---------------------------------------------------------------

    def ensure(self, name: str) -> bool:
        """Create the table empty if it is missing; keep existing rows.

        Returns True when the table had to be created.
        """
        if self.exists(name):
            return False
        self._write(self.empty(name), self.path(name), name, "overwrite")
        return True

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the whole table (static overwrite: vanished months go too)."""
        self.count_all_as_changed(name)
        self._write(conform(df, self.schema(name)), self.path(name), name, "overwrite")
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        self._write(conform(df, self.schema(name)), self.path(name), name, "append")
        return self.read(name)

    @contextmanager
    def scratch(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """``df`` computed once, as a table that is removed at the end of the block.

        It survives lost executors and holds no executor memory, whatever its size.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._remove(path)

    def merge(self, name: str, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              spec: TableSpec | None = None) -> None:
        """Store ``combine(stored rows, updates)`` for the partitions that ``updates`` touches.

        ``combine`` gets and returns rows with partition columns and must keep every stored row that no update replaces.
        """
        self.recover(name)
        updates = self.with_partitions(updates, name)
        if self.exists(name):
            self.publish(combine(self.touched_rows(name, updates), updates), name, spec)
        else:
            self.count_all_as_changed(name)
            self._replace(updates, name)

    def publish(self, df: DataFrame, name: str, spec: TableSpec | None = None) -> None:
        """Replace a table's partitions that ``df`` holds, or a table without partitions, by way of a staged copy.

        Rows that break ``spec`` raise and leave the table as it was.
        """
        path, note = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}", self._note(name)
        if name in self.PARTITIONED:
            self._partitioned(df, name).parquet(path)
        else:
            conform(df, self.schema(name)).write.parquet(path)
        staged = self._read_folder(name, path)
        if spec is not None:
            require_valid(staged, spec)
        self._note_changes(name, path)
        write_note(self.spark, note, path)
        self._replace(staged, name, cluster=False)
        write_note(self.spark, note, "")
        self._remove(path)

    def recover(self, name: str) -> bool:
        """Publish the staged copy that a stopped run left behind; whether there was one.

        The copy is whole, so publishing it twice does no harm.
        """
        path = read_note(self.spark, self._note(name))
        if path:
            self._replace(self._read_folder(name, path), name, cluster=False)
            write_note(self.spark, self._note(name), "")
        return bool(path)

    def changed_months(self, name: str) -> list[int] | None:
        """Months (``yyyymm``) of a partitioned table written since ``forget_changes``; None for all of them."""
        months = read_note(self.spark, self._changes(name))
        return None if months == ALL_MONTHS else [int(m) for m in months.split()]

    def forget_changes(self, name: str) -> None:
        write_note(self.spark, self._changes(name), "")

    def count_all_as_changed(self, name: str) -> None:
        write_note(self.spark, self._changes(name), ALL_MONTHS)

    def _note_changes(self, name: str, staged_path: str) -> None:
        before = read_note(self.spark, self._changes(name))
        if name in self.PARTITIONED and before != ALL_MONTHS:
            fs, hpath = _file_system(self.spark, staged_path)
            folders = [f.getPath().getName() for f in fs.listStatus(hpath)]
            months = {f.split("=")[1] for f in folders if f.startswith(PARTITION_COLUMN)}
            write_note(self.spark, self._changes(name), " ".join(sorted(months.union(before.split()))))

    def _changes(self, name: str) -> str:
        return f"{self.root}/_changed/{name}"

    def _note(self, name: str) -> str:
        return f"{self.root}/_publishing/{name}"

    def _replace(self, df: DataFrame, name: str, cluster: bool = True) -> None:
        """Put rows in place of the stored ones; input already written by partition needs no clustering."""
        if name in self.PARTITIONED:
            (self._partitioned(df, name, cluster).mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        else:
            self._write(df, self.path(name), name, "overwrite")

    def _partitioned(self, df: DataFrame, name: str, cluster: bool = True):
        if PARTITION_COLUMN not in df.columns:
            df = self.with_partitions(df, name)
        df = conform(df, partitioned_schema(self.schema(name)))
        return (_by_month(df) if cluster else df).write.partitionBy(*PARTITION_COLUMNS)

    def _write(self, df: DataFrame, path: str, name: str, mode: str) -> None:
        writer = self._partitioned(df, name) if name in self.PARTITIONED else df.write
        writer.mode(mode).option("partitionOverwriteMode", "static").parquet(path)

    def _remove(self, path: str) -> None:
        """Remove a temporary table of this run."""
        fs, hpath = _file_system(self.spark, path)
        fs.delete(hpath, True)
