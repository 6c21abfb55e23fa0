"""The warehouse chain: stage, landing, dimensions, fact, mart and alerts.

``RateWarehouse`` holds the stored tables under one root and runs each step
in order.  Every step reads what the previous one stored (so the fact uses
the currency keys that were written), validates its output against the
table's declared constraints and writes only when the output is valid.  A
failed check raises and leaves the tables as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import quality as Q
from ratewise.plans import alerts as A
from ratewise.plans import ingest as I
from ratewise.plans import mart as M
from ratewise.plans import mart_refresh as MR
from ratewise.plans import stage as ST
from ratewise.plans import star
from ratewise.schemas import STAGE
from ratewise.sources.mixed_types import union_stores
from ratewise.sources.tables import PARTITION_COLUMNS, TableStore
from ratewise.streaming.replicate import DEFAULT_FILES_PER_TRIGGER, replicate_feed


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


class RateWarehouse:
    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None,
                 key_buckets: int | None = None):
        """``paths`` places named tables elsewhere, e.g. a stage held in another store.

        ``key_buckets`` (1 by default) splits each month of raw, stage and mart
        by code hash; on a large stage pick it so a (month, bucket) folder
        holds a few hundred megabytes.  It is stored with the tables.
        """
        self.spark = spark
        self.store = TableStore(spark, root, paths, key_buckets)

    # ---- seeding and inspection --------------------------------------------

    def seed(self, dim_currency: DataFrame | None = None, dim_date: DataFrame | None = None,
             alerts: DataFrame | None = None) -> RateWarehouse:
        """Start from tables left by an earlier warehouse (dimensions, alert log).

        Dimensions are read in place until they are first rebuilt; the alert
        log is copied, because alerts are appended to it.
        """
        if dim_currency is not None:
            self.store.seed("dim_currency", dim_currency)
        if dim_date is not None:
            self.store.seed("dim_date", dim_date)
        if alerts is not None:
            self.store.overwrite(alerts, "alerts")
        return self

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    # ---- raw and stage -----------------------------------------------------

    def ingest(self, docs: DataFrame, now: datetime | None = None) -> DataFrame:
        return I.ingest_documents(self.store, docs, now or _utc_now())

    def replicate(self, feed_dir: str, file_glob: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
        """Stream feed files into stage; resumes from ``checkpoint``."""
        ckpt = checkpoint or f"{self.store.root}/_checkpoints/stage"
        return replicate_feed(self.spark, feed_dir, self.store, ckpt, file_glob, max_files_per_trigger)

    def replicate_batch(self, feed: DataFrame) -> DataFrame:
        """Merge a batch of feed records into stage, as one stream batch would."""
        ST.upsert_stage(self.store, feed)
        return self.store.read("stage")

    def empty_stage(self) -> None:
        self.store.overwrite(self.store.empty("stage"), "stage")

    # ---- warehouse ---------------------------------------------------------

    def load_landing(self, stores: Sequence[DataFrame] = ()) -> DataFrame:
        """Replace landing by a full copy of stage, or of ``stores`` that hold parts of it in types of their own."""
        self.store.recover("stage")
        stage = union_stores(stores, STAGE) if stores else self.store.read("stage")
        return self.store.overwrite(Q.require_valid(stage, Q.STAGE_SPEC).drop("seq"), "landing")

    def _rebuild(self, name: str, new: DataFrame, spec: Q.TableSpec) -> DataFrame:
        """Check a table's new contents, which may come from its old ones, and put them in its place."""
        self.store.publish(new, name, spec)
        return self.store.read(name)

    def build_dim_date(self) -> DataFrame:
        new = star.build_dim_date(self.store.read("landing"), self.store.read("dim_date"))
        return self._rebuild("dim_date", new, Q.DIM_DATE_SPEC)

    def build_dim_currency(self, key_order: tuple[str, ...] = ("char_code",)) -> DataFrame:
        new = star.build_dim_currency(self.store.read("landing"), self.store.read("dim_currency"), key_order)
        return self._rebuild("dim_currency", new, Q.DIM_CURRENCY_SPEC)

    def build_currency_history(self) -> DataFrame:
        return self._rebuild("currency_history", star.currency_history(self.store.read("landing")), Q.HISTORY_SPEC)

    def build_fact(self) -> DataFrame:
        fact = star.build_fact(self.store.read("landing"), self.store.read("dim_currency"))
        return self._rebuild("fact", fact, Q.FACT_SPEC)

    def build_wide_fact(self) -> DataFrame:
        dim_date, dim_currency = self.store.read("dim_date"), self.store.read("dim_currency")
        wide = star.build_wide_fact(self.store.read("landing"), dim_currency)
        if not star.fact_orphans(wide, dim_date, dim_currency).isEmpty():
            raise Q.ConstraintViolation("wide_fact: rows without a matching dimension row")
        return self._rebuild("wide_fact", wide, Q.WIDE_FACT_SPEC)

    def build_mart(self) -> DataFrame:
        """The mart rebuilt in full from fact and dimensions."""
        mart = M.build_mart(self.store.read("fact"), self.store.read("dim_date"), self.store.read("dim_currency"))
        with self.store.scratch(mart, "mart") as checked:
            Q.require_valid(checked, Q.MART_SPEC)
            # until the mart is whole again, a refresh has to look at every month
            self.store.count_all_as_changed("stage")
            self.store.overwrite(checked, "mart")
        self.store.forget_changes("stage")
        return self.store.read("mart")

    def refresh_mart(self) -> DataFrame:
        """Bring the stored mart up to date with what was merged into stage since it was last written.

        Landing, dimensions and fact are reloaded; of the mart only months with affected rows are.  Returns the rows
        that are new or show another rate or previous rate, as kept in the warehouse's ``mart_changes`` folder.  A
        refresh that was stopped is done again by the next one.
        """
        self.store.recover("mart")
        self._load_star()
        stage, stored = (self.store.read(t, keep_partition=True) for t in ("stage", "mart"))
        months = self.store.changed_months("stage")
        if months is None:
            months = [r[0] for r in stage.select(PARTITION_COLUMNS[0]).distinct().collect()]
        report = f"{self.store.root}/mart_changes/{uuid.uuid4().hex[:12]}"
        dim_currency = self.store.read("dim_currency")
        with self.store.scratch(MR.changed_quotes(stage, stored, months), "changed") as changed, \
                self.store.scratch(MR.affected_rows(changed, stage, dim_currency), "affected") as affected:
            MR.published_changes(affected, stored).write.parquet(report)
            relabelled = MR.relabelled_rows(stored, dim_currency).join(affected, MR.KEY, "left_anti")
            self.store.merge("mart", affected.unionByName(relabelled),
                             lambda old, new: I.newest(old, new, MR.KEY + PARTITION_COLUMNS), Q.MART_SPEC)
        self.store.forget_changes("stage")
        return self.spark.read.parquet(report)

    def append_alerts(self, rule: A.AlertRule = A.RULE_AS_WRITTEN, now: datetime | None = None,
                      source_system: str = "spark", skip_existing: bool = False,
                      backfill: bool = False) -> DataFrame:
        """Append new alerts; returns only the appended rows (possibly none)."""
        now = now or _utc_now()
        self.store.ensure("alerts")
        existing = self.store.read("alerts")
        before = existing.agg(F.max("alert_id").alias("m")).first()["m"] or 0
        if backfill:
            new = A.backfill_alerts(self.store.read("mart"), existing, rule, now, source_system)
        else:
            new = A.daily_alerts(self.store.read("mart"), existing, rule, now, source_system, skip_existing)
        with self.store.scratch(new, "alerts") as found:
            if not found.isEmpty():
                self.store.append(Q.require_valid(found, Q.ALERT_SPEC), "alerts")
        return self.store.read("alerts").where(F.col("alert_id") > F.lit(before))

    def _load_star(self) -> None:
        self.load_landing()
        self.build_dim_date()
        self.build_dim_currency()
        self.build_fact()

    def refresh_from_stage(self) -> DataFrame:
        """Landing, both dimensions, fact and mart, in order; returns the mart."""
        self._load_star()
        return self.build_mart()

    def nightly(self, feed_dir: str, file_glob: str | None = None, rule: A.AlertRule = A.RULE_AS_WRITTEN,
                now: datetime | None = None) -> DataFrame:
        """The whole nightly chain from the change feed to alerts; returns the mart."""
        self.replicate(feed_dir, file_glob)
        mart = self.refresh_from_stage()
        self.append_alerts(rule, now)
        return mart
