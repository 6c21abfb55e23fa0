"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and a folder holding the Parquet inputs
``rate_docs``, ``rate_feed``, ``alert_log``, ``currency_dim`` and
``calendar_days``, and returns a DataFrame.  Jobs that maintain tables write
them under a fresh folder below the session's shared checkpoint folder and
return what they stored.  Reports that use landing or the mart more than once
store it there first, so that the feed is decoded once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas as S
from ratewise.functions.calendar import date_key
from ratewise.operators import cdc
from ratewise.operators import quality as Q
from ratewise.plans import alerts as A
from ratewise.plans import feed_audit as FA
from ratewise.plans import ingest as I
from ratewise.plans import mart as M
from ratewise.plans import rates as R
from ratewise.plans import revisions as RV
from ratewise.plans import stage as ST
from ratewise.plans import star
from ratewise.plans.warehouse import RateWarehouse
from ratewise.sources import feed as FD
from ratewise.sources.federation import stage_mart_comparison
from ratewise.sources.tables import TableStore, new_run_root
from ratewise.sources.xml_rates import MAX_CHAR_CODE
from ratewise.streaming.follow import follow_changes, publish_changes

FEED_FILE = "rate_feed.parquet"
SPLIT_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
FIRST_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
# The time these jobs count as the present: when documents are loaded, and when alerts are raised.
LOAD_TIME = datetime(2027, 1, 2, 6, tzinfo=timezone.utc)
ALERT_TIME = datetime(2027, 1, 2, 7, tzinfo=timezone.utc)
# Up to here changes are in the mart that the refresh job starts from; documents up to here are archived.
REFRESH_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


# ---- inputs -----------------------------------------------------------------

def _read(spark: SparkSession, sf_dir: str, name: str, schema) -> DataFrame:
    """An input table ``<sf_dir>/<name>.parquet`` read with its declared schema."""
    return spark.read.schema(schema).parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def rate_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, sf_dir, "rate_docs", S.RATE_DOCS)


def rate_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, sf_dir, "rate_feed", S.RATE_FEED)


def alert_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, sf_dir, "alert_log", S.nullable(S.ALERTS))


def currency_dim(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, sf_dir, "currency_dim", S.nullable(S.DIM_CURRENCY))


def calendar_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, sf_dir, "calendar_days", S.nullable(S.DIM_DATE))


def _landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing as a plan, for reports that read it once."""
    return ST.landing_from_feed(rate_feed(spark, sf_dir))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, into a fresh folder."""
    path = new_run_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stored(_landing(spark, sf_dir), "landing")


def _seeded(spark: SparkSession, sf_dir: str, job: str, alerts: bool = False) -> RateWarehouse:
    wh = RateWarehouse(spark, new_run_root(spark, job))
    return wh.seed(currency_dim(spark, sf_dir), calendar_days(spark, sf_dir),
                   alert_log(spark, sf_dir) if alerts else None)


def _built_warehouse(spark: SparkSession, sf_dir: str, job: str, alerts: bool = False) -> RateWarehouse:
    """Stage merged from the whole feed, then landing, dimensions, fact and mart."""
    wh = _seeded(spark, sf_dir, job, alerts)
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.refresh_from_stage()
    return wh


# ---- documents and raw ------------------------------------------------------

def parse_rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed items of every well-formed fetched document, with defaults and a validity flag; nothing is loaded."""
    return I.parsed_items(rate_docs(spark, sf_dir)).select(
        "doc_id", "item_pos", "rate_date", "num_code", "char_code", "nominal", "name", "value", "valid")


def rejected_rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents the ingest refuses, one row per reason, so their days can be fetched again."""
    return I.rejections(rate_docs(spark, sf_dir))


def catch_up_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every day from 2025-07-01 to 2027-01-01 with its request parameter, load state and attempts."""
    return I.catch_up_days(spark, rate_docs(spark, sf_dir))


def restated_document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that later requests of the same day changed, to audit how often rates are restated."""
    return I.restated_rates(rate_docs(spark, sf_dir))


def document_restatement_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, the share of rate days whose published rates a later request changed."""
    return I.restatement_rate(rate_docs(spark, sf_dir))


def follow_changes_after_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A follower's copy of raw after a snapshot and the streamed changes of two more loads."""
    root = new_run_root(spark, "follow")
    wh, follower = RateWarehouse(spark, f"{root}/warehouse"), TableStore(spark, f"{root}/follower")
    requested, start = F.col("requested_at"), F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc))
    for now, end in ((FIRST_RUN_TIME, FIRST_RUN_TIME), (REFRESH_TIME, REFRESH_TIME), (LOAD_TIME, None)):
        later = requested >= start
        wh.ingest(rate_docs(spark, sf_dir).where(later if end is None else later & (requested < F.lit(end))), now)
        publish_changes(wh.store, f"{root}/changes")
        copy = follow_changes(follower, f"{root}/changes", f"{root}/checkpoint")
        start = F.lit(end)
    return copy


def reconcile_documents_with_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys on which the rates from documents and the replicated stage disagree."""
    return RV.stage_differences(I.raw_from_documents(rate_docs(spark, sf_dir), LOAD_TIME),
                                ST.stage_from_feed(rate_feed(spark, sf_dir)))


def ingest_rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All archived documents upserted into a fresh raw table, later requests winning."""
    wh = RateWarehouse(spark, new_run_root(spark, "ingest"))
    return wh.ingest(rate_docs(spark, sf_dir), LOAD_TIME)


def _two_runs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = docs.where(F.col("requested_at") < F.lit(SPLIT_TIME).cast("timestamp"))
    second = docs.where(F.col("requested_at") >= F.lit(SPLIT_TIME).cast("timestamp"))
    return first, second


def ingest_rate_documents_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two ingest runs against one stored raw table, as a restarted daily job."""
    wh = RateWarehouse(spark, new_run_root(spark, "ingest-incremental"))
    first, second = _two_runs(rate_docs(spark, sf_dir))
    wh.ingest(first, FIRST_RUN_TIME)
    return wh.ingest(second, LOAD_TIME)


def _raw_states(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw after the first incremental run, and after the second."""
    first, second = _two_runs(rate_docs(spark, sf_dir))
    before = _stored(I.raw_from_documents(first, FIRST_RUN_TIME), "raw-before")
    return before, _stored(I.newest(before, I.raw_updates(second, LOAD_TIME), I.RAW_KEY), "raw-after")


def derive_raw_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change events between raw after the first incremental run and the final raw."""
    before, after = _raw_states(spark, sf_dir)
    changes = cdc.table_changes(before, after, I.RAW_KEY)
    return changes.where(F.col("op") != "d").select(
        "rate_date", "char_code", "op", F.col("before.value").alias("value_before"),
        F.col("after.value").alias("value_after"), F.col("after.load_dttm").alias("load_dttm_after"))


def snapshot_then_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot events of raw after the first run, then its later changes, as feed records.

    Snapshot events carry ``seq`` 0 and changes ``seq`` 1, so per key the
    change always follows its snapshot; decoding the records with the feed
    reader and replaying them reaches the final raw table.
    """
    before, after = _raw_states(spark, sf_dir)
    snap = cdc.snapshot_events(before, seq=0)
    changes = cdc.table_changes(before, after, I.RAW_KEY).where(F.col("op") != "d")
    changes = changes.select("rate_date", "char_code", "op", F.lit(1).cast("long").alias("seq"),
                             "before", "after")
    events = snap.unionByName(changes)
    return cdc.to_envelopes(events).select(
        "partition", "offset", F.get_json_object(F.col("value").cast("string"), "$.op").alias("op"),
        F.get_json_object(F.col("value").cast("string"), "$.seq").cast("long").alias("seq"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def stage_raw_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows encoded as change records and decoded back as the stage reads them."""
    raw = I.raw_from_documents(rate_docs(spark, sf_dir), LOAD_TIME)
    fits = raw.where(F.coalesce(F.char_length("num_code"), F.lit(0)) <= MAX_CHAR_CODE)
    records = cdc.to_envelopes(cdc.snapshot_events(fits, seq=0))
    decoded = FD.valid_upserts(records)
    return decoded.select(*S.RAW_COLUMNS)


def mart_from_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """XML documents to raw, raw snapshot to stage, then the star schema and mart."""
    wh = _seeded(spark, sf_dir, "mart-from-documents")
    raw = wh.ingest(rate_docs(spark, sf_dir), LOAD_TIME)
    wh.replicate_batch(cdc.to_envelopes(cdc.snapshot_events(raw, seq=0)))
    return wh.refresh_from_stage()


# ---- change feed and stage --------------------------------------------------

def decode_change_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered rate-table change record decoded into typed columns, for audit and reuse."""
    return FA.decoded_events(rate_feed(spark, sf_dir))


def feed_schema_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change records the stage cannot take, with the first rule each breaks."""
    return FA.schema_violations(rate_feed(spark, sf_dir))


def replicate_feed_to_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The change feed streamed into stage from its checkpoint, then read back."""
    wh = RateWarehouse(spark, new_run_root(spark, "replicate"))
    return wh.replicate(f"{sf_dir}/{FEED_FILE}")


def stage_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stage as it stood at 2025-01-01 00:00 UTC, from the records received before then."""
    return ST.stage_as_of(rate_feed(spark, sf_dir), F.lit(SPLIT_TIME).cast("timestamp"))


def captured_source_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source raw table rebuilt from its feed with deletes applied."""
    return FA.source_state(rate_feed(spark, sf_dir))


def ignored_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys deleted at the source whose rows the stage keeps, since deletes are not replicated."""
    return FA.ignored_deletes(rate_feed(spark, sf_dir))


def late_feed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid change events arriving 30 or more days after their rate day."""
    return FA.late_events(rate_feed(spark, sf_dir), min_days=30)


def feed_rejects_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records set aside by the replication, counted per broken rule and month."""
    return FA.rejects_by_month(rate_feed(spark, sf_dir))


def rate_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rate the stage ever showed, with the period in which it showed it."""
    return RV.rate_revisions(rate_feed(spark, sf_dir))


# ---- landing and dimensions -------------------------------------------------

def load_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage merged from the whole feed, then copied in full into landing."""
    wh = RateWarehouse(spark, new_run_root(spark, "landing"))
    wh.replicate_batch(rate_feed(spark, sf_dir))
    return wh.load_landing()


def build_date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earlier date dimension extended with calendar rows for newly observed days."""
    wh = _seeded(spark, sf_dir, "dim-date")
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.load_landing()
    return wh.build_dim_date()


def build_currency_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earlier currency dimension with new codes keyed and known codes refreshed (type 1)."""
    wh = _seeded(spark, sf_dir, "dim-currency")
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.load_landing()
    return wh.build_dim_currency()


def build_currency_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The currency dimension with history (type 2): each run of equal attributes and the days it holds for."""
    wh = RateWarehouse(spark, new_run_root(spark, "currency-history"))
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.load_landing()
    return wh.build_currency_history()


def build_rate_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily rate fact (date key, surrogate currency key, rate at 4 decimals), rebuilt in full."""
    wh = _seeded(spark, sf_dir, "fact")
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.load_landing()
    wh.build_dim_currency()
    return wh.build_fact()


def build_wide_rate_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The wide fact with 6-decimal rates and each row's own nominal, written only without orphans."""
    wh = _seeded(spark, sf_dir, "wide-fact")
    wh.replicate_batch(rate_feed(spark, sf_dir))
    wh.load_landing()
    wh.build_dim_date()
    wh.build_dim_currency()
    return wh.build_wide_fact()


def check_fact_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing rows whose date or currency is missing from the dimensions as they stood before."""
    return star.fact_candidates_missing_keys(_landing(spark, sf_dir), calendar_days(spark, sf_dir),
                                             currency_dim(spark, sf_dir))


def check_currency_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constraint violations of the rebuilt currency dimension; empty means it may be written."""
    dim = star.build_dim_currency(_stored_landing(spark, sf_dir), currency_dim(spark, sf_dir))
    return Q.currency_dimension_violations(dim)


def new_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observed rate days the date dimension does not hold yet."""
    days = star.new_dates(_landing(spark, sf_dir), calendar_days(spark, sf_dir))
    return days.select("full_date", date_key(F.col("full_date")).alias("date_key"))


def new_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes absent from the currency dimension with the keys and attributes they will receive."""
    return star.new_currencies(_stored_landing(spark, sf_dir), currency_dim(spark, sf_dir))


def currency_attribute_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known codes whose attributes the type 1 update changes, old and new side by side."""
    return star.refreshed_attributes(_landing(spark, sf_dir), currency_dim(spark, sf_dir))


def currency_attribute_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct attribute version of every code with the days it covers."""
    return star.attribute_versions(_landing(spark, sf_dir))


def first_seen_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each code's first and latest quoted day and its number of quotes."""
    return star.currency_summary(_landing(spark, sf_dir)).select("char_code", "first_date", "last_date", "quotes")


def currency_quote_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per code, the calendar days in its quoted span and how many of them lack a quote."""
    return star.quote_coverage(_landing(spark, sf_dir))


def nominal_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a code's nominal changed, which the mart shows as a price jump."""
    return star.nominal_changes(_landing(spark, sf_dir))


def incremental_dimension_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dimension a day-by-day replay of landing leaves behind.

    Replaying one day per run keys each new code on the first day it is
    seen, then by code within that day, and leaves every code with the
    attributes of the last day it appeared.  That outcome is computed in one
    pass rather than one job per day.
    """
    return star.build_dim_currency(_stored_landing(spark, sf_dir), currency_dim(spark, sf_dir),
                                   key_order=("first_date", "char_code"))


# ---- rates per unit -----------------------------------------------------------

def daily_rates_in_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each currency's rate per unit for every calendar day between its first and last quote."""
    return R.rates_in_force(_landing(spark, sf_dir))


def monthly_rate_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Opening, closing, lowest, highest and average rate per currency and month."""
    return R.monthly_summary(_landing(spark, sf_dir))


def suspect_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored rates that look wrong: zeros, and moves far beyond the currency's usual size."""
    return R.suspect_rates(_stored_landing(spark, sf_dir))


# ---- fact, mart and reports -------------------------------------------------

def _mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing = _stored_landing(spark, sf_dir)
    dim_date = star.build_dim_date(landing, calendar_days(spark, sf_dir))
    dim_currency = star.build_dim_currency(landing, currency_dim(spark, sf_dir))
    return _stored(M.build_mart(star.build_fact(landing, dim_currency), dim_date, dim_currency), "mart")


def build_fx_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exchange-rate mart rebuilt through the stored chain (stage to mart) and read back."""
    return _built_warehouse(spark, sf_dir, "mart").table("mart")


def refresh_mart_after_corrections(spark: SparkSession, sf_dir: str, since: datetime = REFRESH_TIME) -> DataFrame:
    """The stored mart of an earlier moment brought up to date; returns the rates that this added or altered."""
    wh, feed = _seeded(spark, sf_dir, "mart-refresh"), rate_feed(spark, sf_dir)
    received = F.col("timestamp") < F.lit(since)
    wh.replicate_batch(feed.where(received))
    wh.refresh_from_stage()
    wh.replicate_batch(feed.where(~received))
    return wh.refresh_mart()


def latest_mart_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest day in the mart, the day the alert run examines."""
    return M.latest_day(_mart(spark, sf_dir))


def large_moves_all_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every mart row whose change ratio reaches 2.0 in absolute value (the written rule over history)."""
    return M.large_moves(_mart(spark, sf_dir), "2.0")


def latest_day_moves_all_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every code that moved at least two percent on the mart's latest day."""
    return M.latest_day_moves(_mart(spark, sf_dir), "0.02")


def latest_watchlist_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest quote of each watched code with its change, for a daily briefing."""
    return M.latest_watchlist_rates(_mart(spark, sf_dir))


def rates_on_day(spark: SparkSession, sf_dir: str, day: str = "2026-06-01") -> DataFrame:
    """The mart's rate sheet for one day (default 2026-06-01); a day without quotes gives no rows."""
    return M.rates_on_day(_mart(spark, sf_dir), day)


def quote_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quotes whose previous quote is more than one calendar day older."""
    return M.quote_gaps(_mart(spark, sf_dir))


def alert_message_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alert message for every mart row that has a change ratio."""
    return A.message_text(_mart(spark, sf_dir))


def duplicate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts that reruns logged more than once for the same day, code and rule."""
    return A.duplicate_alerts(alert_log(spark, sf_dir))


def recheck_logged_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged alert beside the mart's present rates, to find those raised on rates corrected since."""
    return RV.recheck_alerts(alert_log(spark, sf_dir), _mart(spark, sf_dir))


def generate_fx_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts appended by the rule as written (ratio >= 2.0 on the latest day); returns the new rows."""
    wh = _built_warehouse(spark, sf_dir, "alerts", alerts=True)
    return wh.append_alerts(A.RULE_AS_WRITTEN, ALERT_TIME)


def generate_fx_alerts_intended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts appended by the intended two-percent rule on the latest day; returns the new rows."""
    wh = _built_warehouse(spark, sf_dir, "alerts-intended", alerts=True)
    return wh.append_alerts(A.RULE_AS_INTENDED, ALERT_TIME)


def alert_backfill_skip_existing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intended-rule alerts over all history, skipping those already logged; returns the new rows."""
    wh = _built_warehouse(spark, sf_dir, "alert-backfill", alerts=True)
    return wh.append_alerts(A.RULE_AS_INTENDED, ALERT_TIME, backfill=True)


def ensure_alert_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alert table after making sure it exists; stored alerts are kept."""
    wh = RateWarehouse(spark, new_run_root(spark, "ensure-alerts")).seed(alerts=alert_log(spark, sf_dir))
    wh.store.ensure("alerts")
    return wh.table("alerts")


def nightly_warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly chain from the streamed feed to alerts; returns the mart."""
    wh = _seeded(spark, sf_dir, "nightly", alerts=True)
    return wh.nightly(f"{sf_dir}/{FEED_FILE}", now=ALERT_TIME)


def reload_after_empty_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chain rerun after stage is emptied; returns the surviving currency dimension."""
    wh = _seeded(spark, sf_dir, "reload-empty", alerts=True)
    wh.nightly(f"{sf_dir}/{FEED_FILE}", now=ALERT_TIME)
    wh.empty_stage()
    wh.refresh_from_stage()
    return wh.table("dim_currency")


def federated_stage_mart_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One SQL query over the stage store and the warehouse's mart."""
    stage_store = RateWarehouse(spark, new_run_root(spark, "stage-store"))
    stage_store.replicate_batch(rate_feed(spark, sf_dir))
    stage_path = stage_store.store.path("stage")
    warehouse = RateWarehouse(spark, new_run_root(spark, "warehouse"), paths={"stage": stage_path})
    warehouse.seed(currency_dim(spark, sf_dir), calendar_days(spark, sf_dir))
    warehouse.refresh_from_stage()
    return stage_mart_comparison(spark, stage_path, warehouse.store.path("mart"))
