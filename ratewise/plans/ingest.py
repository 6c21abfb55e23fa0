"""Loading archived rate documents into the raw rate table.

Documents apply in order of ``requested_at``, then ``doc_id``; inside a
document a later item wins.  A document is loaded whole or not at all: a
failed fetch, a malformed body or a single invalid item rejects it, and the
reasons are kept so the day can be fetched again.  The upsert replaces the
whole row of each key a document carries and leaves other keys alone, so a
restated day with fewer currencies keeps the missing ones.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.calendar import request_date
from ratewise.operators.latest import latest_per_key
from ratewise.operators.quality import RAW_SPEC
from ratewise.schemas import RAW_COLUMNS
from ratewise.sources.tables import PARTITION_COLUMNS, TableStore
from ratewise.sources.xml_rates import document_items, parse_documents

RAW_KEY = ["rate_date", "char_code"]


def parsed_items(docs: DataFrame) -> DataFrame:
    """Every item of every well-formed fetched document, with a validity flag."""
    return document_items(parse_documents(docs))


def _rejections(parsed: DataFrame) -> DataFrame:
    return parsed.select("doc_id", "rate_date", "requested_at", F.explode("reasons").alias("reason"))


def rejections(docs: DataFrame) -> DataFrame:
    """One row per refused document and distinct reason."""
    return _rejections(parse_documents(docs))


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("reasons") == 0)


def accepted_items(docs: DataFrame) -> DataFrame:
    """Items of the documents the ingest loads (all items valid, fetched, well-formed)."""
    return document_items(_accepted(parse_documents(docs)))


def _updates(parsed: DataFrame, now: datetime) -> DataFrame:
    winners = latest_per_key(
        document_items(_accepted(parsed)).select(*RAW_KEY, "num_code", "nominal", "name", "value", "requested_at",
                                                 "doc_id", "item_pos"),
        RAW_KEY, ["requested_at", "doc_id", "item_pos"])
    return winners.select("rate_date", "num_code", "char_code", "nominal", "name", "value",
                          F.lit(now).cast("timestamp").alias("load_dttm"))


def raw_updates(docs: DataFrame, now: datetime) -> DataFrame:
    """The row each key receives from ``docs``: the last item of the last document."""
    return _updates(parse_documents(docs), now)


def newest(existing: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Both tables' rows by key; where both have one, the update stays."""
    both = existing.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)))
    return latest_per_key(both, key, ["_new"]).drop("_new")


def ingest_documents(store: TableStore, docs: DataFrame, now: datetime) -> DataFrame:
    """Upsert ``docs`` into the stored raw table; returns the table as stored.

    Documents are parsed once, into a temporary table.  Refused documents are
    written aside with their reasons.  Only partitions the documents touch are
    rewritten.  Running the same documents again with the same ``now``
    leaves the table unchanged.
    """
    with store.scratch(parse_documents(docs), "documents") as parsed:
        (_rejections(parsed).write
            .parquet(f"{store.root}/raw_rejects/{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"))
        store.merge("raw", _updates(parsed, now), lambda old, new: newest(old, new, RAW_KEY + PARTITION_COLUMNS),
                    RAW_SPEC)
    return store.read("raw")


def raw_from_documents(docs: DataFrame, now: datetime) -> DataFrame:
    """The raw table that ingesting ``docs`` into an empty table gives, as a plan."""
    return raw_updates(docs, now).select(*RAW_COLUMNS)


def _document_rates(docs: DataFrame) -> DataFrame:
    """Per day and code, the first and the last rate that accepted documents gave, and how many differ.

    Inside a document the last item per code counts.  Decimals compare by number.
    """
    per_doc = latest_per_key(
        accepted_items(docs).select("doc_id", "char_code", "rate_date", "requested_at", "item_pos", "value"),
        ["doc_id", "char_code"], ["item_pos"])
    order = F.struct("requested_at", "doc_id")
    return per_doc.groupBy("rate_date", "char_code").agg(
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("final_value"),
        F.count("*").alias("documents"), F.count_distinct("value").alias("distinct_values"))


def restated_rates(docs: DataFrame) -> DataFrame:
    """Rates that later requests of the same day changed."""
    return _document_rates(docs).where(F.col("distinct_values") > 1)


def restatement_rate(docs: DataFrame) -> DataFrame:
    """Per month, the days with loaded rates and the share of them on which a later request changed any."""
    days = _document_rates(docs).groupBy("rate_date").agg(F.max(F.col("distinct_values") > 1).alias("restated"))
    return (days.groupBy(F.trunc("rate_date", "month").alias("month"))
            .agg(F.count("*").alias("days"), F.count_if("restated").alias("restated_days"))
            .withColumn("restatement_rate", F.col("restated_days") / F.col("days")))


def catch_up_days(spark: SparkSession, docs: DataFrame, start: date | str = "2025-07-01",
                  end: date | str = "2027-01-01") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` with its request parameter.

    ``loaded`` tells whether an accepted document exists for the day;
    ``attempts`` counts all archived documents of the day.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(str(start)).cast("date"),
                                                      F.lit(str(end)).cast("date"))).alias("request_day"))
    archived = (parse_documents(docs).groupBy(F.col("rate_date").alias("request_day"))
                .agg(F.count("*").alias("attempts"), F.max(F.size("reasons") == 0).alias("loaded")))
    return (days.join(archived, "request_day", "left")
            .select("request_day", request_date(F.col("request_day")).alias("date_req"),
                    F.coalesce("loaded", F.lit(False)).alias("loaded"),
                    F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts")))
