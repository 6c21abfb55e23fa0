"""The star schema: date and currency dimensions around the daily rate fact.

Dimensions only grow.  The date dimension gains rows for newly observed days
and never changes old ones.  The currency dimension gains new codes with new
surrogate keys and then overwrites the attributes of known codes from their
latest quote (slowly changing dimension, type 1); keys, validity dates and
the active flag of known codes never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import calendar_row, date_key
from ratewise.functions.numbers import round4
from ratewise.operators.joins import maybe_broadcast
from ratewise.operators.keys import greatest, number_rows
from ratewise.schemas import DIM_CURRENCY, DIM_DATE
from ratewise.sources.tables import conform


# ---- date dimension ---------------------------------------------------------

def new_dates(landing: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Observed rate days the date dimension does not hold yet."""
    days = landing.select(F.col("rate_date").alias("full_date")).distinct()
    known = maybe_broadcast(dim_date.select("full_date"))
    return days.join(known, "full_date", "left_anti")


def build_dim_date(landing: DataFrame, dim_date: DataFrame, locale: str = "en") -> DataFrame:
    """Existing rows unchanged plus calendar rows for new days (no gap filling).

    ``locale`` sets the language of new rows' month and day names.
    """
    added = new_dates(landing, dim_date).select(*calendar_row(F.col("full_date"), locale))
    return conform(dim_date, DIM_DATE).unionByName(conform(added, DIM_DATE))


# ---- currency dimension -----------------------------------------------------

def currency_summary(landing: DataFrame) -> DataFrame:
    """Per code: attributes of its latest row, first and last day, row count.

    One aggregation, combined map-side, so a busy code costs one partial row
    per task.
    """
    return (landing.groupBy("char_code")
            .agg(F.max_by(F.struct("num_code", "nominal", "name"), F.col("rate_date")).alias("latest"),
                 F.min("rate_date").alias("first_date"),
                 F.max("rate_date").alias("last_date"),
                 F.count(F.lit(1)).alias("quotes"))
            .select("char_code", "latest.num_code", "latest.nominal", "latest.name",
                    "first_date", "last_date", "quotes"))


def new_currencies(landing: DataFrame, dim_currency: DataFrame,
                   key_order: tuple[str, ...] = ("char_code",),
                   summary: DataFrame | None = None) -> DataFrame:
    """Codes of landing absent from the dimension, with the keys they receive.

    Keys continue after the greatest existing key, ranked by ``key_order``
    (code order by default; first day, then code, for day-by-day loads).
    """
    summary = summary if summary is not None else currency_summary(landing)
    known = maybe_broadcast(dim_currency.select("char_code"))
    fresh = summary.join(known, "char_code", "left_anti")
    # codes are few, and their first letters split them into groups that follow code order
    group = F.substring("char_code", 1, 1) if key_order[0] == "char_code" else F.col(key_order[0])
    keyed = number_rows(fresh, key_order, greatest(dim_currency, "currency_key"), "currency_key", group)
    return keyed.select("char_code", "currency_key", "num_code", "nominal", "name",
                        F.col("first_date").alias("valid_from"))


def refreshed_attributes(landing: DataFrame, dim_currency: DataFrame,
                         summary: DataFrame | None = None) -> DataFrame:
    """Known codes whose attributes differ from their latest landing row."""
    summary = summary if summary is not None else currency_summary(landing)
    s = summary.select("char_code", F.col("num_code").alias("new_num_code"),
                       F.col("nominal").alias("new_nominal"), F.col("name").alias("new_name"))
    d = dim_currency.select("currency_key", "char_code", F.col("num_code").alias("old_num_code"),
                            F.col("nominal").alias("old_nominal"), F.col("name").alias("old_name"))
    changed = (~F.col("old_num_code").eqNullSafe(F.col("new_num_code"))
               | ~F.col("old_nominal").eqNullSafe(F.col("new_nominal"))
               | ~F.col("old_name").eqNullSafe(F.col("new_name")))
    return (d.join(s, "char_code", "inner").where(changed)
             .select("currency_key", "char_code", "old_num_code", "new_num_code",
                     "old_nominal", "new_nominal", "old_name", "new_name"))


def build_dim_currency(landing: DataFrame, dim_currency: DataFrame,
                       key_order: tuple[str, ...] = ("char_code",)) -> DataFrame:
    """Add new codes, then overwrite attributes of known codes (type 1).

    A code's new attributes all come from its row with the greatest
    ``rate_date``; a NULL there overwrites too.
    """
    summary = currency_summary(landing)
    latest = summary.select("char_code", F.lit(True).alias("_seen"),
                            F.col("num_code").alias("_num_code"), F.col("nominal").alias("_nominal"),
                            F.col("name").alias("_name"))
    seen = F.col("_seen").isNotNull()
    known = (dim_currency.join(latest, "char_code", "left")
             .select("currency_key", "char_code",
                     F.when(seen, F.col("_num_code")).otherwise(F.col("num_code")).alias("num_code"),
                     F.when(seen, F.col("_nominal")).otherwise(F.col("nominal")).alias("nominal"),
                     F.when(seen, F.col("_name")).otherwise(F.col("name")).alias("name"),
                     "is_active", "valid_from", "valid_to"))
    added = (new_currencies(landing, dim_currency, key_order, summary)
             .select("currency_key", "char_code", "num_code", "nominal", "name",
                     F.lit(True).alias("is_active"), "valid_from",
                     F.lit(None).cast("date").alias("valid_to")))
    return conform(known, DIM_CURRENCY).unionByName(conform(added, DIM_CURRENCY))


def attribute_versions(landing: DataFrame) -> DataFrame:
    """Each distinct (code, num_code, nominal, name) with the days it covers.

    NULLs group together; case and spaces count.
    """
    return (landing.groupBy("char_code", "num_code", "nominal", "name")
            .agg(F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days")))


def currency_history(landing: DataFrame) -> DataFrame:
    """Currency dimension with history (type 2): one row per run of equal attributes in a code's quotes.

    A return to earlier attributes is a version of its own.  Versions of a code
    follow each other without gaps; the latest one is active and has no end.
    Keys are numbered anew with each build, by code and first day.
    """
    series = Window.partitionBy("char_code").orderBy("rate_date")
    attributes = F.struct("num_code", "nominal", "name")
    before = landing.select("char_code", "rate_date", "num_code", "nominal", "name",
                            F.lag(attributes).over(series).alias("before"))
    # attributes are never NULL as a whole, so a code's first row differs from nothing
    starts = before.where(~attributes.eqNullSafe(F.col("before"))).withColumn("next", F.lead("rate_date").over(series))
    versions = starts.select("char_code", "num_code", "nominal", "name", F.col("next").isNull().alias("is_active"),
                             F.col("rate_date").alias("valid_from"), F.date_sub("next", 1).alias("valid_to"))
    keyed = number_rows(versions, ["char_code", "valid_from"], 0, "currency_key", F.substring("char_code", 1, 1))
    return conform(keyed, DIM_CURRENCY)


def quote_coverage(landing: DataFrame) -> DataFrame:
    """How completely each code is quoted between its first and last day.

    ``span_days`` counts calendar days from first to last quote inclusive;
    ``missing_days`` those without a quote, which flags feeds that skip
    days or stopped for a while.
    """
    summary = currency_summary(landing)
    span = (F.datediff("last_date", "first_date") + 1).cast("long")
    return summary.select("char_code", "first_date", "last_date", "quotes", span.alias("span_days"),
                          (span - F.col("quotes")).alias("missing_days"))


def nominal_changes(landing: DataFrame) -> DataFrame:
    """Days on which a code's quoted nominal differs from its previous quote's.

    A code has at most one landing row per day, so each window partition is
    bounded by the calendar.
    """
    series = Window.partitionBy("char_code").orderBy("rate_date")
    prev = landing.select("char_code", "rate_date", "nominal").withColumn(
        "prev_nominal", F.lag("nominal").over(series))
    return (prev.where(F.col("prev_nominal").isNotNull() & ~F.col("prev_nominal").eqNullSafe(F.col("nominal")))
            .select("char_code", "rate_date", "prev_nominal", "nominal"))


# ---- facts ------------------------------------------------------------------

def build_fact(landing: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """One row per landing row with a known code; rates rounded to 4 decimals."""
    keys = maybe_broadcast(dim_currency.select("char_code", "currency_key"))
    return (landing.join(keys, "char_code", "inner")
            .select(date_key(F.col("rate_date")).alias("date_key"), "currency_key",
                    round4(F.col("value")).alias("rate_value"), "load_dttm"))


def build_wide_fact(landing: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """The declared wide fact: unrounded rates and each row's own nominal."""
    keys = maybe_broadcast(dim_currency.select("char_code", "currency_key"))
    return (landing.join(keys, "char_code", "inner")
            .select(date_key(F.col("rate_date")).alias("date_key"),
                    F.col("currency_key").cast("int").alias("currency_key"),
                    F.col("value").alias("rate_value"), "nominal", "load_dttm"))


def fact_orphans(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Fact rows whose date or currency key is missing from its dimension."""
    dates = dim_date.select("date_key").distinct().withColumn("_d", F.lit(True))
    curs = (dim_currency.select(F.col("currency_key").cast("long").alias("_ck"))
            .distinct().withColumn("_c", F.lit(True)))
    return (fact.withColumn("_ck", F.col("currency_key").cast("long"))
            .join(maybe_broadcast(dates), "date_key", "left")
            .join(maybe_broadcast(curs), "_ck", "left")
            .where(F.col("_d").isNull() | F.col("_c").isNull())
            .select(*fact.columns))


def fact_candidates_missing_keys(landing: DataFrame, dim_date: DataFrame,
                                 dim_currency: DataFrame) -> DataFrame:
    """Landing rows whose computed date key or looked-up currency key is missing."""
    keys = maybe_broadcast(dim_currency.select("char_code", "currency_key"))
    dates = maybe_broadcast(dim_date.select("date_key").distinct()).withColumn("_known_date", F.lit(True))
    cand = (landing.select("rate_date", "char_code")
            .withColumn("date_key", date_key(F.col("rate_date")))
            .join(keys, "char_code", "left")
            .join(dates, "date_key", "left"))
    return (cand.select("rate_date", "char_code", "date_key", "currency_key",
                        F.col("_known_date").isNull().alias("missing_date"),
                        F.col("currency_key").isNull().alias("missing_currency"))
            .where(F.col("missing_date") | F.col("missing_currency")))
