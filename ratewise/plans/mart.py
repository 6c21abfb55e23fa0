"""The exchange-rate mart and the reports read from it.

Each fact row is joined to its day and its currency, and compared with the
currency's previous observation, however old: ``rate_prev``, the signed
difference and the change ratio, all in exact decimals.  The nominal comes
from today's currency dimension, so it labels all of history.

The previous observation is a ``lag`` over a window partitioned by currency.
A currency has at most one row per day, so a window partition holds at most
one row per calendar day, whatever the data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.numbers import change_abs, change_ratio
from ratewise.operators.joins import maybe_broadcast
from ratewise.schemas import MART_COLUMNS

WATCHLIST = ("USD", "EUR", "CNY")
REPORT_COLUMNS = ["full_date", "char_code", "nominal", "rate_value", "rate_prev",
                  "rate_change_abs", "rate_change_pct"]


def build_mart(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    days = maybe_broadcast(dim_date.select("date_key", "full_date"))
    currencies = maybe_broadcast(dim_currency.select(
        "currency_key", "char_code", F.col("name").alias("currency_name"), "nominal"))
    star = fact.join(days, "date_key", "inner").join(currencies, "currency_key", "inner")
    series = Window.partitionBy("currency_key").orderBy("full_date")
    return with_changes(star.withColumn("rate_prev", F.lag("rate_value").over(series)))


def with_changes(quotes: DataFrame) -> DataFrame:
    """Mart rows of quotes that carry their previous rate: difference and ratio are added."""
    rate, prev = F.col("rate_value"), F.col("rate_prev")
    return quotes.withColumns({"rate_change_abs": change_abs(rate, prev),
                               "rate_change_pct": change_ratio(rate, prev)}).select(*MART_COLUMNS)


def latest_day(mart: DataFrame) -> DataFrame:
    """One row: the greatest ``full_date`` over the whole mart (NULL when empty)."""
    return mart.agg(F.max("full_date").alias("latest_day"))


def on_latest_day(mart: DataFrame) -> DataFrame:
    """Mart rows of the latest day, found by a scalar subquery over the mart."""
    day = latest_day(mart)
    return mart.join(F.broadcast(day), mart["full_date"] == day["latest_day"], "inner").drop("latest_day")


def moves(mart: DataFrame, threshold: float | str) -> DataFrame:
    """Rows whose absolute change ratio reaches ``threshold`` (NULL never passes)."""
    return mart.where(F.abs(F.col("rate_change_pct")) >= F.lit(str(threshold)).cast("decimal(18,6)"))


def large_moves(mart: DataFrame, threshold: float | str = "2.0") -> DataFrame:
    return moves(mart, threshold).select(*REPORT_COLUMNS)


def latest_day_moves(mart: DataFrame, threshold: float | str = "0.02") -> DataFrame:
    return moves(on_latest_day(mart), threshold).select(*REPORT_COLUMNS)


def rates_on_day(mart: DataFrame, day: date | str) -> DataFrame:
    """The rate sheet of one day; a day without quotes gives no rows."""
    return mart.where(F.col("full_date") == F.lit(str(day)).cast("date")).select(*REPORT_COLUMNS)


def latest_watchlist_rates(mart: DataFrame, codes: tuple[str, ...] = WATCHLIST) -> DataFrame:
    """Each watched code's latest quote (codes without quotes are absent)."""
    watched = mart.where(F.col("char_code").isin(*codes))
    last = (watched.groupBy("char_code")
            .agg(F.max_by(F.struct("full_date", "nominal", "rate_value", "rate_prev", "rate_change_pct"),
                          F.col("full_date")).alias("r")))
    return last.select("char_code", "r.full_date", "r.nominal", "r.rate_value", "r.rate_prev",
                       "r.rate_change_pct")


def quote_gaps(mart: DataFrame) -> DataFrame:
    """Quotes whose previous quote is more than one calendar day older."""
    series = Window.partitionBy("char_code").orderBy("full_date")
    prev = mart.select("char_code", "full_date").withColumn("prev_date", F.lag("full_date").over(series))
    return (prev.where(F.col("prev_date").isNotNull())
            .withColumn("gap_days", F.datediff("full_date", "prev_date").cast("int"))
            .where(F.col("gap_days") > 1)
            .select("char_code", "full_date", "prev_date", "gap_days"))
