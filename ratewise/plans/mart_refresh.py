"""Bringing a stored mart up to date with changed quotes, without rebuilding it.

A quote shows in two mart rows: its own, and the next one of its currency,
which holds it as previous rate.  Changed quotes are found by comparing stage
and mart in the months that were written since the last refresh.  Only the
series of their currencies are read beyond those months, to find the quotes
around them, and only months that hold an affected row are rewritten.

The mart labels all history with a currency's present name and nominal.  Where
the dimension changed these, the stored rows of that currency get new labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import date_key
from ratewise.functions.numbers import round4
from ratewise.operators.joins import maybe_broadcast
from ratewise.plans.mart import with_changes
from ratewise.schemas import MART_COLUMNS
from ratewise.sources.tables import PARTITION_COLUMN

KEY = ["full_date", "char_code"]
REPORTED = ["rate_value", "rate_prev", "rate_change_pct"]


def quotes(stage: DataFrame) -> DataFrame:
    """Stage rows as the mart shows them."""
    return stage.select(F.col("rate_date").alias("full_date"), "char_code", round4(F.col("value")).alias("rate_value"),
                        "load_dttm", *[c for c in stage.columns if c == PARTITION_COLUMN])


def changed_quotes(stage: DataFrame, mart: DataFrame, months: list[int]) -> DataFrame:
    """Keys of quotes in ``months`` that the mart lacks or shows with another rate or load time.

    ``stage`` and ``mart`` come with their month, so only these months are read.
    """
    in_months = F.col(PARTITION_COLUMN).isin(months)
    shown = mart.where(in_months).select(*KEY, F.struct("rate_value", "load_dttm").alias("shown"))
    return (quotes(stage).where(in_months).join(shown, KEY, "left")
            .where(~F.struct("rate_value", "load_dttm").eqNullSafe(F.col("shown"))).select(*KEY))


def _labels(dim_currency: DataFrame) -> DataFrame:
    return maybe_broadcast(dim_currency.select("char_code", F.col("name").alias("currency_name"), "nominal"))


def affected_rows(changed: DataFrame, stage: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Mart rows of the changed quotes and of the quote after each."""
    codes = maybe_broadcast(changed.select("char_code").distinct())
    series = Window.partitionBy("char_code").orderBy("full_date")
    marked = (quotes(stage).drop(PARTITION_COLUMN).join(codes, "char_code", "left_semi")
              .join(changed.withColumn("changed", F.lit(True)), KEY, "left"))
    around = marked.withColumns({"rate_prev": F.lag("rate_value").over(series),
                                 "after_changed": F.lag("changed").over(series)})
    rows = around.where("changed OR after_changed").join(_labels(dim_currency), "char_code")
    return with_changes(rows.withColumn("date_key", date_key(F.col("full_date"))))


def relabelled_rows(mart: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Stored rows whose currency has another name or nominal by now, with the new ones."""
    old = mart.select(*[c for c in MART_COLUMNS if c not in ("currency_name", "nominal")],
                      F.struct("currency_name", "nominal").alias("old"))
    return (old.join(_labels(dim_currency), "char_code")
            .where(~F.struct("currency_name", "nominal").eqNullSafe(F.col("old"))).select(*MART_COLUMNS))


def published_changes(rows: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows that are new in the mart, or show another rate or previous rate than the stored ones.

    ``change`` is ``new``, ``rate`` or ``previous``; the ``old_`` columns hold the stored values.
    """
    stored = mart.select(*KEY, F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in REPORTED])

    def differs(column: str):
        return ~F.col(column).eqNullSafe(F.col(f"old_{column}"))

    change = (F.when(F.col("known").isNull(), "new").when(differs("rate_value"), "rate")
              .when(differs("rate_prev"), "previous"))
    return (rows.join(stored, KEY, "left").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*KEY, "change", *[f"{old}{c}" for c in REPORTED for old in ("old_", "")]))
