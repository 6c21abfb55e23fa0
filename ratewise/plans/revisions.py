"""What the warehouse showed and when: revisions of stage rates, and comparisons with other records of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.numbers import round4
from ratewise.sources.feed import valid_upserts

KEY = ["rate_date", "char_code"]


def rate_revisions(feed: DataFrame) -> DataFrame:
    """Every nominal and value that stage ever showed, with the period in which it did.

    An event is known from its first arrival on.  It was never shown if a later
    change of its key had arrived by then.  Deletes end no period, as stage
    ignores them.  Windows hold the changes of one day's rate of one currency.
    """
    events = (valid_upserts(feed).groupBy(*KEY, "seq")
              .agg(F.min("broker_ts").alias("known_from"), F.any_value(F.struct("nominal", "value")).alias("rate")))
    later = Window.partitionBy(*KEY).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = F.min("known_from").over(later) <= F.col("known_from")
    shown = events.withColumn("overtaken", F.coalesce(overtaken, F.lit(False))).where("NOT overtaken")
    series = Window.partitionBy(*KEY).orderBy("known_from")
    starts = (shown.withColumn("before", F.lag("rate").over(series)).where(~F.col("rate").eqNullSafe(F.col("before"))))
    return starts.select(*KEY, F.row_number().over(series).alias("revision"), "known_from",
                         F.lead("known_from").over(series).alias("known_to"), "rate.nominal", "rate.value")


def stage_differences(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Keys on which raw and stage disagree in nominal or in the value at the warehouse's four decimals."""
    sides = [df.select(*KEY, F.struct("nominal", "value").alias(side)) for df, side in ((raw, "raw"), (stage, "stage"))]
    differs = ((F.col("raw.nominal") != F.col("stage.nominal"))
               | (round4(F.col("raw.value")) != round4(F.col("stage.value"))))
    problem = (F.when(F.col("stage").isNull(), "missing_in_stage").when(F.col("raw").isNull(), "missing_in_raw")
               .when(differs, "differs"))
    return (sides[0].join(sides[1], KEY, "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*KEY, "problem", *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                                       for c in ("nominal", "value") for side in ("raw", "stage")]))


def recheck_alerts(alerts: DataFrame, mart: DataFrame, threshold: str = "0.02") -> DataFrame:
    """Each logged alert beside the mart's present rates, and whether the day still is a move of ``threshold``."""
    now = mart.select("full_date", "char_code", F.struct("rate_value", "rate_prev").alias("now"),
                      F.col("rate_change_pct").alias("current_pct"))
    status = (F.when(F.col("now").isNull(), "no_quote")
              .when(F.struct("rate_value", "rate_prev").eqNullSafe(F.col("now")), "unchanged").otherwise("restated"))
    moves = F.abs("current_pct") >= F.lit(threshold).cast("decimal(18,6)")
    return alerts.join(now, ["full_date", "char_code"], "left").select(
        "alert_id", "full_date", "char_code", status.alias("status"), F.col("now.rate_value").alias("current_rate"),
        F.col("now.rate_prev").alias("current_prev"), "current_pct", F.coalesce(moves, F.lit(False)).alias("still_moves"))
