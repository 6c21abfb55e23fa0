"""Rates per single unit of currency, from landing quotes.

A quote gives roubles for ``nominal`` units, and a currency's nominal changes
over time.  These reports divide by each quote's own nominal, so such a change
is no move.  Quotes with a value or nominal of 0 give no rate.

Series are windows over one currency, which has at most one quote a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewise.operators.joins import maybe_broadcast


def _series() -> WindowSpec:
    return Window.partitionBy("char_code").orderBy("rate_date")


def _has_rate() -> Column:
    return (F.col("value") != 0) & (F.col("nominal") != 0)


def _per_unit() -> Column:
    return F.col("value").cast("double") / F.col("nominal")


def rates_in_force(landing: DataFrame, until: Column | None = None) -> DataFrame:
    """A rate for every calendar day from a code's first quote to its last one.

    Each quote holds until the day before the next; ``until`` carries the last
    one on to a later day.  Quotes are spread over their days where they stand:
    nothing is joined with a calendar.
    """
    last = F.col("rate_date") if until is None else F.greatest("rate_date", until)
    held = (landing.where(_has_rate()).select("char_code", "rate_date", "nominal", "value")
            .withColumn("next", F.lead("rate_date").over(_series())))
    days = F.sequence("rate_date", F.coalesce(F.date_sub("next", 1), last))
    return held.select("char_code", F.explode(days).alias("day"), F.col("rate_date").alias("quoted_on"), "nominal",
                       "value", _per_unit().alias("rate_per_unit"))


def convert_amounts(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """The ledger with each amount in roubles at the rate in force on its day, however old the quote.

    ``ledger`` has char_code, day and amount besides columns of its own.
    ``quoted_on`` and ``amount_rub`` are NULL where a currency has no quote yet.
    Rates are joined by code and day, so a busy currency is spread over its days.
    """
    rates = rates_in_force(landing, ledger.agg(F.max("day")).scalar()).select(
        "char_code", "day", "quoted_on", "nominal", "value")
    return (ledger.join(maybe_broadcast(rates), ["char_code", "day"], "left")
            .select(*[ledger[c] for c in ledger.columns], "quoted_on",
                    (ledger["amount"] * F.col("value").cast("double") / F.col("nominal")).alias("amount_rub")))


def monthly_summary(landing: DataFrame) -> DataFrame:
    """Opening, closing, lowest, highest and average rate of each code and month with quotes."""
    quotes = landing.where(_has_rate()).select("char_code", "rate_date", _per_unit().alias("rate"))
    return (quotes.groupBy("char_code", F.trunc("rate_date", "month").alias("month"))
            .agg(F.count("*").alias("quotes"), F.min_by("rate", "rate_date").alias("opening"),
                 F.max_by("rate", "rate_date").alias("closing"), F.min("rate").alias("lowest"),
                 F.max("rate").alias("highest"), F.avg("rate").alias("average")))


def suspect_rates(landing: DataFrame, factor: float = 5.0) -> DataFrame:
    """Quotes that look wrong: zeros, and moves over ``factor`` times the median move of their code.

    Moves compare a rate with the previous one that isn't zero, however old.
    """
    quotes = landing.select("char_code", "rate_date", "nominal", "value", _has_rate().alias("usable"))
    before = F.lag(F.struct("nominal", "value")).over(_series())
    moves = (quotes.where("usable").withColumns({"before": before, "rate": _per_unit()})
             .withColumn("prev_rate", F.col("before.value").cast("double") / F.col("before.nominal")))
    # doubles of equal rates with different nominals can differ in their last digit; decimals tell
    same = F.col("value") * F.col("before.nominal") == F.col("before.value") * F.col("nominal")
    moves = (moves.withColumn("move", F.when(same, 0.0).otherwise(F.col("rate") / F.col("prev_rate") - 1))
             .withColumn("usual_move", F.percentile(F.abs("move"), 0.5).over(Window.partitionBy("char_code"))))
    jumps = moves.where(F.abs("move") > factor * F.col("usual_move")).select(
        "char_code", "rate_date", F.lit("jump").alias("reason"), "rate", "prev_rate", "move", "usual_move")
    numbers = [F.lit(None).cast("double").alias(c) for c in ("rate", "prev_rate", "move", "usual_move")]
    zeros = quotes.where("NOT usable").select("char_code", "rate_date", F.lit("zero").alias("reason"), *numbers)
    return jumps.union(zeros)
