"""Daily exchange-rate alerts.

The rule ``DAILY_FX_MOVE_2PCT`` looks at the mart's latest day (over all
currencies), keeps watched currencies whose change ratio reaches the
threshold in absolute value and appends one alert per hit.

Two readings of the rule exist.  As written, the threshold is 2.0 against a
ratio stored as a fraction, so it fires only when a rate triples, and the
message prints the fraction followed by ``%``.  As intended, the threshold
is 0.02 and the message prints the ratio times 100.  Both are offered; the
filter and the message use the 6-decimal ratio, the stored ratio has 4.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.messages import alert_message, ratio_as_percent, ratio_as_written
from ratewise.operators.keys import greatest, number_rows
from ratewise.plans.mart import WATCHLIST, moves, on_latest_day
from ratewise.schemas import ALERTS
from ratewise.sources.tables import conform

RULE_NAME = "DAILY_FX_MOVE_2PCT"


@dataclass(frozen=True)
class AlertRule:
    name: str = RULE_NAME
    threshold: str = "2.0"
    watchlist: tuple[str, ...] | None = WATCHLIST
    percent_message: bool = False


RULE_AS_WRITTEN = AlertRule()
RULE_AS_INTENDED = AlertRule(threshold="0.02", percent_message=True)


def alert_rows(hits: DataFrame, existing: DataFrame, rule: AlertRule, now: datetime,
               source_system: str = "spark") -> DataFrame:
    """Alerts for mart rows ``hits``, numbered by day and code after the greatest existing id."""
    ratio_text = (ratio_as_percent if rule.percent_message else ratio_as_written)(F.col("rate_change_pct"))
    now_lit = F.lit(now).cast("timestamp")
    shaped = hits.select(
        "full_date", "char_code", "rate_value", "rate_prev", "rate_change_abs",
        F.col("rate_change_pct").cast("decimal(18,4)").alias("rate_change_pct_4"),
        alert_message(F.col("char_code"), ratio_text, F.col("rate_change_abs"),
                      F.col("full_date")).alias("rule_details"))
    numbered = number_rows(shaped, ["full_date", "char_code"], greatest(existing, "alert_id"), "alert_id")
    out = numbered.select(
        "alert_id", now_lit.alias("alert_dttm"), "full_date", "char_code", "rate_value", "rate_prev",
        "rate_change_abs", F.col("rate_change_pct_4").alias("rate_change_pct"),
        F.lit(rule.name).alias("rule_name"), "rule_details",
        F.lit(source_system).alias("source_system"), now_lit.alias("load_dttm"))
    return conform(out, ALERTS)


def _candidates(mart: DataFrame, rule: AlertRule) -> DataFrame:
    hits = moves(mart, rule.threshold)
    if rule.watchlist is not None:
        hits = hits.where(F.col("char_code").isin(*rule.watchlist))
    return hits


def daily_alerts(mart: DataFrame, existing: DataFrame, rule: AlertRule, now: datetime,
                 source_system: str = "spark", skip_existing: bool = False) -> DataFrame:
    """New alerts for the mart's latest day; empty when there is no hit or no day."""
    hits = _candidates(on_latest_day(mart), rule)
    if skip_existing:
        hits = _not_logged(hits, existing, rule)
    return alert_rows(hits, existing, rule, now, source_system)


def backfill_alerts(mart: DataFrame, existing: DataFrame, rule: AlertRule, now: datetime,
                    source_system: str = "spark") -> DataFrame:
    """Alerts over the whole history, skipping any already logged for day, code and rule."""
    hits = _not_logged(_candidates(mart, rule), existing, rule)
    return alert_rows(hits, existing, rule, now, source_system)


def _not_logged(hits: DataFrame, existing: DataFrame, rule: AlertRule) -> DataFrame:
    logged = (existing.where(F.col("rule_name") == rule.name)
              .select("full_date", "char_code").distinct())
    return hits.join(logged, ["full_date", "char_code"], "left_anti")


def duplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Day, code and rule combinations logged more than once."""
    return (alerts.groupBy("full_date", "char_code", "rule_name")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("alert_id").alias("first_alert_id"),
                 F.max("alert_id").alias("last_alert_id"))
            .where(F.col("copies") > 1))


def message_text(mart: DataFrame) -> DataFrame:
    """The as-written alert message for every mart row that has a ratio."""
    return (mart.where(F.col("rate_change_pct").isNotNull())
            .select("date_key", "char_code",
                    alert_message(F.col("char_code"), ratio_as_written(F.col("rate_change_pct")),
                                  F.col("rate_change_abs"), F.col("full_date")).alias("message")))
