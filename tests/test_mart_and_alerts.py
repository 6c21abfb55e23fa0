"""The mart and alert rules on the hand-made golden quotes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratewise import schemas as S
from ratewise.plans import alerts as A
from ratewise.plans import mart as M
from ratewise.plans import star
from tests.golden import MART_EXPECTED, dec, empty, landing_df


def _mart(spark, landing=None):
    landing = landing if landing is not None else landing_df(spark)
    dim_date = star.build_dim_date(landing, empty(spark, S.DIM_DATE))
    dim_cur = star.build_dim_currency(landing, empty(spark, S.DIM_CURRENCY))
    return M.build_mart(star.build_fact(landing, dim_cur), dim_date, dim_cur), dim_cur


def test_golden_mart(spark):
    mart, dim_cur = _mart(spark)
    got = {(r["char_code"], r["full_date"].isoformat()):
           (r["rate_value"], r["rate_prev"], r["rate_change_abs"], r["rate_change_pct"]) for r in mart.collect()}
    assert got.keys() == MART_EXPECTED.keys()
    for key, expect in MART_EXPECTED.items():
        assert got[key] == tuple(dec(v) for v in expect), key
    keys = {r["char_code"]: r["currency_key"] for r in dim_cur.collect()}
    assert keys == {"AUD": 1, "CNY": 2, "EUR": 3, "JPY": 4, "USD": 5, "ZZZ": 6}


def test_each_currency_has_one_first_row(spark):
    mart, _ = _mart(spark)
    firsts = mart.where(F.col("rate_prev").isNull()).groupBy("char_code").count().collect()
    assert sorted((r["char_code"], r["count"]) for r in firsts) == [
        (c, 1) for c in ["AUD", "CNY", "EUR", "JPY", "USD", "ZZZ"]]


NOW = dt.datetime(2025, 7, 5, 7, 0, tzinfo=dt.timezone.utc)


def _alerts(spark, rule, landing=None, existing=None, **kw):
    mart, _ = _mart(spark, landing)
    existing = existing if existing is not None else empty(spark, S.ALERTS)
    return A.daily_alerts(mart, existing, rule, NOW, **kw)


def test_rule_as_written_fires_only_on_tripled_rate(spark):
    rows = _alerts(spark, A.RULE_AS_WRITTEN).collect()
    assert [r["char_code"] for r in rows] == ["CNY"]
    r = rows[0]
    assert r["rate_change_pct"] == Decimal("2.0000")
    assert r["rule_details"] == "Курс CNY изменился на 2.000000% (22.0000 руб.) за день 2025-07-04"
    assert r["alert_id"] == 1 and r["rule_name"] == "DAILY_FX_MOVE_2PCT" and r["source_system"] == "spark"


def test_rule_as_intended_uses_six_decimal_ratio(spark):
    rows = sorted(_alerts(spark, A.RULE_AS_INTENDED).collect(), key=lambda r: r["alert_id"])
    assert [(r["alert_id"], r["char_code"]) for r in rows] == [(1, "CNY"), (2, "USD")]
    assert rows[1]["rule_details"] == "Курс USD изменился на -2.0000% (-1.6320 руб.) за день 2025-07-04"


def test_latest_day_is_global(spark):
    from tests.golden import MART_INPUT, landing_df as ldf
    later = ldf(spark, MART_INPUT + [("AUD", "2025-07-05", "55.200000")])
    assert _alerts(spark, A.RULE_AS_INTENDED, landing=later).count() == 0


def test_skip_existing_makes_rerun_add_nothing(spark):
    first = _alerts(spark, A.RULE_AS_INTENDED)
    again = _alerts(spark, A.RULE_AS_INTENDED, existing=first, skip_existing=True)
    assert again.count() == 0
    repeated = _alerts(spark, A.RULE_AS_INTENDED, existing=first)
    assert sorted(r["alert_id"] for r in repeated.collect()) == [3, 4]


def test_empty_mart_gives_no_alerts(spark):
    mart = spark.createDataFrame([], S.nullable(S.MART))
    assert A.daily_alerts(mart, empty(spark, S.ALERTS), A.RULE_AS_INTENDED, NOW).count() == 0
    assert M.latest_day(mart).collect()[0]["latest_day"] is None
