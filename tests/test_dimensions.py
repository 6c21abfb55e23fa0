"""Dimensions, type coercion and the warehouse chain on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise import schemas as S
from ratewise.functions.calendar import calendar_row
from ratewise.functions.coerce import coerce_date, coerce_timestamp
from ratewise.operators.quality import currency_dimension_violations
from ratewise.plans import star
from ratewise.plans.warehouse import RateWarehouse
from tests.golden import MART_INPUT, empty, landing_df, landing_rows


def test_calendar_rows(spark):
    days = ["2024-02-29", "2024-12-31", "2025-07-05", "2025-07-06", "2025-07-07"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    rows = {r["full_date"].isoformat(): r for r in df.select(*calendar_row(F.col("d"))).collect()}
    got = [(d, r["date_key"], r["quarter"], r["month_name"], r["day_of_week"], r["day_name"], r["is_weekend"])
           for d, r in sorted(rows.items())]
    assert got == [
        ("2024-02-29", 20240229, 1, "February", 4, "Thursday", False),
        ("2024-12-31", 20241231, 4, "December", 2, "Tuesday", False),
        ("2025-07-05", 20250705, 3, "July", 6, "Saturday", True),
        ("2025-07-06", 20250706, 3, "July", 7, "Sunday", True),
        ("2025-07-07", 20250707, 3, "July", 1, "Monday", False)]


def test_coercions(spark):
    df = spark.createDataFrame([(20270, "2025-07-01T03:00:00Z", "2025-07-01T06:00:00+03:00")],
                               "d int, a string, b string")
    r = df.select(coerce_date(F.col("d"), T.IntegerType()).alias("d"),
                  coerce_timestamp(F.col("a")).alias("a"), coerce_timestamp(F.col("b")).alias("b")).first()
    assert r["d"] == dt.date(2025, 7, 1) and r["a"] == r["b"] == dt.datetime(2025, 7, 1, 3, 0)


def _golden_dimension(spark):
    landing = landing_df(spark)
    return star.build_dim_currency(landing, empty(spark, S.DIM_CURRENCY))


def test_new_code_gets_next_key_and_known_keys_stay(spark):
    dim = _golden_dimension(spark)
    later = landing_df(spark, [("AAA", "2025-07-08", "1.000000"), ("USD", "2025-06-30", "79.000000")])
    updated = {r["char_code"]: r for r in star.build_dim_currency(later, dim).collect()}
    assert updated["AAA"]["currency_key"] == 7 and updated["AAA"]["valid_from"] == dt.date(2025, 7, 8)
    assert updated["USD"]["currency_key"] == 5
    assert updated["USD"]["valid_from"] == dt.date(2025, 7, 1)  # an earlier backfill does not move it
    assert currency_dimension_violations(star.build_dim_currency(later, dim)).count() == 0


def test_type1_update_overwrites_all_attributes(spark):
    dim = _golden_dimension(spark)
    rows = landing_rows([("USD", "2025-07-10", "80.000000")])
    rows = [(d, None, c, 10, "US dollar (new)", v, t) for d, _, c, _, _, v, t in rows]
    later = spark.createDataFrame(rows, S.LANDING)
    usd = [r for r in star.build_dim_currency(later, dim).collect() if r["char_code"] == "USD"][0]
    assert (usd["num_code"], usd["nominal"], usd["name"]) == (None, 10, "US dollar (new)")
    changed = star.refreshed_attributes(later, dim).collect()
    assert [(r["char_code"], r["old_nominal"], r["new_nominal"]) for r in changed] == [("USD", 1, 10)]


def test_day_by_day_keys_follow_first_day(spark):
    rows = [("ZZA", "2025-07-01", "1"), ("AAB", "2025-07-02", "1"), ("MMM", "2025-07-01", "1")]
    dim = star.build_dim_currency(landing_df(spark, rows), empty(spark, S.DIM_CURRENCY),
                                  key_order=("first_date", "char_code"))
    assert sorted((r["currency_key"], r["char_code"]) for r in dim.collect()) == [
        (1, "MMM"), (2, "ZZA"), (3, "AAB")]


def test_duplicate_codes_are_reported(spark):
    rows = [(1, "USD", "840", 1, "a", True, None, None), (1, "EUR", "978", 1, "b", True, None, None),
            (3, "EUR", "978", 1, "b" * 300, True, None, None)]
    dim = spark.createDataFrame(rows, S.nullable(S.DIM_CURRENCY))
    got = sorted((r["currency_key"], r["char_code"], r["rule"]) for r in currency_dimension_violations(dim).collect())
    assert got == [(1, "EUR", "duplicate_code"), (1, "EUR", "duplicate_key"), (1, "USD", "duplicate_key"),
                   (3, "EUR", "duplicate_code"), (3, "EUR", "name_too_long")]


def test_chain_after_empty_stage(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"))
    stage = landing_df(spark).withColumn("seq", F.lit(1).cast("long"))
    wh.store.overwrite(stage, "stage")
    mart = wh.refresh_from_stage()
    assert mart.count() == len(MART_INPUT) == wh.table("fact").count() == wh.table("landing").count()
    dims = (wh.table("dim_date").count(), sorted(map(tuple, wh.table("dim_currency").collect())))
    wh.empty_stage()
    assert wh.refresh_from_stage().count() == 0
    assert wh.table("landing").count() == 0 and wh.table("fact").count() == 0
    assert (wh.table("dim_date").count(), sorted(map(tuple, wh.table("dim_currency").collect()))) == dims


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("55.123450"),), (Decimal("-55.123450"),)], "v decimal(18,6)")
    assert [r[0] for r in df.select(F.col("v").cast("decimal(18,4)")).collect()] == [
        Decimal("55.1235"), Decimal("-55.1235")]


def test_ensure_creates_missing_table_and_keeps_rows(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"))
    assert wh.store.ensure("alerts") is True
    assert wh.table("alerts").count() == 0 and wh.table("alerts").columns == [f.name for f in S.ALERTS.fields]
    row = (1, dt.datetime(2025, 7, 5), dt.date(2025, 7, 4), "CNY", Decimal("33.0000"), Decimal("11.0000"),
           Decimal("22.0000"), Decimal("2.0000"), "DAILY_FX_MOVE_2PCT", "text", "spark", dt.datetime(2025, 7, 5))
    wh.store.append(spark.createDataFrame([row], S.nullable(S.ALERTS)), "alerts")
    assert wh.store.ensure("alerts") is False
    assert wh.table("alerts").count() == 1


def test_calendar_rows_regenerate_the_earlier_dimension(spark):
    from tests.conftest import data_dir
    existing = spark.read.schema(S.nullable(S.DIM_DATE)).parquet(f"{data_dir('sf0.01')}/calendar_days.parquet")
    for locale, cond in [("ru", F.col("month_name") == "январь"), ("en", F.col("month_name") != "январь")]:
        part = existing.where(cond)
        rebuilt = part.select(*calendar_row(F.col("full_date"), locale))
        assert part.count() > 0
        assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, part.collect()))
