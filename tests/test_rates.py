"""Rates per unit, amounts in roubles, and comparisons of raw with stage."""

import datetime as dt
from decimal import Decimal

from ratewise.plans import rates as R
from ratewise.plans import revisions as RV
from tests.golden import landing_df


def test_amounts_take_the_rate_in_force(spark):
    landing = landing_df(spark, [("JPY", "2025-07-02", "50"), ("JPY", "2025-07-04", "0"), ("USD", "2025-07-01", "80"),
                                 ("USD", "2025-07-05", "90")])
    ledger = [(1, "JPY", 2, 10.0), (2, "JPY", 9, 10.0), (3, "JPY", 1, 10.0), (4, "USD", 4, 1.0), (5, "USD", 5, None),
              (6, None, 5, 1.0), (7, "USD", None, 1.0), (7, "usd", 5, 1.0)]
    df = spark.createDataFrame([(k, c, d and dt.date(2025, 7, d), a) for k, c, d, a in ledger],
                               "entry int, char_code string, day date, amount double")
    found = sorted((r.entry, r.quoted_on and r.quoted_on.day, r.amount_rub) for r in R.convert_amounts(df, landing).collect()
                   if r.entry != 7)
    assert found == [(1, 2, 5.0), (2, 2, 5.0), (3, None, None), (4, 1, 80.0), (5, 5, None), (6, None, None)]
    assert R.convert_amounts(df, landing).count() == len(ledger)
    assert R.convert_amounts(df.limit(0), landing).count() == 0


def test_a_new_nominal_is_no_move(spark):
    rows = [("AAA", f"2025-07-0{k}", v) for k, v in enumerate(["7.01", "7.02", "7.02", "7.03", "9"], 1)]
    landing = landing_df(spark, rows).collect()
    rescaled = [r if r.rate_date.day < 3 else (*r[:3], 10, r[4], r[5] * 10, r[6]) for r in landing]
    for table in (landing, rescaled):
        found = R.suspect_rates(spark.createDataFrame(table, landing_df(spark).schema)).collect()
        assert [(r.rate_date.day, r.reason) for r in found] == [(5, "jump")]
    assert R.suspect_rates(landing_df(spark, rows[1:3])).count() == 0


def test_differences_of_raw_and_stage(spark):
    raw = landing_df(spark, [("AAA", "2025-07-01", "1.00004"), ("BBB", "2025-07-01", "1"), ("CCC", "2025-07-01", "1.00005")])
    stage = landing_df(spark, [("AAA", "2025-07-01", "1"), ("bbb", "2025-07-01", "1"), ("CCC", "2025-07-01", "1")])
    found = {(r.char_code, r.problem, r.raw_value, r.stage_value) for r in RV.stage_differences(raw, stage).collect()}
    one = Decimal("1.000000")
    assert found == {("BBB", "missing_in_stage", one, None), ("bbb", "missing_in_raw", None, one),
                     ("CCC", "differs", Decimal("1.000050"), one)}
