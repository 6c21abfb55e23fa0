"""Small hand-made inputs shared by the golden tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ratewise import schemas as S

LOAD_TIME = dt.datetime(2025, 7, 5, 6, 0, 0)

# (char_code, rate_date, value): the golden mart input, one row per quote.
MART_INPUT = [
    ("AUD", "2025-07-01", "55.123450"), ("AUD", "2025-07-04", "55.123449"),
    ("CNY", "2025-07-01", "11.000000"), ("CNY", "2025-07-02", "11.000000"), ("CNY", "2025-07-04", "33.000000"),
    ("EUR", "2025-07-02", "90.000000"), ("EUR", "2025-07-04", "91.799900"),
    ("JPY", "2025-07-01", "200.000000"), ("JPY", "2025-07-02", "200.000300"), ("JPY", "2025-07-04", "210.000000"),
    ("USD", "2025-07-01", "80.000000"), ("USD", "2025-07-02", "81.600000"), ("USD", "2025-07-04", "79.968000"),
    ("ZZZ", "2025-07-01", "11.000000"), ("ZZZ", "2025-07-02", "0.000000"), ("ZZZ", "2025-07-04", "5.000000"),
]

# (char_code, rate_date) -> (rate_value, rate_prev, rate_change_abs, rate_change_pct)
MART_EXPECTED = {
    ("AUD", "2025-07-01"): ("55.1235", None, None, None),
    ("AUD", "2025-07-04"): ("55.1234", "55.1235", "-0.0001", "-0.000002"),
    ("CNY", "2025-07-01"): ("11.0000", None, None, None),
    ("CNY", "2025-07-02"): ("11.0000", "11.0000", "0.0000", "0.000000"),
    ("CNY", "2025-07-04"): ("33.0000", "11.0000", "22.0000", "2.000000"),
    ("EUR", "2025-07-02"): ("90.0000", None, None, None),
    ("EUR", "2025-07-04"): ("91.7999", "90.0000", "1.7999", "0.019999"),
    ("JPY", "2025-07-01"): ("200.0000", None, None, None),
    ("JPY", "2025-07-02"): ("200.0003", "200.0000", "0.0003", "0.000002"),
    ("JPY", "2025-07-04"): ("210.0000", "200.0003", "9.9997", "0.049998"),
    ("USD", "2025-07-01"): ("80.0000", None, None, None),
    ("USD", "2025-07-02"): ("81.6000", "80.0000", "1.6000", "0.020000"),
    ("USD", "2025-07-04"): ("79.9680", "81.6000", "-1.6320", "-0.020000"),
    ("ZZZ", "2025-07-01"): ("11.0000", None, None, None),
    ("ZZZ", "2025-07-02"): ("0.0000", "11.0000", "-11.0000", "-1.000000"),
    ("ZZZ", "2025-07-04"): ("5.0000", "0.0000", "5.0000", None),
}


def landing_rows(rows=MART_INPUT, load_time=LOAD_TIME):
    out = []
    for code, day, value in rows:
        out.append((dt.date.fromisoformat(day), "999", code, 100 if code == "JPY" else 1, code,
                    Decimal(value), load_time))
    return out


def landing_df(spark: SparkSession, rows=MART_INPUT):
    return spark.createDataFrame(landing_rows(rows), S.LANDING)


def empty(spark: SparkSession, schema):
    return spark.createDataFrame([], S.nullable(schema))


def dec(text):
    return None if text is None else Decimal(text)
