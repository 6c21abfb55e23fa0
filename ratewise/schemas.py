"""Declared schemas of every table the engine reads or writes.

Schemas are always given explicitly: inferring them would, for example, turn
the numeric currency code ``036`` into the integer ``36``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(18, 6)
RATE4 = T.DecimalType(18, 4)

# Archived responses of the daily rate service.
RATE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

# Change records of the raw rate table as delivered by a message topic.
RATE_FEED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

_RATE_ROW = [
    T.StructField("rate_date", T.DateType(), False),
    T.StructField("num_code", T.StringType()),
    T.StructField("char_code", T.StringType(), False),
    T.StructField("nominal", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("value", RATE, False),
    T.StructField("load_dttm", T.TimestampType(), False),
]

# Raw rate table, keyed by (rate_date, char_code).
RAW = T.StructType(_RATE_ROW)
RAW_COLUMNS = [f.name for f in RAW.fields]

# Stage table: raw plus the change-log position that ordered its last write.
STAGE = T.StructType(_RATE_ROW + [T.StructField("seq", T.LongType(), False)])
STAGE_COLUMNS = [f.name for f in STAGE.fields]

# One change of raw: the row after it, what happened, and the number of the publication that told it.
CHANGES = T.StructType(_RATE_ROW + [T.StructField("op", T.StringType(), False), T.StructField("seq", T.LongType(), False)])

# A follower's copy of raw, with each row's last change and the numbers of all its changes.
REPLICA = T.StructType(CHANGES.fields + [T.StructField("seqs", T.ArrayType(T.LongType()), False)])

# Landing table: a full copy of stage without the log position.
LANDING = RAW

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("quarter", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("day_of_week", T.IntegerType(), False),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType(), False),
])

DIM_CURRENCY = T.StructType([
    T.StructField("currency_key", T.LongType(), False),
    T.StructField("char_code", T.StringType(), False),
    T.StructField("num_code", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("name", T.StringType(), False),
    T.StructField("is_active", T.BooleanType(), False),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

FACT = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("currency_key", T.LongType(), False),
    T.StructField("rate_value", RATE4, False),
    T.StructField("load_dttm", T.TimestampType(), False),
])

WIDE_FACT = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("currency_key", T.IntegerType(), False),
    T.StructField("rate_value", RATE, False),
    T.StructField("nominal", T.IntegerType(), False),
    T.StructField("load_dttm", T.TimestampType(), False),
])

MART = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("char_code", T.StringType(), False),
    T.StructField("currency_name", T.StringType(), False),
    T.StructField("nominal", T.IntegerType(), False),
    T.StructField("rate_value", RATE4, False),
    T.StructField("rate_prev", RATE4),
    T.StructField("rate_change_abs", RATE4),
    T.StructField("rate_change_pct", RATE),
    T.StructField("load_dttm", T.TimestampType(), False),
])
MART_COLUMNS = [f.name for f in MART.fields]

ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType(), False),
    T.StructField("alert_dttm", T.TimestampType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("char_code", T.StringType(), False),
    T.StructField("rate_value", RATE4, False),
    T.StructField("rate_prev", RATE4),
    T.StructField("rate_change_abs", RATE4),
    T.StructField("rate_change_pct", RATE4),
    T.StructField("rule_name", T.StringType(), False),
    T.StructField("rule_details", T.StringType()),
    T.StructField("source_system", T.StringType(), False),
    T.StructField("load_dttm", T.TimestampType(), False),
])


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every column nullable, for reading stored files."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
