"""Type normalisation between the change-feed wire and warehouse tables.

On the wire a date is the number of days since 1970-01-01, a decimal is a
double and a timestamp is an ISO-8601 string with ``Z`` or an offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.numbers import double_to_rate

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def coerce_date(c: Column, source_type: T.DataType) -> Column:
    """A date column from a date, a timestamp (its UTC day), ISO text or days since 1970-01-01."""
    if isinstance(source_type, T.DateType):
        return c
    if isinstance(source_type, (T.TimestampNTZType, T.StringType)):
        return c.try_cast("date")
    if isinstance(source_type, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
    return F.date_from_unix_date(c.cast("int"))


def coerce_timestamp(c: Column) -> Column:
    """An instant from an ISO-8601 string with ``Z`` or an offset; NULL if unparseable."""
    return c.try_cast("timestamp")


def to_wire_date(d: Column) -> Column:
    return F.unix_date(d)


def to_wire_timestamp(ts: Column) -> Column:
    """An instant as an ISO-8601 string with microseconds and an offset."""
    return F.date_format(ts, ISO_INSTANT)


def to_wire_value(v: Column) -> Column:
    return v.cast("double")


def from_wire_value(x: Column) -> Column:
    return double_to_rate(x)
