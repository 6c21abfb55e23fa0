"""Decoding and validation of the raw rate table's change feed.

Each record carries a JSON key ``{"rate_date": epoch_day, "char_code": ..}``
and a JSON change envelope ``{"before", "after", "source", "op", "seq",
"ts_ms"}``, or no value at all (a tombstone).  Envelopes are parsed once into
Spark's VARIANT type, which keeps the JSON type of every field, so the stage
schema can be enforced exactly: an unknown field, a missing field, a value of
the wrong JSON type, a NULL in a required field and an over-long code are
each detected with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.coerce import coerce_timestamp, from_wire_value
from ratewise.operators.partitioning import fence, spread

RATE_TOPIC = "rawdb.fx.daily_rates_raw"
RATE_TABLE = "daily_rates_raw"

# Fields of a row image and the JSON kind each must have.
ROW_FIELDS = {
    "rate_date": "int",
    "num_code": "string",
    "char_code": "string",
    "nominal": "int",
    "name": "string",
    "value": "number",
    "load_dttm": "string",
}
NULLABLE_FIELDS = ("num_code",)
STAGE_CODE_LENGTH = 3

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INT_TYPES + ("FLOAT", "DOUBLE")


def _json_kind_ok(kind: str, type_name: Column) -> Column:
    if kind == "int":
        return type_name.isin(*_INT_TYPES)
    if kind == "number":
        return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")
    return type_name == "STRING"


def envelopes(feed: DataFrame) -> DataFrame:
    """One row per record with its envelope parsed; nothing is filtered.

    Columns: partition, offset, topic, broker_ts, is_tombstone, key_date,
    key_code, op, seq, source_table, and the after and before images
    (variants).
    """
    key = F.try_parse_json(F.col("key").cast("string"))
    env = F.try_parse_json(F.col("value").cast("string"))
    parsed = (spread(feed)
        .select(
            "partition", "offset", "topic", F.col("timestamp").alias("broker_ts"),
            F.col("value").isNull().alias("is_tombstone"),
            F.date_from_unix_date(F.try_variant_get(key, "$.rate_date", "int")).alias("key_date"),
            F.try_variant_get(key, "$.char_code", "string").alias("key_code"),
            env.alias("env"))
        .select(
            "partition", "offset", "topic", "broker_ts", "is_tombstone", "key_date", "key_code",
            F.try_variant_get("env", "$.op", "string").alias("op"),
            F.try_variant_get("env", "$.seq", "bigint").alias("seq"),
            F.try_variant_get("env", "$.source.table", "string").alias("source_table"),
            F.variant_get("env", "$.after", "variant").alias("after"),
            F.variant_get("env", "$.before", "variant").alias("before")))
    return fence(parsed)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def rate_events(feed: DataFrame) -> DataFrame:
    """Records of the rate table: right topic, an envelope, right source table.

    Tombstones are dropped.  Adds ``has_after`` (False for deletes) and
    ``image``, the after image or, for deletes, the before image.
    """
    # Topic and tombstone tests use raw columns, so they reach the Parquet scan.
    ev = envelopes(feed.where((F.col("topic") == RATE_TOPIC) & F.col("value").isNotNull()))
    return (ev
        .where(F.col("source_table") == RATE_TABLE)
        .withColumn("has_after", _present(F.col("after")))
        .withColumn("image", F.when(F.col("has_after"), F.col("after")).otherwise(F.col("before"))))


def _field(image: Column, name: str) -> Column:
    return F.variant_get(image, f"$.{name}", "variant")


def violation(image: Column) -> Column:
    """The first stage rule an image breaks, or NULL when it is valid.

    Rules in order: ``unknown_field``, ``missing_field``, ``bad_type``,
    ``null_field`` (a NULL other than num_code), ``too_long`` (num_code or
    char_code over 3 characters).
    """
    keys = F.json_object_keys(F.to_json(image))
    allowed = F.array(*[F.lit(k) for k in ROW_FIELDS])
    unknown = F.size(F.array_except(keys, allowed)) > 0
    missing = F.lit(False)
    bad_type = F.lit(False)
    null_field = F.lit(False)
    for name, kind in ROW_FIELDS.items():
        v = _field(image, name)
        type_name = F.schema_of_variant(v)
        missing = missing | v.isNull()
        is_null = F.coalesce(F.is_variant_null(v), F.lit(False))
        typed_ok = _json_kind_ok(kind, type_name)
        if kind == "int":
            typed_ok = typed_ok & F.try_variant_get(image, f"$.{name}", "int").isNotNull()
        bad_type = bad_type | (v.isNotNull() & ~is_null & ~F.coalesce(typed_ok, F.lit(False)))
        if name not in NULLABLE_FIELDS:
            null_field = null_field | is_null
    ts_text = F.try_variant_get(image, "$.load_dttm", "string")
    bad_type = bad_type | (ts_text.isNotNull() & coerce_timestamp(ts_text).isNull())
    value_double = F.try_variant_get(image, "$.value", "double")
    bad_type = bad_type | (value_double.isNotNull() & from_wire_value(value_double).isNull())
    too_long = (F.coalesce(F.char_length(F.try_variant_get(image, "$.num_code", "string")), F.lit(0))
                > STAGE_CODE_LENGTH) | (
                F.coalesce(F.char_length(F.try_variant_get(image, "$.char_code", "string")), F.lit(0))
                > STAGE_CODE_LENGTH)
    is_object = F.coalesce(F.schema_of_variant(image).startswith("OBJECT"), F.lit(False))
    return (F.when(~is_object, F.lit("bad_type"))
             .when(unknown, F.lit("unknown_field"))
             .when(missing, F.lit("missing_field"))
             .when(bad_type, F.lit("bad_type"))
             .when(null_field, F.lit("null_field"))
             .when(too_long, F.lit("too_long")))


def typed_image(image: Column) -> list[Column]:
    """The seven row columns of an image, typed; missing fields give NULL."""
    return [
        F.date_from_unix_date(F.try_variant_get(image, "$.rate_date", "int")).alias("rate_date"),
        F.try_variant_get(image, "$.num_code", "string").alias("num_code"),
        F.try_variant_get(image, "$.char_code", "string").alias("char_code"),
        F.try_variant_get(image, "$.nominal", "int").alias("nominal"),
        F.try_variant_get(image, "$.name", "string").alias("name"),
        from_wire_value(F.try_variant_get(image, "$.value", "double")).alias("value"),
        coerce_timestamp(F.try_variant_get(image, "$.load_dttm", "string")).alias("load_dttm"),
    ]


# The shape ``schema_of_variant`` reports for a valid image (fields sorted by name).
_INT_PATTERN = "(?:TINYINT|SMALLINT|INT|BIGINT)"
_NUMBER_PATTERN = r"(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
VALID_SHAPE = (
    "^OBJECT<char_code: STRING, load_dttm: STRING, name: STRING, "
    f"nominal: {_INT_PATTERN}, num_code: (?:STRING|VOID), rate_date: {_INT_PATTERN}, "
    f"value: {_NUMBER_PATTERN}>$"
)


def classified_events(feed: DataFrame) -> DataFrame:
    """Rate-table events with ``reason`` (NULL when valid) and typed image columns.

    Deletes keep their before image in the typed columns and have a NULL
    reason; ``has_after`` tells them apart.  The image's shape is checked
    with one pattern match; the rule-by-rule diagnosis runs only for images
    that fail it.
    """
    ev = rate_events(feed)
    typed = ev.select(
        "partition", "offset", "broker_ts", "op", "seq", "key_date", "key_code", "has_after", "image",
        F.schema_of_variant(F.col("image")).alias("_shape"), *typed_image(F.col("image")))
    fast_ok = (F.col("_shape").rlike(VALID_SHAPE)
               & F.col("rate_date").isNotNull() & F.col("nominal").isNotNull()
               & F.col("value").isNotNull() & F.col("load_dttm").isNotNull()
               & (F.coalesce(F.char_length("num_code"), F.lit(0)) <= STAGE_CODE_LENGTH)
               & (F.char_length("char_code") <= STAGE_CODE_LENGTH))
    reason = (F.when(~F.col("has_after") | F.coalesce(fast_ok, F.lit(False)), F.lit(None).cast("string"))
               .otherwise(violation(F.col("image"))))
    return fence(typed.select(
        "partition", "offset", "broker_ts", "op", "seq", "key_date", "key_code", "has_after",
        reason.alias("reason"), "rate_date", "num_code", "char_code", "nominal", "name", "value", "load_dttm"))


def valid_upserts(feed: DataFrame) -> DataFrame:
    """Events the stage accepts: an after image that passes every rule."""
    return (classified_events(feed)
            .where(F.col("has_after") & F.col("reason").isNull())
            .select("partition", "offset", "broker_ts", "op", "seq",
                    "rate_date", "num_code", "char_code", "nominal", "name", "value", "load_dttm"))
