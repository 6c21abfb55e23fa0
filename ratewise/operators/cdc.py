"""Change data capture over table states and the change-feed wire format.

``table_changes`` derives the events log capture would publish between two
states of a keyed table.  ``to_envelopes`` writes rows in the feed's wire
format (dates as epoch days, decimals as doubles, instants as ISO strings)
so that the feed decoder can read them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.coerce import to_wire_date, to_wire_timestamp, to_wire_value
from ratewise.sources.feed import RATE_TABLE, RATE_TOPIC


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keyed changes from ``before`` to ``after``.

    ``op`` is ``c`` for a key only in ``after``, ``u`` for a key in both whose
    row differs in any column (NULL-safe), ``d`` for a key only in ``before``.
    Columns: the key, ``op``, and ``before``/``after`` structs of whole rows.
    """
    b = before.select(*key, F.struct(*before.columns).alias("_before"))
    a = after.select(*key, F.struct(*after.columns).alias("_after"))
    joined = b.join(a, list(key), "full_outer")
    op = (F.when(F.col("_before").isNull(), F.lit("c"))
           .when(F.col("_after").isNull(), F.lit("d"))
           .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("u")))
    return (joined.withColumn("op", op).where(F.col("op").isNotNull())
            .select(*key, "op", F.col("_before").alias("before"), F.col("_after").alias("after")))


def wire_image(row: Column) -> Column:
    """A rate row struct in wire types, ready for ``to_json``."""
    return F.struct(
        to_wire_date(row["rate_date"]).alias("rate_date"),
        row["num_code"].alias("num_code"),
        row["char_code"].alias("char_code"),
        row["nominal"].alias("nominal"),
        row["name"].alias("name"),
        to_wire_value(row["value"]).alias("value"),
        to_wire_timestamp(row["load_dttm"]).alias("load_dttm"),
    )


def to_envelopes(events: DataFrame, topic: str = RATE_TOPIC, schema: str = "fx",
                 table: str = RATE_TABLE, partitions: int = 3) -> DataFrame:
    """Change events as feed records (key and value JSON bytes).

    ``events`` has rate_date, char_code, op, seq, and ``before``/``after``
    row structs (either may be NULL).  One key always maps to the same
    partition; offsets are unique numbers.
    """
    key_json = F.to_json(F.struct(to_wire_date(F.col("rate_date")).alias("rate_date"),
                                  F.col("char_code").alias("char_code")))
    before = F.when(F.col("before").isNotNull(), wire_image(F.col("before")))
    after = F.when(F.col("after").isNotNull(), wire_image(F.col("after")))
    envelope = F.to_json(F.struct(
        before.alias("before"), after.alias("after"),
        F.struct(F.lit("rawdb").alias("db"), F.lit(schema).alias("schema"),
                 F.lit(table).alias("table")).alias("source"),
        F.col("op").alias("op"), F.col("seq").alias("seq"),
        F.lit(0).cast("long").alias("ts_ms")), {"ignoreNullFields": "false"})
    part = F.pmod(F.xxhash64(key_json), F.lit(partitions)).cast("int")
    return events.select(
        key_json.cast("binary").alias("key"), envelope.cast("binary").alias("value"),
        F.lit(topic).alias("topic"), part.alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def snapshot_events(table: DataFrame, seq: int = 0) -> DataFrame:
    """Every row of a table once, as a snapshot event (``op = 'r'``)."""
    row = F.struct(*[F.col(c) for c in table.columns])
    return table.select("rate_date", "char_code", F.lit("r").alias("op"), F.lit(seq).cast("long").alias("seq"),
                        F.lit(None).cast(row_type(table)).alias("before"), row.alias("after"))


def row_type(table: DataFrame) -> str:
    return "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in table.schema.fields) + ">"
