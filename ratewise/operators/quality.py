"""Constraint checks run before a table is written.

Parquet enforces neither keys nor NOT NULL, so every writer checks the
declared constraints first and refuses to write on any violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a table about to be written breaks its declared constraints."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (rule, column, key text) the rows of ``df`` break.

    Row rules (NULLs, lengths) are checked in one pass; each key or unique
    column set costs one aggregation.
    """
    key_text = (F.to_json(F.struct(*[F.col(k) for k in spec.key])) if spec.key
                else F.lit(None).cast("string"))
    row_checks = ([F.when(F.col(c).isNull(), F.struct(F.lit("null").alias("rule"), F.lit(c).alias("column")))
                   for c in spec.not_null]
                  + [F.when(F.char_length(F.col(c)) > n, F.struct(F.lit("too_long").alias("rule"),
                                                                  F.lit(c).alias("column")))
                     for c, n in spec.max_length.items()])
    parts = []
    if row_checks:
        broken = F.filter(F.array(*row_checks), lambda v: v.isNotNull())
        parts.append(df.select(F.explode(broken).alias("v"), key_text.alias("key"))
                     .select("v.rule", "v.column", "key"))
    for cols in ([list(spec.key)] if spec.key else []) + [list(u) for u in spec.unique]:
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit("duplicate").alias("rule"), F.lit(",".join(cols)).alias("column"),
                                F.to_json(F.struct(*[F.col(c) for c in cols])).alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_valid(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``df`` unchanged, or raise when it breaks ``spec``."""
    bad = violations(df, spec).limit(5).collect()
    if bad:
        shown = "; ".join(f"{r['rule']} {r['column']} {r['key']}" for r in bad)
        raise ConstraintViolation(f"{spec.name}: {shown}")
    return df


RAW_SPEC = TableSpec("raw", key=("rate_date", "char_code"),
                     not_null=("rate_date", "num_code", "char_code", "nominal", "name", "value", "load_dttm"),
                     max_length={"num_code": 10, "char_code": 3})
STAGE_SPEC = TableSpec("stage", key=("rate_date", "char_code"),
                       not_null=("rate_date", "char_code", "nominal", "name", "value", "load_dttm", "seq"),
                       max_length={"num_code": 3, "char_code": 3})
DIM_DATE_SPEC = TableSpec("dim_date", key=("date_key",),
                          not_null=("date_key", "full_date", "year", "quarter", "month", "day",
                                    "day_of_week", "is_weekend"),
                          max_length={"month_name": 20, "day_name": 20})
DIM_CURRENCY_SPEC = TableSpec("dim_currency", key=("currency_key",), unique=(("char_code",),),
                              not_null=("currency_key", "char_code", "name", "is_active"),
                              max_length={"char_code": 10, "num_code": 10, "name": 255})
HISTORY_SPEC = TableSpec("currency_history", key=("currency_key",), unique=(("char_code", "valid_from"),),
                         not_null=("currency_key", "char_code", "name", "is_active", "valid_from"))
FACT_SPEC = TableSpec("fact", key=("date_key", "currency_key"),
                      not_null=("date_key", "currency_key", "rate_value", "load_dttm"))
WIDE_FACT_SPEC = TableSpec("wide_fact", key=("date_key", "currency_key"),
                           not_null=("date_key", "currency_key", "rate_value", "nominal", "load_dttm"))
MART_SPEC = TableSpec("mart", key=("date_key", "char_code"),
                      not_null=("date_key", "full_date", "char_code", "currency_name", "nominal",
                                "rate_value", "load_dttm"),
                      max_length={"char_code": 10, "currency_name": 255})
ALERT_SPEC = TableSpec("alerts", key=("alert_id",),
                       not_null=("alert_id", "alert_dttm", "full_date", "char_code", "rate_value",
                                 "rule_name", "source_system", "load_dttm"))


def currency_dimension_violations(dim: DataFrame) -> DataFrame:
    """Rows of a currency dimension that break its constraints, one per rule.

    Rules: duplicate_key, duplicate_code, null_code, null_name, code_too_long,
    num_code_too_long, name_too_long.  Lengths count characters.
    """
    dup_key = (dim.groupBy("currency_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .join(dim, "currency_key").select("currency_key", "char_code",
                                                 F.lit("duplicate_key").alias("rule")))
    dup_code = (dim.where(F.col("char_code").isNotNull())
                .groupBy("char_code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .join(dim, "char_code").select("currency_key", "char_code",
                                               F.lit("duplicate_code").alias("rule")))
    checks = [
        ("null_code", F.col("char_code").isNull()),
        ("null_name", F.col("name").isNull()),
        ("code_too_long", F.char_length("char_code") > 10),
        ("num_code_too_long", F.char_length("num_code") > 10),
        ("name_too_long", F.char_length("name") > 255),
    ]
    row_rules = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                         lambda r: r.isNotNull())
    per_row = dim.select("currency_key", "char_code", F.explode(row_rules).alias("rule"))
    return dup_key.unionByName(dup_code).unionByName(per_row).distinct()
