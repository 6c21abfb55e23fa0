"""Pick the winning row per key.

``max_by`` over a struct is an ordinary aggregate, so Spark combines it
map-side before the shuffle: a hot key costs one partial row per task, not
one task holding all of the key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    Rows tied on the whole order must be identical for a stable result.
    """
    payload = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    won = (df.groupBy(*keys)
             .agg(F.max_by(F.struct(*payload), order_col).alias("_w")))
    return won.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*df.columns)

