"""Parallelism guards for narrow inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A single Parquet file with one row group is read by one task; CPU-heavy
    decoding after it would then run on one core.  Inputs large enough to
    matter arrive in many splits and pass through untouched, so this never
    adds a shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < target
    except Exception:
        return df
    return df.repartition(target) if narrow else df


def fence(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before anything above it.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the predicate.  For costly expressions, such as a JSON
    parse used by several predicates, that re-evaluates them once per use.
    Passing the row through a one-element ``inline`` generator
    keeps later predicates above the point where the columns are computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
