"""Surrogate keys: consecutive numbers in a sort order, without sorting all rows in one task.

Rows are ranked inside groups that follow each other in the order, such as
days.  A group's first number comes from the sizes of the groups before it:
only these sizes, one row per group, are summed up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest(df: DataFrame, column: str) -> Column:
    """The greatest value of a column, 0 for an empty table, as a subquery that runs with its use."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0))


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int, name: str,
                group: Column | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... following ``order``.

    ``order`` must be unique per row for the numbering to be deterministic.
    ``group`` never falls along the order and is never NULL; by default it is
    the first column of the order.  Both the number of groups and their sizes
    should be bounded, as those of days and of one day's rows are.
    """
    first = F.lit(start).cast("long") if isinstance(start, int) else start.cast("long")
    grouped = df.withColumn("_group", F.col(order[0]) if group is None else group)
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("_group").agg(F.count("*").alias("_size"))
              .select("_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(*order)))
    return (ranked.join(starts, "_group").withColumn(name, first + F.col("_before") + F.col("_rank"))
            .drop("_group", "_before", "_rank"))
