"""Previous value within a key, ordered by a log position, without hot-key tasks.

``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to one task,
so one very busy key would make one very long task.  Here the order column
(a log position such as ``seq``) is cut into fixed-width buckets: the window
runs per (key, bucket), so no window group holds more than ``bucket_width``
positions.  The first row of each bucket takes the last value of the key's
previous non-empty bucket, found by a second, much smaller window over one
row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def lag_by_position(df: DataFrame, keys: Sequence[str], position: str, value: str, out: str,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: ``value`` of the row with the next lower ``position`` in the same key.

    Positions must be unique within a key; the first row of a key gets NULL.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_width)).cast("long"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(position)
    local = (bucketed
             .withColumn("_prev", F.lag(value).over(in_bucket))
             .withColumn("_first", F.row_number().over(in_bucket) == 1))
    last_of_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.max_by(value, position).alias("_last"))
    carry = (last_of_bucket
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")))
             .select(*keys, "_bucket", "_carry"))
    return (local.join(carry, keys + ["_bucket"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_bucket", "_prev", "_first", "_carry"))
