"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes as Catalyst estimates it, that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


UNKNOWN_SIZE = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, taken from file sizes; runs no job.

    When the estimate cannot be read (for example over Spark Connect) the
    size counts as unknown, i.e. large.
    """
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return UNKNOWN_SIZE


def maybe_broadcast(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast when its estimated size is within the limit.

    Above the limit no hint is given and Spark plans a shuffle join; with
    adaptive execution it may still switch to a broadcast at run time when
    the real size turns out small.
    """
    limit = BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
