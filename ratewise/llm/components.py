"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in the links (a, b).

    Each turn takes the smallest component among an id and its neighbours and then that component's own one, so
    distances halve.  Every step is a join and a combined minimum; a hub with many links is no single task's work.
    """
    both = work.store(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    found = work.store(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        met = found.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        roots = found.select(F.col("id").alias("root"), F.col("component").alias("beyond"))
        after = work.store(met.join(roots, F.col("component") == F.col("root")).select(
            "id", "before", F.least("component", "beyond").alias("component")), f"{name}-{turn}")
        found = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return found
