"""K-d tree sharding: documents split at weighted medians until each leaf holds its share of bytes.

Every document is a point of metadata: size, language, source, id.  A node
with more than one leaf to fill is cut along the dimension in which its
documents spread widest, where the bytes on both sides match the leaves they
get.  Equal values are told apart by a hash of the id, so a hot source or
language splits like any other.

The cut of every node of a level is found at once, digit by digit: each step
sums bytes per node and digit, combined within tasks first, and picks the
digit that holds the weighted median.  What reaches the driver is one row per
node.  Texts are read once, for their sizes and checksums.

Null texts have no bytes.  Null metadata counts as a value of its own.
Repeated rows are sharded one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace, broadcast_if_small

#: A place along a dimension and the hash that tells equal ones apart have so many bits each.
PLACE_BITS = 30
DIGIT_BITS = 12
ROWS_NUMBERED_TOGETHER = 10_000
DIMENSIONS = ("size", "lang", "source", "doc_id")


def _place(points: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """Each row's places from 0 to 2**30 - 1 along the dimensions: numbers by value, others by hash."""
    kinds, top = dict(points.dtypes), (1 << PLACE_BITS) - 1
    numbers = [c for c in dimensions if kinds[c] in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    ends = points.agg(*[f(c).cast("double") for c in numbers for f in (F.min, F.max)]).first() if numbers else []
    places = {c: F.pmod(F.xxhash64(c), F.lit(top + 1)) for c in dimensions}
    for k, c in enumerate(numbers):
        low, high = ends[2 * k] or 0.0, ends[2 * k + 1] or 0.0
        places[c] = F.coalesce(((F.col(c) - low) / ((high - low) or 1.0) * top).cast("long"), F.lit(0))
    return F.array(*places.values())


def _cuts(points: DataFrame, nodes: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """For each node with several leaves: its dimension, the key at its weighted median, and how many leaves go left.

    ``nodes`` has the number of leaves by the node's first leaf.
    """
    if max(nodes.values()) == 1:
        return []
    spark = points.sparkSession
    spread = (points.select("shard", F.posexplode("places").alias("dimension", "place"))
              .groupBy("shard", "dimension").agg((F.max("place") - F.min("place")).alias("width"))
              .groupBy("shard").agg(F.max(F.struct("width", -F.col("dimension"))).alias("widest")))
    weight = points.groupBy("shard").agg(F.sum("size").alias("bytes"))
    found = {r.shard: [-r.widest[1], 0, r.bytes * (nodes[r.shard] // 2) / nodes[r.shard], 0]
             for r in spread.join(weight, "shard").collect() if nodes.get(r.shard, 1) > 1}
    if not found:
        return []
    for shift in reversed(range(0, 2 * PLACE_BITS, DIGIT_BITS)):
        known = spark.createDataFrame([(k, *v[:3]) for k, v in found.items()],
                                      "shard int, dimension int, prefix bigint, goal double")
        digits = (points.join(F.broadcast(known), "shard")
                  .withColumn("key", _key(F.col("dimension")))
                  .where(F.shiftright("key", shift + DIGIT_BITS) == F.col("prefix"))
                  .groupBy("shard", "goal", F.shiftright("key", shift).alias("prefix")).agg(F.sum("size").alias("bytes"))
                  .withColumn("up_to", F.sum("bytes").over(Window.partitionBy("shard").orderBy("prefix")))
                  .where(F.col("up_to") >= F.col("goal"))
                  .groupBy("shard").agg(F.min(F.struct("prefix", F.col("goal") - F.col("up_to") + F.col("bytes"), "bytes"))
                                        .alias("cut")))
        for r in digits.collect():
            found[r.shard][1:] = r.cut
    # the document at the median goes to the side that it unbalances less
    return [(k, dimension, key + (goal > size / 2), nodes[k] // 2) for k, (dimension, key, goal, size) in found.items()]


def _key(dimension: Column) -> Column:
    return F.shiftleft(F.get("places", dimension), PLACE_BITS).bitwiseOR(F.col("tie"))


def shard_documents(documents: DataFrame, leaves: int | None = None, target_bytes: int | None = None,
                    dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each document.

    Give the number of ``leaves``, or the ``target_bytes`` that a leaf may hold.  ``size`` is the text's UTF-8 bytes
    plus one, ``slot`` the place in the shard, without gaps.
    """
    work = Workspace(documents, "sharding")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    measured = documents.withColumns({"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text)})
    points = work.store(measured.select("text_crc32", *dict.fromkeys(("doc_id", "size", *dimensions))), "documents")
    rows, total = points.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    leaves = leaves or max(1, -(-total // target_bytes))
    points = points.select("doc_id", "size", "text_crc32", _place(points, dimensions).alias("places"),
                           F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << PLACE_BITS)).alias("tie"),
                           F.lit(0).alias("shard"))
    nodes, level = {0: leaves}, 0
    while cuts := _cuts(points, nodes):
        known = documents.sparkSession.createDataFrame(cuts, "shard int, dimension int, cut bigint, left int")
        right = F.coalesce(_key(F.col("dimension")) >= F.col("cut"), F.lit(False))
        points = work.store(points.join(F.broadcast(known), "shard", "left").select(
            "doc_id", "size", "text_crc32", "places", "tie",
            (F.col("shard") + F.when(right, F.col("left")).otherwise(0)).alias("shard")), f"level-{level}")
        nodes = {k: n for node, _, _, left in cuts for k, n in ((node, left), (node + left, nodes[node] - left))}
        level += 1
    return _numbered(points, max(1, rows // (ROWS_NUMBERED_TOGETHER * leaves)))


def _numbered(points: DataFrame, groups: int) -> DataFrame:
    """Add gapless slots: rows are numbered in groups of bounded size, after the groups before them."""
    points = points.withColumn("part", F.pmod("tie", F.lit(groups)))
    before = (points.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).drop("n"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "doc_id"))
    return points.join(broadcast_if_small(before), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + place - 1).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return (shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), leaves=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
