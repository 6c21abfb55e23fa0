"""Generic operators: parallel numbering, latest-per-key, change derivation, broadcast guard."""

from pyspark.sql import functions as F

from ratewise.operators import cdc
from ratewise.operators.joins import estimated_bytes, maybe_broadcast
from ratewise.operators.keys import greatest, number_rows
from ratewise.operators.latest import latest_per_key


def test_numbering_follows_the_order_across_groups(spark):
    # Made-up codes in a scattered order.
    df = spark.range(0, 5000).select(F.concat(F.lit("C"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 5, "0"))
                                     .alias("code"))
    for group in (None, F.substring("code", 1, 4)):
        rows = sorted((r["code"], r["k"]) for r in number_rows(df, ["code"], 100, "k", group).collect())
        assert [k for _, k in rows] == list(range(101, 5101))
    start = greatest(spark.range(8), "id")
    assert sorted(r["k"] for r in number_rows(df.limit(3), ["code"], start, "k").collect()) == [8, 9, 10]
    assert number_rows(df.limit(0), ["code"], greatest(df.limit(0), "code"), "k").count() == 0


def test_latest_per_key_handles_a_hot_key(spark):
    # One key holds most rows; partial aggregation keeps the result exact.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(-1)).alias("k"),
                                      F.col("id").alias("seq"), (F.col("id") * 2).alias("v"))
    got = {r["k"]: (r["seq"], r["v"]) for r in latest_per_key(df, ["k"], ["seq"]).collect()}
    assert got[-1] == (19999, 39998)
    assert len(got) == 8


def test_table_changes(spark):
    before = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)], "k int, x string, y double")
    after = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.5), (3, "c", None), (4, "d", 4.0)],
                                  "k int, x string, y double")
    got = sorted((r["k"], r["op"]) for r in cdc.table_changes(before, after, ["k"]).collect())
    assert got == [(2, "u"), (4, "c")]


def test_broadcast_guard_uses_estimates(spark):
    small = spark.range(10)
    assert estimated_bytes(small) < 10_000
    plan = small.join(maybe_broadcast(spark.range(5).withColumnRenamed("id", "id2")),
                      F.col("id") == F.col("id2"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert maybe_broadcast(small, limit_bytes=1) is small


def test_lag_by_position_matches_a_plain_lag(spark):
    from pyspark.sql import Window

    from ratewise.operators.ordered import lag_by_position
    # One hot key plus a few small ones; a tiny bucket width forces many bucket boundaries.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 4 == 0, F.col("id") % 5).otherwise(F.lit(99)).alias("k"),
        (F.col("id") * 3).alias("pos"), (F.col("id") % 17).alias("v"))
    got = lag_by_position(df, ["k"], "pos", "v", "prev", bucket_width=50)
    expect = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("pos")))
    assert sorted(map(tuple, got.select("k", "pos", "v", "prev").collect())) == sorted(
        map(tuple, expect.select("k", "pos", "v", "prev").collect()))
