"""Change capture over the raw table built from documents: round trips and replays."""

from pyspark.sql import functions as F

from ratewise import jobs
from ratewise import schemas as S
from ratewise.plans import ingest as I
from ratewise.plans import stage as ST
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def _short_codes(df):
    return df.where(F.coalesce(F.char_length("num_code"), F.lit(0)) <= 3)


def test_wire_round_trip_returns_raw(spark):
    raw = I.raw_from_documents(jobs.rate_docs(spark, FOLDER), jobs.LOAD_TIME)
    back = jobs.stage_raw_round_trip(spark, FOLDER)
    got, expect = spark_rows(back), spark_rows(_short_codes(raw).select(*S.RAW_COLUMNS))
    assert expect and not diff(got, expect), diff(got, expect)


def test_snapshot_then_changes_replay_to_the_final_raw(spark):
    records = jobs.snapshot_then_stream(spark, FOLDER)
    feed = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.lit("rawdb.fx.daily_rates_raw").alias("topic"), "partition", "offset",
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    replayed = ST.stage_from_feed(feed).drop("seq")
    _, final = jobs._raw_states(spark, FOLDER)
    got, expect = spark_rows(replayed), spark_rows(_short_codes(final).select(*S.RAW_COLUMNS))
    assert expect and not diff(got, expect), diff(got, expect)
    ops = {r["op"] for r in records.select("op").distinct().collect()}
    assert ops <= {"r", "c", "u"} and "r" in ops


def test_derived_changes_match_a_plain_comparison(spark):
    before, after = jobs._raw_states(spark, FOLDER)
    b = {(r["rate_date"], r["char_code"]): tuple(r) for r in before.collect()}
    a = {(r["rate_date"], r["char_code"]): tuple(r) for r in after.collect()}
    expect = []
    for key, row in a.items():
        if key not in b:
            expect.append((*key, "c", None, row[5], row[6]))
        elif b[key] != row:
            expect.append((*key, "u", b[key][5], row[5], row[6]))
    got = spark_rows(jobs.derive_raw_changes(spark, FOLDER))
    assert expect and not diff(got, expect), diff(got, expect)


def test_mart_from_documents_keeps_chain_invariants(spark):
    mart = jobs.mart_from_documents(spark, FOLDER)
    raw = _short_codes(I.raw_from_documents(jobs.rate_docs(spark, FOLDER), jobs.LOAD_TIME))
    assert mart.count() == raw.count()
    firsts = mart.where(F.col("rate_prev").isNull()).groupBy("char_code").count()
    assert firsts.where(F.col("count") != 1).count() == 0
    assert firsts.count() == raw.select("char_code").distinct().count()
    assert mart.select("load_dttm").distinct().count() == 1
