"""Stored tables over time: refreshed marts, stopped writes, refused writes, stores of mixed types."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise import jobs
from ratewise import schemas as S
from ratewise.operators.quality import ConstraintViolation
from ratewise.plans import mart as M
from ratewise.plans.stage import upsert_stage
from ratewise.plans.warehouse import RateWarehouse
from ratewise.sources.tables import TableStore
from tests.compare import diff, spark_rows
from tests.conftest import data_dir
from tests.golden import MART_INPUT, landing_df

SMALL = data_dir("sf0.001")


def _stage(spark, rows, seq):
    return landing_df(spark, rows).withColumn("seq", F.lit(seq).cast("long"))


def _newest(old, new):
    both = old.unionByName(new)
    keys = ["rate_date", "char_code", "rate_month", "key_bucket"]
    rest = [c for c in both.columns if c not in keys]
    return both.groupBy(*keys).agg(F.max_by(F.struct(*rest), "seq").alias("r")).select(*keys, "r.*").select(*both.columns)


def _rebuilt(wh):
    return spark_rows(M.build_mart(wh.table("fact"), wh.table("dim_date"), wh.table("dim_currency")))


def test_refreshed_mart_equals_a_rebuild(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"), key_buckets=2)
    wh.store.merge("stage", _stage(spark, MART_INPUT, 1), _newest)
    wh.refresh_from_stage()
    assert wh.refresh_mart().count() == 0
    # a correction, an earlier quote that arrives late, one in another month, and a new currency
    changes = [("USD", "2025-07-02", "82"), ("EUR", "2025-06-30", "89"), ("AUD", "2025-09-01", "56"), ("NEW", "2025-07-01", "1")]
    wh.store.merge("stage", _stage(spark, changes, 2), _newest)
    found = {(r.char_code, str(r.full_date)): (r.change, r.old_rate_prev, r.rate_prev) for r in wh.refresh_mart().collect()}
    assert found == {
        ("USD", "2025-07-02"): ("rate", Decimal("80.0000"), Decimal("80.0000")),
        ("USD", "2025-07-04"): ("previous", Decimal("81.6000"), Decimal("82.0000")),
        ("EUR", "2025-06-30"): ("new", None, None), ("EUR", "2025-07-02"): ("previous", None, Decimal("89.0000")),
        ("AUD", "2025-09-01"): ("new", None, Decimal("55.1234")), ("NEW", "2025-07-01"): ("new", None, None)}
    assert not diff(spark_rows(wh.table("mart")), _rebuilt(wh))
    # another name alone changes labels in all of history, and no rate
    renamed = _stage(spark, [("USD", "2025-07-05", "79.968")], 3).withColumn("name", F.lit("Dollar"))
    wh.store.merge("stage", renamed, _newest)
    assert [(r.char_code, r.change) for r in wh.refresh_mart().collect()] == [("USD", "new")]
    assert not diff(spark_rows(wh.table("mart")), _rebuilt(wh))
    assert {r.currency_name for r in wh.table("mart").where("char_code = 'USD'").collect()} == {"Dollar"}
    assert wh.refresh_mart().count() == 0


def test_mart_refreshed_with_a_feed_equals_a_rebuild(spark, tmp_path):
    wh, feed = RateWarehouse(spark, str(tmp_path / "wh")), jobs.rate_feed(spark, SMALL)
    wh.seed(jobs.currency_dim(spark, SMALL), jobs.calendar_days(spark, SMALL))
    early = F.col("timestamp") < "2025-06-01"
    wh.replicate_batch(feed.where(early))
    wh.refresh_from_stage()
    wh.replicate_batch(feed.where(~early))
    assert wh.refresh_mart().count() > 0
    assert not diff(spark_rows(wh.table("mart")), spark_rows(jobs.build_fx_mart(spark, SMALL)))


class _Stopped(Exception):
    pass


class _StoppingStore(TableStore):
    """Stops while it replaces rows: before, halfway or after."""

    def __init__(self, spark, root, stop):
        super().__init__(spark, root)
        self.stop = stop

    def _replace(self, df, name, cluster=True):
        if self.stop != "before":
            months = sorted(r[0] for r in df.select("rate_month").distinct().collect())
            for month in months if self.stop == "emptied" else months[::2]:
                self._remove(f"{self.path(name)}/rate_month={month}")
        if self.stop == "after":
            super()._replace(df, name, cluster)
        raise _Stopped


@pytest.mark.parametrize("stop", ["before", "halfway", "emptied", "after"])
def test_a_stopped_load_loses_nothing(spark, tmp_path, stop):
    root, feed = str(tmp_path / "wh"), jobs.rate_feed(spark, SMALL)
    early = F.col("timestamp") < "2025-01-01"
    first = spark_rows(RateWarehouse(spark, root).replicate_batch(feed.where(early)))
    with pytest.raises(_Stopped):
        upsert_stage(_StoppingStore(spark, root, stop), feed.where(~early))
    wh = RateWarehouse(spark, root)
    assert wh.store.recover("stage") and not wh.store.recover("stage")
    keys = [(r[0], r[2]) for r in spark_rows(wh.table("stage"))]
    assert len(keys) == len(set(keys)) and {(r[0], r[2]) for r in first} <= set(keys)
    final = spark_rows(wh.replicate_batch(feed.where(~early)))
    assert not diff(final, spark_rows(jobs.replicate_feed_to_stage(spark, SMALL)))


def test_bad_rows_are_refused_and_tables_stay(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"))
    wh.store.overwrite(_stage(spark, MART_INPUT, 1), "stage")
    wh.refresh_from_stage()
    wh.build_wide_fact()
    tables = {t: spark_rows(wh.table(t)) for t in ("landing", "fact", "wide_fact", "dim_currency", "mart")}

    def unchanged():
        return all(not diff(spark_rows(wh.table(t)), rows) for t, rows in tables.items())

    repeated = _stage(spark, MART_INPUT + MART_INPUT[:1], 1)
    for bad in (repeated, _stage(spark, MART_INPUT, 1).withColumn("name", F.lit(None).cast("string"))):
        wh.store.overwrite(bad, "stage")
        with pytest.raises(ConstraintViolation):
            wh.load_landing()
        assert unchanged()
    wh.store.overwrite(repeated.drop("seq"), "landing")
    tables["landing"] = spark_rows(wh.table("landing"))
    for build in (wh.build_fact, wh.build_wide_fact):
        with pytest.raises(ConstraintViolation, match="duplicate"):
            build()
    # a day that the date dimension lacks leaves the wide fact with an orphan
    wh.store.overwrite(landing_df(spark, MART_INPUT + [("USD", "2025-08-01", "80")]), "landing")
    tables["landing"] = spark_rows(wh.table("landing"))
    with pytest.raises(ConstraintViolation, match="dimension"):
        wh.build_wide_fact()
    assert unchanged()


def test_key_buckets_are_kept_with_the_tables(spark, tmp_path):
    root = str(tmp_path / "wh")
    assert TableStore(spark, root, key_buckets=4).key_buckets == 4
    assert TableStore(spark, root).key_buckets == 4
    with pytest.raises(ValueError):
        TableStore(spark, root, key_buckets=2)


def test_landing_from_stores_of_mixed_types(spark, tmp_path):
    wh = RateWarehouse(spark, str(tmp_path / "wh"))
    rows = _stage(spark, MART_INPUT[:3], 1)
    instant = dt.datetime(2025, 7, 1, 23, 30, tzinfo=dt.timezone.utc)
    stores = [
        rows.limit(0),
        spark.createDataFrame([(instant, None, "AAA", 1, "a", 1.5, instant, 1)], "rate_date timestamp, num_code string, "
                              "char_code string, nominal long, name string, value double, load_dttm timestamp, seq int"),
        spark.createDataFrame([(20270, "1", "BBB", 1, "b", "2.25", "2025-07-02T02:30:00+03:00", 1),
                               (20271, "1", "BBB", 1, "b", "2.25", "2025-07-01T23:30:00Z", 1)], "rate_date int, num_code string, "
                              "char_code string, nominal int, name string, value string, load_dttm string, seq long"),
    ]
    wh.store.overwrite(rows.drop("seq"), "landing")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = wh.load_landing(stores).selectExpr("rate_date", "char_code", "value", "unix_seconds(load_dttm) AS loaded").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    loaded = int(instant.timestamp())
    assert sorted(map(tuple, found)) == [
        (dt.date(2025, 7, 1), "AAA", Decimal("1.500000"), loaded), (dt.date(2025, 7, 1), "BBB", Decimal("2.250000"), loaded),
        (dt.date(2025, 7, 2), "BBB", Decimal("2.250000"), loaded)]
    assert wh.table("landing").schema == S.nullable(S.LANDING)
