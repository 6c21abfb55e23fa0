"""Requests for missing days, and followers of the raw table's changes."""

import datetime as dt
import io
import urllib.error
import urllib.request

import pytest

from ratewise import jobs
from ratewise.plans.catch_up import fetch_missing_days
from ratewise.plans.ingest import ingest_documents
from ratewise.schemas import RATE_DOCS
from ratewise.sources.fetch import HttpFetcher, fetch_documents
from ratewise.sources.tables import TableStore
from ratewise.streaming.follow import follow_changes, publish_changes
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

NOW = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2025, 8, 2, tzinfo=dt.timezone.utc)


def body(value, code="USD"):
    """A made-up rate document."""
    return (f"<ValCurs><Valute><NumCode>840</NumCode><CharCode>{code}</CharCode><Nominal>1</Nominal><Name>x</Name>"
            f"<Value>{value}</Value></Valute></ValCurs>").encode()


class Service:
    """Answers days as told; every request leaves a file, so that repeated ones show."""

    def __init__(self, folder, answers):
        self.folder, self.answers = folder, answers

    def __call__(self, date_req):
        day = int(date_req[:2])
        with open(self.folder / f"{day}-{len(list(self.folder.glob(f'{day}-*')))}", "w"):
            return self.answers.get(day, (None, None))

    def requested(self):
        return sorted(int(f.name.split("-")[0]) for f in self.folder.iterdir())


def test_only_missing_days_are_requested_once(spark, tmp_path):
    def run(name, answers, now):
        (tmp_path / name).mkdir()
        service = Service(tmp_path / name, answers)
        raw = fetch_missing_days(store, archive, lambda days, first: fetch_documents(days, service, first_doc_id=first),
                                 "2025-07-01", "2025-07-06", now)
        return service.requested(), {(r.rate_date.day, float(r.value), r.load_dttm.day) for r in raw.collect()}

    store = TableStore(spark, str(tmp_path / "wh"))
    day = dt.datetime(2025, 7, 1)
    archive = spark.createDataFrame([(70, day.date(), day, 200, body(1)), (90, dt.date(2025, 7, 2), day, 500, None),
                                     (80, dt.date(2025, 7, 3), day, 200, b"<ValCurs></ValCurs>")], RATE_DOCS)
    ingest_documents(store, archive, dt.datetime(2025, 7, 31, tzinfo=dt.timezone.utc))
    first = run("first", {2: (200, body(2)), 4: (503, b"busy"), 5: (200, b"<cut")}, NOW)
    assert first == ([2, 4, 5, 6], {(1, 1.0, 31), (2, 2.0, 1)})
    second = run("second", {4: (200, body(4)), 6: (200, b"<ValCurs/>")}, LATER)
    assert second == ([4, 5, 6], {(1, 1.0, 31), (2, 2.0, 1), (4, 4.0, 2)})
    assert run("third", {}, LATER)[0] == [5]
    ids = [r.doc_id for r in store.read("responses").collect()]
    assert sorted(ids) == list(range(91, 99))


def test_stored_responses_of_a_stopped_run_are_loaded(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    archive = spark.createDataFrame([], RATE_DOCS)
    store.append(spark.createDataFrame([(1, dt.date(2025, 7, 1), NOW, 200, body(3))], RATE_DOCS), "responses")
    raw = fetch_missing_days(store, archive, lambda days, first: fetch_documents(days, None), "2025-07-01", "2025-07-01", NOW)
    assert [float(r.value) for r in raw.collect()] == [3.0]


def test_http_fetcher(monkeypatch):
    """urlopen is replaced: nothing leaves the machine."""
    class Response(io.BytesIO):
        status = 200

    def answer(url, timeout):
        assert url == "http://rates.test/daily?date_req=01%2F07%2F2025" and timeout == 30
        return Response(b"body")

    def fail(error):
        def raises(url, timeout):
            raise error
        return raises

    fetch = HttpFetcher("http://rates.test/daily")
    monkeypatch.setattr(urllib.request, "urlopen", answer)
    assert fetch("01/07/2025") == (200, b"body")
    for error, expected in [(urllib.error.HTTPError("u", 503, "busy", {}, io.BytesIO(b"later")), (503, b"later")),
                            (urllib.error.URLError("no route"), (None, None)), (TimeoutError(), (None, None))]:
        monkeypatch.setattr(urllib.request, "urlopen", fail(error))
        assert fetch("01/07/2025") == expected


@pytest.fixture
def stores(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "source")), TableStore(spark, str(tmp_path / "copy"))


def test_a_follower_counts_each_change_once(spark, tmp_path, stores):
    source, copy = stores
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")

    def load(number, values, now):
        rows = [(number * 10 + k, dt.date(2025, 7, k), now, 200, body(v)) for k, v in values.items()]
        ingest_documents(source, spark.createDataFrame(rows, RATE_DOCS), now)
        publish_changes(source, log)

    def followed(checkpoint=checkpoint):
        return {r.rate_date.day: (float(r.value), r.last_op, r.events) for r in follow_changes(copy, log, checkpoint).collect()}

    load(1, {1: 1, 2: 2}, NOW)
    assert followed() == {1: (1, "r", 1), 2: (2, "r", 1)}
    load(2, {2: 20, 3: 3}, LATER)
    publish_changes(source, log)
    load(3, {2: 21}, LATER)
    assert followed() == {1: (1, "r", 1), 2: (21, "u", 3), 3: (3, "c", 1)}
    # everything is delivered again
    assert followed(str(tmp_path / "other")) == {1: (1, "r", 1), 2: (21, "u", 3), 3: (3, "c", 1)}
    again = [r[:7] for r in spark_rows(copy.read("replica"))]
    assert not diff(again, spark_rows(source.read("raw")))


def test_follower_of_three_loads_holds_an_exact_copy(spark):
    folder = data_dir("sf0.01")
    rows = spark_rows(jobs.follow_changes_after_snapshot(spark, folder))
    final = spark_rows(jobs.ingest_rate_documents(spark, folder))
    assert {r[:6] for r in rows} == {r[:6] for r in final} and len(rows) == len(final)
    assert {r[8] for r in rows} <= {1, 2, 3} and all((r[8] == 1) == (r[7] in "rc") for r in rows)


def test_restatement_rate_agrees_with_restated_rates(spark):
    folder = data_dir("sf0.01")
    months = {r.month: r for r in jobs.document_restatement_rate(spark, folder).collect()}
    restated = {r.rate_date for r in jobs.restated_document_rates(spark, folder).collect()}
    loaded = {r.rate_date for r in jobs.ingest_rate_documents(spark, folder).select("rate_date").distinct().collect()}
    for month, r in months.items():
        days = [d for d in loaded if d.replace(day=1) == month]
        assert r.days == len(days) and r.restated_days == len(restated.intersection(days))
        assert r.restatement_rate == r.restated_days / r.days
    assert sum(r.restated_days for r in months.values()) == len(restated) > 0
