"""The distributed fetch with a stand-in fetcher (no network is used)."""

import datetime as dt

from ratewise.sources.fetch import fetch_documents


class StubFetcher:
    """Answers even days with a tiny made-up document and odd days with a 503."""

    def __call__(self, date_req):
        day = int(date_req[:2])
        if day % 2 == 0:
            return 200, f'<ValCurs Date="{date_req}"></ValCurs>'.encode()
        return 503, b"<html>unavailable</html>"


class DeadFetcher:
    def __call__(self, date_req):
        return None, None


def test_one_request_per_day_with_statuses(spark):
    days = spark.createDataFrame([(dt.date(2025, 7, d),) for d in range(1, 11)] + [(dt.date(2025, 7, 2),)],
                                 "rate_date date")
    rows = sorted(fetch_documents(days, StubFetcher(), tasks=3).collect(), key=lambda r: r["rate_date"])
    assert [r["rate_date"].day for r in rows] == list(range(1, 11))
    assert [r["doc_id"] for r in rows] == list(range(1, 11))
    assert all((r["http_status"] == 200) == (r["rate_date"].day % 2 == 0) for r in rows)
    assert rows[1]["content"] == b'<ValCurs Date="02/07/2025"></ValCurs>'


def test_no_response_is_recorded_not_raised(spark):
    days = spark.createDataFrame([(dt.date(2025, 7, 1),)], "rate_date date")
    row = fetch_documents(days, DeadFetcher()).collect()[0]
    assert row["http_status"] is None and row["content"] is None
