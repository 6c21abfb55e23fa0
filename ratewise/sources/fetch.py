"""Fetching daily rate documents from the rate service, in parallel.

Requested days are spread over tasks; each task calls a fetcher once per day
(one GET of the daily XML endpoint with ``date_req=dd/MM/yyyy`` and a 30
second timeout).  The fetcher is injectable, so archives or test doubles can
stand in for the live service.  An HTTP error or a transport failure does
not stop the job: the day's row records the status (NULL when no response
arrived) and the ingest refuses it, so the day can be requested again.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.calendar import request_date
from ratewise.operators.keys import number_rows
from ratewise.schemas import RATE_DOCS

TIMEOUT_SECONDS = 30

# (date_req) -> (http_status or None, body bytes or None)
Fetcher = Callable[[str], tuple]


class HttpFetcher:
    """GET ``url?date_req=...`` with a timeout; picklable for executors.

    ``url`` is the rate service's daily XML endpoint.
    """

    def __init__(self, url: str, timeout: float = TIMEOUT_SECONDS):
        self.url = url
        self.timeout = timeout

    def __call__(self, date_req: str) -> tuple:
        query = urllib.parse.urlencode({"date_req": date_req})
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read() or None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _fetch_partition(fetcher: Fetcher) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for date_req in batch["date_req"]:
                times.append(datetime.now(timezone.utc))
                status, body = fetcher(date_req)
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "rate_date": batch["rate_date"],
                "requested_at": pd.to_datetime(times, utc=True),
                "http_status": pd.array(statuses, dtype="Int32"), "content": bodies})
    return run


def requests(days: DataFrame, first_doc_id: int = 1) -> DataFrame:
    """``doc_id``, ``rate_date`` and request parameter of each distinct day; ids follow the days."""
    dates = days.select("rate_date").distinct().withColumn("date_req", request_date(F.col("rate_date")))
    return number_rows(dates, ["rate_date"], first_doc_id - 1, "doc_id", F.trunc("rate_date", "month"))


def fetch_documents(days: DataFrame, fetcher: Fetcher, tasks: int | None = None,
                    first_doc_id: int = 1) -> DataFrame:
    """One response row per requested day (schema of ``rate_docs``).

    ``days`` has a ``rate_date`` column; ``fetcher`` is an ``HttpFetcher``
    for the live service or any callable of the same shape.  Each day gets a
    document id from ``first_doc_id`` on, in date order.  Every action on the
    result sends the requests anew: store it before further use.
    """
    return (requests(days, first_doc_id).repartition(tasks or days.sparkSession.sparkContext.defaultParallelism, "rate_date")
            .mapInPandas(_fetch_partition(fetcher), RATE_DOCS))
