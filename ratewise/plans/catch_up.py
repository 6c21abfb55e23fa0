"""Requesting days that were never loaded, and loading what comes back.

Responses are stored before anything else happens to them, so no later step
sends a request again.  Loading starts from the stored responses: a run that
stops after the requests leaves them to the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.plans.ingest import catch_up_days, ingest_documents
from ratewise.sources.tables import TableStore, read_note, write_note

#: (days with ``rate_date``, first document id) -> one response per day, with the columns of ``rate_docs``
Request = Callable[[DataFrame, int], DataFrame]


def _load_stored_responses(store: TableStore, now: datetime) -> None:
    """Ingest the stored responses that no earlier run loaded."""
    note = f"{store.root}/_loaded_responses"
    responses, done = store.read("responses"), int(read_note(store.spark, note) or 0)
    last = responses.agg(F.max("doc_id")).first()[0] or 0
    if last > done:
        ingest_documents(store, responses.where(F.col("doc_id") > done), now)
        write_note(store.spark, note, str(last))


def missing_days(store: TableStore, archive: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Days (``rate_date``) without a document that could be loaded, in the archive or among stored responses."""
    days = catch_up_days(store.spark, archive.unionByName(store.read("responses")), start, end)
    return days.where(~F.col("loaded")).select(F.col("request_day").alias("rate_date"))


def fetch_missing_days(store: TableStore, archive: DataFrame, request: Request, start: date | str, end: date | str,
                       now: datetime) -> DataFrame:
    """Request each missing day once, store the responses and load them into raw; returns raw.

    ``archive`` holds documents that raw was loaded from before.  Failed days
    load nothing; they are set aside with their reasons and requested again by
    the next run.  Responses get document ids above all known ones.
    """
    _load_stored_responses(store, now)
    known = archive.select("doc_id").union(store.read("responses").select("doc_id"))
    first = (known.agg(F.max("doc_id")).first()[0] or 0) + 1
    store.append(request(missing_days(store, archive, start, end), first), "responses")
    _load_stored_responses(store, now)
    return store.read("raw")
