"""Feeds in several files, bodies with content after their root, and repeated ingests at one time."""

import os
from datetime import date, datetime

import pytest

from ratewise import jobs
from ratewise.plans.ingest import ingest_documents
from ratewise.schemas import RATE_DOCS
from ratewise.sources.tables import TableStore, new_run_root
from tests.conftest import data_dir

#: A made-up rate document.
BODY = ('<ValCurs Date="02.01.2023"><Valute ID="1"><NumCode>840</NumCode><CharCode>USD</CharCode>'
        '<Nominal>1</Nominal><Name>x</Name><Value>70,5</Value></Valute></ValCurs>')


def test_feed_as_folder_of_files_equals_one_file(spark, tmp_path):
    folder = data_dir("sf0.001")
    spark.read.parquet(os.path.join(folder, "rate_feed.parquet")).repartition(3).write.parquet(
        str(tmp_path / "rate_feed.parquet"))
    one, many = (sorted(map(str, jobs.replicate_feed_to_stage(spark, x).collect())) for x in (folder, str(tmp_path)))
    assert one and one == many


@pytest.mark.parametrize("tail, loads", [("", 1), (" \n<!-- end --> <?done?>\n", 1), ("text", 0), ("<open>", 0), (BODY, 0)])
def test_content_after_the_root(spark, tail, loads):
    row = (1, date(2023, 1, 2), datetime(2023, 1, 2), 200, (BODY + tail).encode())
    store = TableStore(spark, new_run_root(spark, "tail"))
    docs = spark.createDataFrame([row], RATE_DOCS)
    for _ in range(2):
        assert ingest_documents(store, docs, jobs.LOAD_TIME).count() == loads
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/raw_rejects")
    assert rejected.count() == 2 * (1 - loads)
