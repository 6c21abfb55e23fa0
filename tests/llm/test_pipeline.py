"""The stages over a small table: each keeps the columns and takes its decisions."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_in_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == columns and before * 0.7 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
