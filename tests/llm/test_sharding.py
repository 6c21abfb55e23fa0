"""Shards: every document once, slots without gaps, bytes nearly equal."""

import os
import zlib

from ratewise.llm.sharding import shard_documents, sharded_documents
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def check(rows, shards, slack):
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= slack
    return sizes


def test_table_in_eight_shards(spark):
    texts = {r.doc_id: r.text for r in
             spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).collect()}
    rows = sharded_documents(spark, data_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
               for r in rows)
    check(rows, 8, 3 * max(r.size for r in rows))


def test_one_hot_value_of_everything_is_split(spark):
    docs = spark.createDataFrame([(k, "same text", "en", "hot", "x") for k in range(3000)], SCHEMA).repartition(4)
    check(shard_documents(docs, leaves=5).collect(), 5, 60)


def test_target_bytes_nulls_and_repeats(spark):
    rows = [(k, None if k % 7 == 0 else "a" * (k % 50), None if k % 3 else "de", f"s{k % 4}", None) for k in range(500)]
    docs = spark.createDataFrame(rows + rows[:20] + [(None, "x" * 3000, None, None, None)], SCHEMA)
    found = shard_documents(docs, target_bytes=4000).collect()
    sizes = {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert len(found) == 521 and max(sizes.values()) <= 4000 + 3001
    assert shard_documents(docs.limit(0), leaves=8).count() == 0
    assert shard_documents(docs.limit(3), leaves=8).count() == 3
