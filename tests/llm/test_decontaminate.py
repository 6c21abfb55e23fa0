"""Benchmark passages against a plain search of every window in every document."""

import hashlib
import os
import re

import numpy as np
import pytest

from ratewise.llm.decontaminate import contamination_report, find_contamination, remove_contamination
from ratewise.llm.fm_index import FMIndex
from tests.conftest import data_dir

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text, size):
    own = words(text)
    return {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()


def expected(documents, items, size=10):
    owners = {}
    for item, text in items:
        for w in windows(text, size):
            owners.setdefault(w, set()).update([] if item is None else [str(item)])
    out = {}
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in owners}:
            for k in range(len(own) - length + 1):
                if (w := tuple(own[k:k + length])) in owners:
                    hit |= set(range(k, k + length))
                    found |= owners[w]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


ITEM = "One two three four five six seven eight nine ten eleven twelve"
#: Texts made up for the test.
DOCUMENTS = [
    (1, f"before {ITEM.upper()}! after"), (2, ITEM.replace("six", "6")), (3, None), (4, ""), (5, " .,; \n"),
    (6, "Ünder çode ünder çode"), (7, f"{ITEM}, {ITEM}"), (8, "one two three four five six seven eight nine"),
    (9, " ".join(["la"] * 500)), (10, "one two three ünder çode four five six seven eight nine ten eleven"),
    (11, "word " * 60000 + ITEM)]
ITEMS = [(7, ITEM), (7, ITEM), (12, "ünder çode"), (3, None), (4, "?"), (None, "la " * 11), (5, "two three")]


def test_matches_a_plain_search(spark):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string").repartition(3)
    found = find_contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r.item_ids) for r in found.collect()}
    assert got == expected(DOCUMENTS, ITEMS)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert find_contamination(spark.createDataFrame([], docs), spark.createDataFrame(ITEMS, items)).count() == 0
    rows = find_contamination(spark.createDataFrame(DOCUMENTS, docs), spark.createDataFrame([], items)).collect()
    assert len(rows) == len(DOCUMENTS) and not any(r.spans for r in rows)


def test_several_blocks_of_items_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(DOCUMENTS[:10], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string").coalesce(1)
    monkeypatch.setattr("ratewise.llm.decontaminate.BLOCK_BYTES", 20)
    found = find_contamination(docs, items).collect()
    got = {r.doc_id: (r.n_words, len({k for s in r.spans for k in range(s.start, s.end)}), sorted(r.item_ids))
           for r in found}
    assert got == expected(DOCUMENTS[:10], ITEMS)


def test_cutting_leaves_no_window_and_other_columns(spark):
    nested = "one two three four five " + ITEM + " six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, nested, "x"), (2, "clean text", None), (3, None, "y"), (4, f"Ä {ITEM} ö", "z")],
                                 "doc_id long, text string, spans string")
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    out = {r.doc_id: r for r in remove_contamination(docs, items).collect()}
    assert out[2].text == "clean text" and out[3].text is None and out[4].text == "Ä  ö"
    assert [out[k].spans for k in (1, 2, 3, 4)] == ["x", None, "y", "z"]
    assert not any(windows(r.text, 10) & windows(ITEM, 10) for r in out.values())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_report_on_the_tables(spark, name):
    folder = data_dir(name)
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet"))
            .select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
             .select("item_id", "text").collect()]
    expect = expected(docs, items)
    got = contamination_report(spark, folder).collect()
    assert len(got) == len(docs) and sum(r.contaminated for r in got) > 0
    for r in got:
        n, hit, found = expect[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_index_finds_every_place_of_a_phrase():
    rng = np.random.default_rng(5)
    text = rng.integers(1, 5, 3000)
    index = FMIndex(text, 5)
    phrases = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 4], [4, 1, 4]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        own = phrase[phrase > 0]
        expect = [k for k in range(len(text) - len(own) + 1) if (text[k:k + len(own)] == own).all()]
        assert sorted(index.locate(np.arange(low, high))) == expect
