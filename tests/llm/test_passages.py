"""Shared passages against made-up texts with known ones, and compact windows against a full search."""

import os
import re
from difflib import SequenceMatcher

import numpy as np

from ratewise.llm.passages import CommonRuns, _chained, _lacking, compact_windows, repeated_passages, shared_passages
from tests.conftest import data_dir


def test_windows_equal_a_full_search():
    rng = np.random.default_rng(2)
    for _ in range(30):
        sizes = rng.integers(0, 40, 5)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        values = (rng.permutation(int(offsets[-1])) + 1).astype(np.uint64)
        expect = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            for c in range(a, b):
                low, high = c, c
                while low > a and values[low - 1] > values[c]:
                    low -= 1
                while high < b - 1 and values[high + 1] > values[c]:
                    high += 1
                if high - low + 1 >= 7:
                    expect.append((c, c - low, high - c))
        assert list(zip(*(x.tolist() for x in compact_windows(values, offsets, 7)))) == expect


def test_runs_found_once_equal_a_search_from_each_place():
    rng = np.random.default_rng(11)
    for _ in range(20):
        a = rng.integers(1, 10**6, 400).astype(np.uint64)
        b = np.delete(a, rng.integers(0, 400, 5))
        b[rng.integers(0, len(b), 5)] = 0
        back, on = CommonRuns.of(a, b)
        for at in np.flatnonzero(np.isin(b, a))[::40].tolist():
            first = int(np.flatnonzero(a == b[at])[0])
            assert on.chained(first, at, 4.0, 300).tolist() == _chained(a[first:], b[at:], 4.0, 300).tolist()
            assert (back.chained(len(a) - first, len(b) - at, 4.0, 300).tolist()
                    == _chained(a[:first][::-1], b[:at][::-1], 4.0, 300).tolist())


def test_equal_ngrams_in_another_order_are_no_passage():
    """Made-up surroundings of a window of 20 n-grams: one gap leaves a passage, parts that change places leave none."""
    own = np.arange(2, 202, dtype=np.uint32)
    edited, moved = own.copy(), own.copy()
    edited[120:125] = 10**6 + np.arange(5)
    moved[80:100], moved[120:140] = own[120:140], own[80:100]
    moved[:80], moved[140:] = 10**7 + np.arange(80), 10**8 + np.arange(60)
    lack = _lacking(np.stack((own, own)), np.stack((edited, moved)), np.array([195, 60]), 100, 46, 4.0)
    assert lack[0] == 0 and lack[1] == np.inf


def test_known_passages(spark):
    """Made-up random words around one shared passage, whole, edited or too short."""
    rng = np.random.default_rng(4)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    passage, line = own(80), own(12)
    edited = passage[:40] + ["new"] + passage[41:]
    texts = {1: own(200) + passage + own(30), 2: passage + own(500), 3: own(90) + [w.upper() for w in passage],
             4: own(50) + edited + own(50), 5: own(60) + passage[:30] + own(60), 6: own(100) + line + own(100),
             7: own(70) + line + own(20), 8: own(300)}
    rows = [(k, " ".join(t)) for k, t in texts.items()] + [(9, None), (10, ""), (11, "x " * 20000), (None, "x " * 300)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (r.start, r.end, r.first_doc_id, r.first_start) for r in repeated_passages(docs).collect()}
    assert got == {2: (0, 80, 1, 200), 3: (90, 170, 1, 200), 4: (50, 130, 1, 200)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_inserted_and_deleted_words(spark):
    """Made-up random words around one passage with a word more or less in its middle."""
    rng = np.random.default_rng(5)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    passage = own(80)
    texts = {1: own(100) + passage + own(60), 2: own(30) + passage[:40] + ["new"] + passage[40:] + own(70),
             3: own(20) + passage[:40] + passage[41:] + own(90)}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in repeated_passages(docs).collect()}
    assert {(2, 30, 111, 1, 100), (3, 20, 99, 1, 100)} <= got


def test_later_documents_share_more_than_the_first(spark):
    """Made-up random words: each first document holds only 45 of the 55 words that two later ones share."""
    rng = np.random.default_rng(6)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    texts, expect = {}, set()
    for k in range(0, 90, 3):
        passage = own(55)
        texts |= {k: own(60) + passage[:45] + own(60), k + 1: own(70) + passage + own(60), k + 2: own(80) + passage + own(60)}
        expect.add((k + 2, 80, 135, k + 1, 70))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    assert {tuple(r) for r in repeated_passages(docs).collect()} == expect

def test_edited_passages_of_later_documents(spark):
    """Made-up random words: the first documents hold both halves of a passage apart, later ones all of it, each edited elsewhere."""
    rng = np.random.default_rng(8)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    texts, expect = {}, set()
    for k in range(0, 180, 3):
        passage = own(60)
        edited = [passage[:at] + own(1) + passage[at + 1:] for at in (30, 30)]
        texts |= {k: own(60) + passage[:30] + own(40) + passage[30:] + own(60),
                  k + 1: own(70) + edited[0] + own(60), k + 2: own(80) + edited[1] + own(60)}
        expect.add((k + 2, 80, 140, k + 1, 70))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    assert {tuple(r) for r in repeated_passages(docs).collect()} == expect


def test_many_edited_passages_of_one_list(spark):
    """Made-up random words: a line of 32 words in 700 documents, every seventh of which also shares more, edited."""
    rng = np.random.default_rng(9)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    line, more = own(32), own(20)
    texts = {k: own(60) + line + (own(1) + more if k % 7 == 6 else []) + own(60) for k in range(700)}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    got = {tuple(r)[:3] for r in repeated_passages(docs).collect()}
    assert got == {(k, 60, 113) for k in range(13, 700, 7)}


def test_copies_meet_the_first_one_only(spark):
    """Made-up random words: equal texts give one row each, the first of them what it shares with an earlier text."""
    rng = np.random.default_rng(10)
    text, short = ([f"w{k}" for k in rng.integers(0, 10**6, n)] for n in (200, 40))
    rows = [(1, text[100:160])] + [(k, text) for k in (2, 3, 4, 4)] + [(k, short) for k in (5, 6)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")
    got = {tuple(r) for r in repeated_passages(docs).collect()}
    assert got == {(2, 100, 160, 1, 0), (3, 0, 200, 2, 0), (4, 0, 200, 2, 0)}


def test_one_word_again_and_again(spark):
    """Made-up random words around 80 and 110 times the same one: all 110 are reported, but not at every shift."""
    rng = np.random.default_rng(7)

    def own(n):
        return [f"w{k}" for k in rng.integers(0, 10**6, n)]

    texts = {1: own(60) + ["so"] * 80 + own(60), 2: own(70) + ["so"] * 110 + own(60)}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    got = repeated_passages(docs).collect()
    assert {k for r in got for k in range(r.start, r.end)} == set(range(70, 180)) and len(got) < 5


def test_passages_of_the_table(spark):
    def words(text):  # as the search reads them: only A-Z are lowered, only ASCII white space separates
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = {r.doc_id: words(r.text) for r in
             spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).collect()}
    found = shared_passages(spark, data_dir("sf0.01")).collect()
    assert len(found) > 50
    spans = {}
    for r in found:
        length = r.end - r.start
        here, there = texts[r.doc_id][r.start:r.end], texts[r.first_doc_id][r.first_start:r.first_start + length]
        assert length >= 50 and r.first_doc_id < r.doc_id
        # in order, but not always at the same places: words may be inserted or deleted
        assert SequenceMatcher(None, here, there, autojunk=False).ratio() > 0.85
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
    seen, missed, total = set(), 0, 0  # words inside exact repeats of 50 words, by a full search in doc_id order
    for doc in sorted(texts):
        own = [tuple(texts[doc][k:k + 50]) for k in range(len(texts[doc]) - 49)]
        for k, window in enumerate(own):
            if window in seen:
                total += 1
                missed += not any(a <= k and k + 50 <= b for a, b in spans.get(doc, []))
        seen.update(own)
    assert total > 1000 and missed == 0
