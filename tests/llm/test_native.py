"""Operators made of DataFrame expressions, against plain Python versions."""

import math
import os
import re
from collections import Counter

import pytest

from ratewise.llm.line_dedup import deduplicated_lines, remove_repeated_chunks
from ratewise.llm.quality import base_rules, bucket_ratios, document_quality, judge_quality, with_trust
from tests.conftest import data_dir

#: Texts made up for the test.
TEXTS = ["", None, " \t\n", "a b c a b c a b c", "x y", "# $ word | <>", "l\nl\n l\nl\n\n", "a b c d",
         "one two three four one two three", "w " * 30000, "é è\té è\né è é", "p\x1fq\x0bz", "a b c d a b c x b c d",
         " ".join(map(str, range(200_000))) + " 7 8 9"]


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    again = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def counts(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}


def test_base_rules_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert counts(base_rules(docs).collect()) == {k: base_counts(t) for k, t in enumerate(TEXTS)}


def test_quality_of_the_table(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = document_quality(spark, folder).collect()
    assert counts(rows) == {k: base_counts(t) for k, t in texts.items()} and len(rows) == len(texts)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    good = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    judged = [(good[r.doc_id], r.kept) for r in rows if r.doc_id in good and not r.base_failed]
    assert sum(q == k for q, k in judged) >= 0.98 * len(judged)


def test_score_is_the_mean_ratio(spark):
    rows = [(1, "a b", True), (2, "a c", False), (2, "a c", False), (3, None, False)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    scores = sorted((r.doc_id, round(r.score, 6))
                    for r in judge_quality(corpus, bucket_ratios(corpus, evidence=1)).collect())
    # of nine n-grams, three are trusted: a, b and their pair
    ratio = {g: math.log((t + 1) / (n * 3 / 9 + 1)) for g, t, n in (("a", 1, 3), ("b", 1, 1), ("c", 0, 2))}
    known, other = (ratio["a"] + 2 * ratio["b"]) / 3, (ratio["a"] + 2 * ratio["c"]) / 3
    assert scores == [(1, round(known, 6)), (2, round(other, 6)), (2, round(other, 6)), (3, 0.0)]
    assert judge_quality(corpus.limit(0), bucket_ratios(corpus.limit(0))).count() == 0


def test_every_trusted_document_counts(spark):
    ids = [*range(0, 70_000, 3), -1, -32_768, -40_000, 2**62, 32_767, 32_768, 32_769, 65_536]
    labels = spark.createDataFrame([(i, 1) for i in ids + ids[:9]] + [(1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame([(i,) for i in [*range(-40_001, 70_000), 2**62, 2**62 + 1, None, 3, 3]], "doc_id long")
    found = with_trust(docs, labels).collect()
    assert len(found) == 110_006 and all(r.trusted == (r.doc_id in set_of_ids) for set_of_ids in [set(ids)] for r in found)
    assert not any(r.trusted for r in with_trust(docs, labels.limit(0)).collect())


SHARED = "\n".join(f"shared line {k}" for k in range(30))
DOCUMENTS = [(1, f"own start\n{SHARED}\nown end"), (2, f"other\nlines\nhere\n{SHARED}"), (3, SHARED), (4, None),
             (5, ""), (6, "single shared line"), (7, "single shared line"), (8, "\n\n\n\n"), (9, "\n\n\n\n"),
             (10, "  kept \n\n as it is\t\n"), (11, "x\n" * 5000)]


def test_repeated_blocks_are_kept_once(spark):
    docs = spark.createDataFrame([(*d, "own") for d in DOCUMENTS], "doc_id long, text string, removed string")
    out = {r.row.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert len(out) == len(DOCUMENTS) and all(r.row.removed == "own" for r in out.values())
    for doc, text in DOCUMENTS:
        if doc not in (2, 3):
            assert out[doc].text == text
    assert out[2].text.startswith("other") and len(out[2].text.split("\n")) <= 12
    assert len((out[3].text or "").split("\n")) <= 9 and out[3].n_removed > 3
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_repeated_blocks_are_removed(spark):
    """Made-up blocks of two to four lines, each in two documents between lines of their own."""
    texts = {}
    for k in range(60):
        block = [f"block {k} line {n}" for n in range(2 + k % 3)]
        for doc in (k, 100 + k):
            texts[doc] = "\n".join([f"{doc} a", f"{doc} b", *block, *[""] * (doc // 100), f"{doc} c", f"{doc} d"])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in remove_repeated_chunks(docs).collect():
        assert ("block" in r.text) == (r.row.doc_id < 100) and all(f"{r.row.doc_id} {x}" in r.text for x in "abcd")


def test_rows_of_one_document_stay(spark):
    docs = spark.createDataFrame([(1, SHARED), (1, SHARED), (None, SHARED)], "doc_id long, text string")
    assert {r.text for r in remove_repeated_chunks(docs).collect()} == {SHARED}


@pytest.mark.parametrize("name", ["sf0.01"])
def test_every_removed_line_is_left_somewhere(spark, name):
    folder = data_dir(name)
    before = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    after = {r.doc_id: r for r in deduplicated_lines(spark, folder).collect()}
    assert before.keys() == after.keys() and sum(r.n_removed for r in after.values()) > 20
    left = {line for r in after.values() for line in r.text.split("\n")}
    for doc, text in before.items():
        assert set(text.split("\n")) <= left
        assert after[doc].n_removed or after[doc].text == text
