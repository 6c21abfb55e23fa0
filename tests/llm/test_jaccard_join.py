"""Components of near copies against a comparison of all pairs."""

import os
import re

import numpy as np
import pytest

from ratewise.llm.jaccard_join import PARITIES, _near_enough, link_documents, linked_documents, parities
from tests.conftest import data_dir


def ngrams(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = {doc: ngrams(text, width) for doc, text in rows}
    by_ngram, root = {}, {doc: doc for doc in sets}
    for doc, own in sets.items():
        for g in own:
            by_ngram.setdefault(g, []).append(doc)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc, own in sets.items():
        shared = {}
        for g in own:
            for other in by_ngram[g]:
                shared[other] = shared.get(other, 0) + 1
        for other, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[other]) - n):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def got(frame):
    rows = frame.collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_tables(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir(name), "documents.parquet"))
            .select("doc_id", "text").collect()]
    assert got(linked_documents(spark, data_dir(name))) == expected(rows, 4, 85)


def test_made_up_chains_of_edits(spark):
    """Made-up texts of many sizes, each edited again and again, so that many pairs lie near the threshold."""
    rng = np.random.default_rng(11)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "a b c"), (6, "a b c d"), (7, "x " * 4000)]
    for size in [5, 8, 12, 20, 33, 60, 100, 170, 300, 700]:
        for _ in range(4):
            words = rng.integers(0, 5000, size).astype(str)
            for _ in range(9):
                rows.append((len(rows), " ".join(words)))
                words = words.copy()
                for at in rng.integers(0, size, max(1, size // 45)):
                    words[at] = str(rng.integers(0, 5000))
    frame = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, size string").repartition(5)
    for width, percent in ((4, 85), (5, 80)):
        want = expected(rows, width, percent)
        assert len({c for _, c in want.values()}) < len(rows) - 50
        assert got(link_documents(frame, width, percent)) == want
    assert link_documents(frame.limit(0)).count() == 0


def test_texts_alike_but_not_linked_make_no_pairs(spark):
    """Made-up sets that share 70 % of their union: none passes the join's condition, though all have lists in common."""
    rng = np.random.default_rng(12)
    shared = rng.integers(0, 2**63, 494, dtype=np.uint64)
    sets = np.sort([np.concatenate((shared, rng.integers(0, 2**63, 106, dtype=np.uint64))) for _ in range(40)], axis=1)
    sizes = np.full(40, 600)
    rows = [(k, 600, *p) for k, p in enumerate(parities(sets.ravel(), sizes).tolist())]
    a, b = (spark.createDataFrame(rows, ", ".join(f"{side}{c} long" for c in ("", "_size", *(f"_{p}" for p in PARITIES))))
            for side in "ab")
    assert a.join(b, a["a"] < b["b"]).where(_near_enough(85)).count() == 0
