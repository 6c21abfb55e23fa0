"""SimHash: fingerprints and components equal to a comparison of all pairs, also when buckets are dealt again."""

import os
import re

import numpy as np
import pytest
import xxhash

from ratewise.llm.simhash import close_pairs, fingerprint, link_near_copies, near_copies
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=4):
    """Smallest id reachable of (id, fingerprint) rows, by comparing all pairs of fingerprints."""
    values = np.array(sorted({p for _, p in prints}), np.uint64)
    label = np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= radius) for v in values]
    changed = True
    while changed:
        lowest = np.array([label[n].min() for n in near])
        changed, label = (lowest != label).any(), lowest
    place = {int(v): int(label[k]) for k, v in enumerate(values)}
    first = {}
    for i, p in prints:
        if i is not None:
            first[place[p]] = min(i, first.get(place[p], i))
    return sorted(((i, f"{p:016x}", first.get(place[p])) for i, p in prints), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bit_planes_find_all_pairs():
    rng = np.random.default_rng(1)
    for n, radius in ((1, 4), (63, 0), (200, 3), (333, 4), (130, 7)):
        base = rng.integers(0, 2**63, max(n // 20, 1), np.int64).astype(np.uint64)
        prints = rng.choice(base, n) ^ np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(0, 64, (n, 4)).astype(np.uint64), axis=1)
        pairs = {(int(a), int(b)) for some in close_pairs(prints, radius) for a, b in zip(*some)}
        assert pairs == {(a, b) for a in range(n) for b in range(a + 1, n)
                         if bin(int(prints[a] ^ prints[b])).count("1") <= radius}


@pytest.mark.parametrize("bucket_rows", [40, 1 << 15])
def test_components_of_crowded_buckets(spark, bucket_rows):
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in range(500)]
    rows = []
    for group in range(6):
        text = rng.choice(words, 60)
        for copy in range(60):
            changed = text.copy()
            changed[rng.integers(0, 60, copy % 4)] = "changed"
            rows.append((len(rows), " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(link_near_copies(docs, bucket_rows=bucket_rows)) == plain_components(
        [(i, plain_fingerprint(t)) for i, t in rows])


def test_table(spark):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text").collect()
    expected = plain_components([(r.doc_id, plain_fingerprint(r.text)) for r in rows])
    assert found(near_copies(spark, data_dir("sf0.01"))) == expected
    assert len({c for _, _, c in expected}) < len(expected)


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (None, " \t\n"), (7, "One TWO"), (8, "one\x0btwo"), (8, "one\x0btwo"), (None, "ÀB é"),
            (9, "word " * 300_000), (10, "a b c d"), (2, "a b c\x00 d　e")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, bits int, component string")
    expected = plain_components([(i, fingerprint(t.encode()) % 2**64 if i == 9 else plain_fingerprint(t)) for i, t in rows])
    assert found(link_near_copies(docs)) == expected
    assert link_near_copies(docs.limit(0)).count() == 0
