"""Toxicity on made-up texts and on the held-out fold of the labelled documents."""

import os
import subprocess
import sys
import zlib

import numpy as np

from ratewise.llm.toxicity import Model, learn, remove_toxic, score_toxicity, toxicity_scores, train
from tests.conftest import data_dir


def made_up(n, seed=1):
    """Made-up training texts: every third holds one of two rude words."""
    rng = np.random.default_rng(seed)
    words = ["table", "river", "green", "seven", "cloud", "paper", "stone", "light"]
    texts, labels = [], []
    for k in range(n):
        own = list(rng.choice(words, 40))
        if k % 3 == 0:
            own[int(rng.integers(40))] = ["numbskull", "blockhead"][k % 2]
        texts.append(" ".join(own))
        labels.append(int(k % 3 == 0))
    return texts, labels


def test_unseen_misspellings_score_like_the_word(spark):
    model = train(*made_up(600))
    plain = "table river green seven cloud paper stone light " * 4
    rows = [(1, plain), (2, plain + "Numbskulll!"), (3, plain + "blockheads"), (4, None), (5, ""), (6, "…"),
            (7, plain * 3000), (2, plain + "Numbskulll!")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert got[2] > 0.5 and got[3] > 0.5 and got[1] < 0.1 and got[7] < 0.1
    assert all(0 <= s <= 1 for s in got.values()) and got[4] == got[5]
    kept = remove_toxic(docs, model).collect()
    assert sorted(r.doc_id for r in kept) == [1, 4, 5, 6, 7] and {r.score for r in kept} == {"own"}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_training_gives_its_memory_back():
    """On made-up random words: a worker that trained once must not hold the subwords of its texts afterwards."""
    script = """
import os
import numpy as np
from ratewise.llm.toxicity import train

def held():
    with open("/proc/self/statm") as file:
        own, shared = file.read().split()[1:3]
    return (int(own) - int(shared)) * os.sysconf("SC_PAGE_SIZE") / 1e6

rng = np.random.default_rng(3)
texts = [" ".join(f"w{k}" for k in rng.integers(0, 10**6, 900)) for _ in range(1500)]
train(texts[:100], [0, 1] * 50)
before = held()
train(texts, [0, 1] * 750)
print(held() - before)
"""
    run = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True)
    assert float(run.stdout) < 30


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = learn(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert isinstance(model, Model) and score_toxicity(docs, model).first().score == 0


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert len(judged) > 500 and sum(a == b for a, b in judged) / len(judged) > 0.94
    found = [b for a, b in judged if a]
    assert sum(found) / len(found) > 0.7
