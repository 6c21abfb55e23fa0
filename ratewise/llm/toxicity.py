"""Toxicity: averaged subword embeddings under a linear softmax, trained jointly.

A document is a bag of the character n-grams inside and at the borders of its
words, all hashed to buckets with an embedding each.  The mean embedding
goes through a linear softmax.  A misspelt word that was never seen shares
n-grams with the known one and so lands near it.

Training runs in numpy, in one task, on a bounded sample of labelled documents.  As the
model is linear in the embeddings, scoring needs one number per bucket: each
task adds these up over whole texts, and nothing is shuffled.

Null, empty and wordless texts score as the training labels' base rate.  If
no labelled document can be learned from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.words import ALPHANUMERIC, blocks, mix, text_buffer

#: At most so many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 5_000
BUCKETS = 1 << 17
DIMENSIONS = 4
EPOCHS = 10
BATCH = 64
NGRAMS = (3, 4, 5, 6)
FOLDS = 5
RATE = 0.03
#: Subwords in a smaller share of the training documents carry no weight.
LEAST_SHARE = 0.005
#: Texts scored at once; a byte takes about fifty bytes of memory meanwhile.
SCORED_BYTES = 1 << 20
SCORES = "doc_id bigint, score double"

_SPACE, _LOWER = 0x20, np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_CLEAN = np.where(ALPHANUMERIC, np.arange(256), _SPACE).astype(np.uint8)[_LOWER]


def subwords(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and document of every n-gram without a border inside, one size of n-grams after the other.

    N-grams may begin or end at a border, so words of up to four letters are features as a whole.
    """
    data, offsets = text_buffer(column)
    document = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    text = np.full(len(data) + len(column) + max(NGRAMS), _SPACE, np.uint8)
    text[np.arange(len(data)) + document + 1] = _CLEAN[data]
    owner = np.full(len(text), max(len(column) - 1, 0), np.int32)
    owner[np.arange(len(data)) + document + 1] = document
    space = text == _SPACE
    owner[:-1] = np.where(space[:-1], owner[1:], owner[:-1])  # a border before a word belongs to that word
    n = len(text) - max(NGRAMS) + 1
    rolling, inside = text[:n].astype(np.uint64) + np.uint64(1), np.ones(n, bool)
    for size in range(2, max(NGRAMS) + 1):
        if size > 2:
            inside &= ~space[size - 2:size - 2 + n]
        rolling = rolling * np.uint64(0x100000001B3) + text[size - 1:size - 1 + n]
        if size in NGRAMS:
            at = np.flatnonzero(inside)
            yield (mix(rolling[at]) & np.uint64(buckets - 1)).astype(np.int32), owner[at]


@dataclass
class Model:
    """What each subword adds to the log-odds, and the log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        total, counts = np.zeros(len(column)), np.zeros(len(column), np.int64)
        for bucket, document in subwords(column, len(self.weights)):
            total += np.bincount(document, self.weights[bucket], len(column))
            counts += np.bincount(document, minlength=len(column))
        mean = total / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-(mean + self.bias)))


@dataclass
class Bags:
    """Each document's different subwords and their shares, one document after the other.

    Two long arrays go back to the system when training ends; thousands of short ones would stay with the worker.
    """

    bucket: np.ndarray
    share: np.ndarray
    offsets: np.ndarray
    #: In how many documents each subword is.
    documents: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], buckets: int) -> Bags:
        most = sum(min(buckets, len(NGRAMS) * (len((text or "").encode()) + 2)) for text in texts)
        bags = cls(np.empty(most, np.int32), np.empty(most, np.float32), np.zeros(len(texts) + 1, np.int64),
                   np.zeros(buckets, np.int64))
        for k, text in enumerate(texts):
            found = np.concatenate([bucket for bucket, _ in subwords(pa.array([text], pa.string()), buckets)])
            bucket, counts = np.unique(found, return_counts=True)
            start = bags.offsets[k]
            end = bags.offsets[k + 1] = start + len(bucket)
            bags.bucket[start:end], bags.share[start:end] = bucket, counts / max(counts.sum(), 1)
            bags.documents[bucket] += 1
        return bags

    def keep(self, chosen: np.ndarray) -> None:
        """Drop all but the chosen subwords, in place."""
        start = end = 0
        for k, stop in enumerate(self.offsets[1:].tolist(), 1):
            inside = chosen[self.bucket[start:stop]]
            begin, end = end, end + int(inside.sum())
            self.bucket[begin:end], self.share[begin:end] = self.bucket[start:stop][inside], self.share[start:stop][inside]
            start, self.offsets[k] = stop, end


def train(texts: list[str | None], labels: list[int], buckets: int = BUCKETS, seed: int = 0) -> Model:
    """Fit embeddings and softmax together on the cross-entropy.

    Steps have momentum and one scale per table, not one per number: rare subwords then move little, and what
    documents of a class share decides.
    """
    rng, y = np.random.default_rng(seed), np.array(labels, np.int64)
    if not len(y):
        return Model(np.zeros(buckets), -np.inf)
    bags = Bags.of(texts, buckets)
    seen = bags.documents >= max(3, LEAST_SHARE * len(y))
    bags.keep(seen)
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    values = {"embeddings": rng.normal(0, 0.1, (buckets, DIMENSIONS)).astype(np.float32),
              "softmax": rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)}
    bias = np.log(np.array([1 - rate, rate], np.float32))
    moments = {k: (np.zeros_like(v), np.zeros(1, np.float32)) for k, v in values.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for start in range(0, len(y), BATCH):
            chosen = order[start:start + BATCH]
            own = [slice(bags.offsets[i], bags.offsets[i + 1]) for i in chosen]
            bucket = np.concatenate([bags.bucket[s] for s in own])
            share = np.concatenate([bags.share[s] for s in own])
            row = np.repeat(np.arange(len(chosen)), [s.stop - s.start for s in own])
            weighted = values["embeddings"][bucket] * share[:, None]
            mean = np.stack([np.bincount(row, weighted[:, k], len(chosen)) for k in range(DIMENSIONS)], axis=1)
            odds = mean @ values["softmax"] + bias
            error = np.exp(odds - odds.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            back = (error @ values["softmax"].T).astype(np.float32)[row] * share[:, None]
            slopes = {"softmax": mean.T @ error, "embeddings": np.stack(
                [np.bincount(bucket, back[:, k], buckets) for k in range(DIMENSIONS)], axis=1)}
            step += 1
            for name, slope in slopes.items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (np.mean(slope * slope) - second)
                values[name] -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-12)
    difference = values["softmax"][:, 1] - values["softmax"][:, 0]
    return Model(np.where(seen, values["embeddings"] @ difference, 0.0), float(bias[1] - bias[0]))


def fold(doc_id: str = "doc_id"):
    """The fold of a document, from its id alone; fold 0 is never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))


def learn(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """A model of at most ``most`` labelled documents outside the held-out fold."""
    chosen = (labels.where("toxic is not null and doc_id is not null").where(fold() != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic"))
    fitted = rows.mapInArrow(_fit, "weights binary, bias double").first()
    return Model(np.frombuffer(fitted.weights), fitted.bias) if fitted else train([], [])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train in one task, whose input is bounded: the driver gets no texts, only the weights."""
    texts, labels = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        labels += batch.column("toxic").to_pylist()
    model = train(texts, labels)
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype(np.float64).tobytes()]), pa.array([float(model.bias)])],
                                     ["weights", "bias"])


def _scorer(documents: DataFrame, model: Model):
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for block in blocks(batches, limit=SCORED_BYTES):
            yield block, pa.array(shared.value.score(block.column("text")), pa.float64())
    return score


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and the probability, from 0 to 1, that the text is toxic."""
    score = _scorer(documents, model)

    def run(batches):
        for block, scores in score(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), scores], names=["doc_id", "score"])
    return documents.select("doc_id", "text").mapInArrow(run, SCORES)


def remove_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    score = _scorer(documents, model)

    def run(batches):
        for block, scores in score(batches):
            yield block.filter(pa.array(scores.to_numpy() < threshold))
    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it belongs to the fold held out of training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
