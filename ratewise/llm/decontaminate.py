"""Benchmark decontamination: find and cut passages of test items in a corpus.

Every run of documents in a task is a shard with an FM-index of its own over
word symbols.  The test phrases (windows of ten words, or a whole shorter
item) are looked up by backward search, their places come from sampled suffix
positions, and overlapping places merge into spans.  Words that no test item
holds can't be part of a match, so the index keeps only runs of the items'
words that are long enough for a phrase; this leaves out no occurrence.

The search reads each document once and shuffles nothing.  Test items are
broadcast in blocks of bounded size; with more than one block the corpus is
read once per block and the findings are merged by document.

Words are the longest runs of 0-9, a-z (after A-Z are lowered) and characters
outside ASCII.  Null or wordless documents and items match nothing.  An item
without an id is searched like any other but not listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.fm_index import FMIndex
from ratewise.llm.words import ALPHANUMERIC, blocks, find_words, hash_words

WINDOW = 10
BLOCK_BYTES = 16 << 20
FINDINGS = "doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, item_ids array<string>"


@dataclass
class Phrases:
    """Distinct phrases of a block of test items, as symbols of the items' own vocabulary."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        vocabulary, symbols = np.unique(hash_words(words), return_inverse=True)
        owners: dict[tuple[int, ...], set[str]] = {}
        for (item, _), start, end in zip(items, words.offsets[:-1], words.offsets[1:]):
            own = (symbols[start:end] + 2).tolist()
            for k in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(tuple(own[k:k + window]), set()).update([] if item is None else [item])
        rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(rows, owners):
            row[window - len(phrase):] = phrase
        return cls(vocabulary, rows, (rows > 0).sum(axis=1), [sorted(x) for x in owners.values()])

    def occurrences(self, column: pa.Array):
        """The words of a shard, and the phrase and first word of every occurrence."""
        words = find_words(column, ALPHANUMERIC)
        none = np.empty(0, np.int64)
        if not len(self.rows) or not len(words.starts):
            return words, none, none
        hashes = hash_words(words)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        document = words.documents
        begins = np.flatnonzero(known & np.concatenate(([True], ~known[:-1] | (document[1:] != document[:-1]))))
        stops = np.flatnonzero(known & np.concatenate((~known[1:] | (document[1:] != document[:-1]), [True]))) + 1
        long = stops - begins >= self.lengths.min()
        begins, lengths = begins[long], (stops - begins)[long]
        if not len(begins):
            return words, none, none
        at = np.concatenate(([0], np.cumsum(lengths + 1)))
        sequence, origin = np.ones(at[-1], np.int64), np.zeros(at[-1], np.int64)
        inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        to, source = np.repeat(at[:-1], lengths) + inner, np.repeat(begins, lengths) + inner
        sequence[to], origin[to] = place[source] + 2, source
        index = FMIndex(sequence, len(self.vocabulary) + 2)
        low, high = index.search(self.rows)
        counts = high - low
        rows = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return words, np.repeat(np.arange(len(counts)), counts), origin[index.locate(rows)]

    def spans(self, column: pa.Array):
        """The words of a shard, (document, phrase) pairs, and merged spans of hit words as (document, start, end)."""
        words, phrase, first = self.occurrences(column)
        border = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(border, first, 1)
        np.add.at(border, first + self.lengths[phrase], -1)
        hit = np.cumsum(border)[:-1] > 0
        document = words.documents
        new = document[1:] != document[:-1]
        start = np.flatnonzero(hit & np.concatenate(([True], ~hit[:-1] | new))) if len(hit) else first
        end = np.flatnonzero(hit & np.concatenate((~hit[1:] | new, [True]))) + 1 if len(hit) else first
        pairs = np.unique(np.stack((document[first], phrase), axis=1), axis=0)
        return words, pairs, (document[start], start, end)


def _blocks_of_items(spark: SparkSession, benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The test items as broadcast blocks of at most about ``BLOCK_BYTES`` of text each."""
    out, items, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            out.append(spark.sparkContext.broadcast(Phrases.of(items, window)))
            items, size = [], 0
    if items or not out:
        out.append(spark.sparkContext.broadcast(Phrases.of(items, window)))
    return out


def _finder(phrases: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches):
        known = phrases.value
        for block in blocks(batches):
            words, pairs, (document, start, end) = known.spans(block.column("text"))
            n = block.num_rows
            spans, items = [[] for _ in range(n)], [set() for _ in range(n)]
            for d, a, b in zip(document.tolist(), (start - words.offsets[document]).tolist(),
                               (end - words.offsets[document]).tolist()):
                spans[d].append({"start": a, "end": b})
            for d, p in pairs.tolist():
                items[d].update(known.items[p])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(words.counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "spans", "item_ids"])
    return find


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its number of words, the spans of words inside test phrases and the items they are from.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are not read.
    """
    found = [documents.select("doc_id", "text").mapInArrow(_finder(block), FINDINGS)
             for block in _blocks_of_items(documents.sparkSession, benchmark, window)]
    if len(found) == 1:
        return found[0]
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id")
            .agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")))


def _cut(column: pa.Array, phrases: Phrases) -> pa.Array:
    """Texts without their hit spans; repeated until no phrase is left, as a cut joins what stood apart."""
    texts = column.to_pylist()
    todo = np.arange(len(texts))
    while len(todo):
        now = pa.array([texts[i] for i in todo], pa.string())
        words, _, (document, start, end) = phrases.spans(now)
        byte = np.concatenate(([0], np.cumsum([len((texts[i] or "").encode()) for i in todo])))
        for d in np.unique(document):
            raw, kept, done = texts[todo[d]].encode(), [], 0
            for a, b in zip(words.starts[start[document == d]] - byte[d], words.ends[end[document == d] - 1] - byte[d]):
                kept.append(raw[done:a])
                done = b
            texts[todo[d]] = b"".join([*kept, raw[done:]]).decode()
        todo = todo[np.unique(document)]
    return pa.array(texts, column.type)


def _cutter(phrases: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches):
        for block in blocks(batches):
            at = block.schema.get_field_index("text")
            yield block.set_column(at, block.schema.field(at), _cut(block.column(at), phrases.value))
    return cut


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every passage of a test item cut out of ``text``; rows and other columns stay."""
    for block in _blocks_of_items(documents.sparkSession, benchmark, window):
        documents = documents.mapInArrow(_cutter(block), documents.schema)
    return documents


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words inside benchmark phrases and a digest of the items found in it."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit_words = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
