"""How far the vocabulary of each source strays from its language and from other sources.

Texts are cut by one translate table, which lowers A-Z and blanks every byte
that is neither a letter nor outside ASCII.  Tasks add up term frequencies per
language and source before anything is shuffled, so a source that holds most
documents costs one row per task and term.

All arithmetic is in integers.  A term's share of a group is
``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``: shares are smoothed,
and comparisons don't depend on the order of sums.

Null texts, languages and sources count as empty strings; repeated rows count
each time.  A group without terms still takes part, with the smoothed shares
of zero counts.  A language without kept terms gives distances of 0 and no
terms.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace, broadcast_if_small

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5

#: Lowers A-Z, keeps a-z and all bytes outside ASCII, and turns the rest into spaces.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
                    for c in range(256))
_PIECE_BYTES = 1 << 20
#: Terms that a task holds before it hands its counts on.
_HELD_TERMS = 300_000
_COUNTS = "lang string, source string, term string, n long, documents long"
_DISTANCES = "lang string, a int, b int, value long"


def _term_counts(text: bytes) -> Counter:
    """Frequencies of a text's terms; a long text is split a piece at a time."""
    blanked, counts, start = text.translate(_TERM_BYTES), Counter(), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + _PIECE_BYTES)
        end = len(blanked) if end < 0 else end
        counts.update(blanked[start:end].split())
        start = end
    return counts


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, added up over a task's documents."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            found = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                 pa.array(counts.values(), pa.int64()), pa.array([found[t] for t in counts], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            counts = _term_counts(text)
            occurrences[lang, source].update(counts)
            documents[lang, source].update(counts.keys())
        if sum(map(len, occurrences.values())) > _HELD_TERMS:
            yield from flush()
    yield from flush()


def _add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of absolute differences between the shares of every two sources, over a task's terms.

    A task holds one square matrix of sources per language, as large as that part of the result.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        shares = batch.column("shares")
        borders = [0, *(k for k in range(1, len(langs)) if langs[k] != langs[k - 1]), len(langs)]
        for start, end in zip(borders, borders[1:]):
            if start == end:
                continue
            table = shares.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
            total = sums.setdefault(langs[start], np.zeros((table.shape[1],) * 2, np.int64))
            for k in range(len(total)):
                total[k] += np.abs(table - table[:, k:k + 1]).sum(axis=0)
    for lang, total in sums.items():
        for k, row in enumerate(total):
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(row)), pa.array(np.full(len(row), k, np.int32)),
                 pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)], ["lang", "a", "b", "value"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of its group, in billionths; decimals keep the product exact."""
    return F.call_function("div", F.lit(SCALE) * (count + SMOOTHING).cast("decimal(20,0)"),
                           (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).cast("int").alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses most.

    Takes ``text``, ``lang`` and ``source``; other columns are ignored.  Terms
    count if at least ``min_documents`` documents of the language hold them.
    Returns lang, source, part, item, value and rank.  In part ``pair`` the item
    is another source and the value their distance; in part ``term`` it is a
    term and the excess of its share over that in the language.
    """
    work = Workspace(docs, "divergence")
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_groups, _COUNTS)
    counts = work.store(counted.groupBy("lang", "source", "term")
                        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")
    kept = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    kept = work.store(kept.where(F.col("documents") >= min_documents).drop("documents"), "kept")

    used = kept.select("lang", F.explode("by_source").alias("source", "n"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(languages, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    languages = work.store(groups.groupBy("lang", "terms", "lang_total").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")), "languages")

    terms = kept.join(broadcast_if_small(languages), "lang")
    shares = terms.select("lang", F.transform("sources", lambda s: _share(
        F.coalesce(F.col("by_source")[s["source"]], F.lit(0)), s["total"], F.col("terms"))).alias("shares"))
    distances = shares.mapInArrow(_add_distances, _DISTANCES).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = (languages.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
             .select("lang", "source", "a", F.posexplode("sources.source").alias("b", "item")).where("a != b")
             .join(distances, ["lang", "a", "b"], "left").na.fill(0, ["value"]))

    total_of = F.map_from_entries("sources")
    excess = (terms.select("lang", F.col("term").alias("item"), "terms", total_of.alias("total_of"),
                           _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"),
                           F.explode("by_source").alias("source", "n"))
              .withColumn("value", _share(F.col("n"), F.col("total_of")[F.col("source")], F.col("terms")) - F.col("usual"))
              .where("value > 0"))
    return _ranked(pairs, "pair").union(_ranked(excess, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
