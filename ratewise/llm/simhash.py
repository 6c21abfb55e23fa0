"""Near copies by SimHash, compared bit plane by bit plane.

A fingerprint has a bit for each of 64 majority votes among the hashes of a
text's word shingles, so texts that share most shingles differ in few bits.
Documents whose fingerprints differ in at most ``RADIUS`` bits are linked.

Search runs over distinct fingerprints, however many documents share one.  Of
``RADIUS + 1`` disjoint parts of the bits, two linked fingerprints agree in at
least one, so rows meet in buckets that share a part.  A bucket with too many
rows is dealt again by parts of its remaining bits.  Distinct fingerprints
run out of free bits, so every bucket gets small without losing a link.

Inside a bucket the fingerprints stand as vertical bit planes: one machine word
holds the same bit of 64 fingerprints, and a few bitwise operations count a
difference for all 64 at once.  Words in which every count has passed the
radius are given up early.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows and repeated or null ids each keep their row; a component takes
its smallest id that is not null.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.storage import Workspace, broadcast_if_small

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
BITS = 64
#: Larger buckets are dealt again.
BUCKET_ROWS = 1 << 15
#: Whole buckets are compared together until they hold this many rows.
_COMPARED_AT_ONCE = 2048
_HASHED_AT_ONCE = 1 << 16
_QUERIES_AT_ONCE = 64
_PLANES_BETWEEN_LOOKS = 8
#: A fingerprint is hot if it holds more than this share of all documents, so there are fewer than 1,000 such.
_HOT_SHARE = 0.001


# ---- fingerprints -------------------------------------------------------------

def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Majority votes of the XXH64 hashes of all shingles of a text, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(len(words) - width + 1, 1)].tolist()
    ends = ends[min(width, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _HASHED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[k:k + _HASHED_AT_ONCE], ends[k:k + _HASHED_AT_ONCE])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "bits"])


# ---- comparison of bit planes ---------------------------------------------------

def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words; bit k of word w in row b is bit b of fingerprint ``64 * w + k``."""
    padded = np.zeros((-(-len(prints) // 64) * 64,), np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _add(counters: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> None:
    """Add two bits to each of the vertical counters; the last one stays set once a count reaches 8."""
    ones, twos, fours, many = counters
    either = ones ^ first
    carry = (ones & first) | (either & second)
    counters[0] = either ^ second
    counters[1] = twos ^ carry
    carry = carry & twos
    counters[2] = fours ^ carry
    counters[3] = many | (carry & fours)


def _beyond(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the counters above the radius, which is at most 7."""
    above, equal = counters[3], ~counters[3]
    for place in (2, 1, 0):
        if radius >> place & 1:
            equal = equal & counters[place]
        else:
            above = above | (equal & counters[place])
            equal = equal & ~counters[place]
    return above


def close_pairs(prints: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (a, b), a < b, of all fingerprints that differ in at most ``radius`` bits (7 at most)."""
    planes = bit_planes(prints)
    all_set = np.uint64(0xFFFFFFFFFFFFFFFF)
    for start in range(0, len(prints), _QUERIES_AT_ONCE):
        queries = prints[start:start + _QUERIES_AT_ONCE]
        # words before the queries' own have met them already
        words = np.arange(start // 64, planes.shape[1])
        query, word = np.repeat(np.arange(len(queries)), len(words)), np.tile(words, len(queries))
        counters = [np.zeros(len(query), np.uint64) for _ in range(4)]
        for plane in range(0, BITS, 2):
            _add(counters, *(planes[b][word] ^ ((queries >> np.uint64(b) & np.uint64(1)) * all_set)[query]
                             for b in (plane, plane + 1)))
            if (plane + 2) % _PLANES_BETWEEN_LOOKS == 0:
                near = ~_beyond(counters, radius)
                left = np.flatnonzero(near)
                query, word, near, counters = query[left], word[left], near[left], [c[left] for c in counters]
                if not len(left):
                    break
        row, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = start + query[row], 64 * word[row] + bit
        keep = (a < b) & (b < len(prints))
        if keep.any():
            yield a[keep], b[keep]


def _groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the place of the first one that links reach from it."""
    label = np.arange(len(prints))
    for a, b in close_pairs(prints, radius):
        while True:
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(label, high[apart], low[apart])
            while (label[label] != label).any():
                label = label[label]
    return label


def _links(prints: np.ndarray, radius: int) -> pa.RecordBatch:
    """Each fingerprint that others reach, with the first one of its group; all pairs are never listed."""
    prints = np.unique(prints)
    first = prints[_groups(prints.view(np.uint64), radius)]
    return pa.RecordBatch.from_arrays([pa.array(c[first != prints]) for c in (prints, first)], ["a", "b"])


def _link_buckets(radius: int):
    """Links among fingerprints that arrive sorted by bucket."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            held = np.concatenate((held, np.column_stack([c.to_numpy() for c in batch.columns])))
            # the last bucket may go on in the next batch
            borders = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            start = 0
            while len(borders) and borders[-1] - start >= _COMPARED_AT_ONCE:
                end = borders[np.searchsorted(borders, start + _COMPARED_AT_ONCE)]
                yield _links(held[start:end, 2], radius)
                start = end
            held = held[start:]
        if len(held):
            yield _links(held[:, 2], radius)
    return link


# ---- buckets ------------------------------------------------------------------

def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _extended(fixed: int, parts: int) -> list[int]:
    """The bits ``fixed`` with each of ``parts`` nearly equal parts of all other bits."""
    free = [b for b in range(BITS) if not fixed >> b & 1]
    return [fixed | sum(1 << int(b) for b in part) for part in np.array_split(free, parts) if len(part)]


def _buckets(prints: DataFrame, work: Workspace, radius: int, bucket_rows: int) -> list[DataFrame]:
    """Distinct fingerprints (``bits``) dealt to buckets: the bits ``fixed`` there, and their values ``shared``.

    Any two fingerprints within the radius share a bucket, and none has more than ``bucket_rows`` rows.
    """
    spark, level, ready = prints.sparkSession, 0, []
    masks, rows = [0], prints.select("bits", F.lit(0).cast("long").alias("fixed"))
    while True:
        steps = [(mask, wider) for mask in masks for wider in _extended(mask, radius + 1)]
        masks = sorted({wider for _, wider in steps})
        # at most (radius + 1) ** level rows
        table = spark.createDataFrame([(_signed(a), _signed(b)) for a, b in steps], "fixed long, wider long")
        dealt = (rows.join(F.broadcast(table), "fixed")
                 .select(F.col("wider").alias("fixed"), F.col("bits").bitwiseAND(F.col("wider")).alias("shared"), "bits"))
        crowded = work.store(dealt.groupBy("fixed", "shared").count().where(F.col("count") > bucket_rows)
                             .drop("count"), f"crowded-{level}")
        if crowded.isEmpty():
            return [*ready, dealt]
        crowded = broadcast_if_small(crowded)
        ready.append(dealt.join(crowded, ["fixed", "shared"], "left_anti"))
        rows = work.store(dealt.join(crowded, ["fixed", "shared"], "left_semi").select("bits", "fixed"), f"dealt-{level}")
        level += 1


def link_fingerprints(prints: DataFrame, work: Workspace, radius: int = RADIUS,
                      bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (``bits``) within the radius, directly or through others."""
    links = None
    for bucketed in _buckets(prints, work, radius, max(bucket_rows, 1 << radius + 1)):
        found = (bucketed.repartition("fixed", "shared").sortWithinPartitions("fixed", "shared")
                 .mapInArrow(_link_buckets(radius), "a long, b long"))
        links = found if links is None else links.union(found)
    return links


# ---- documents ----------------------------------------------------------------

def link_near_copies(docs: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.
    """
    work = Workspace(docs, "simhash")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    prints = work.store(texts.mapInArrow(_fingerprints, "doc_id long, bits long"), "prints")
    distinct = work.store(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")),
                          "distinct")
    reached = connected_components(link_fingerprints(distinct, work, radius, bucket_rows), work, "components")
    grouped = (distinct.join(reached, F.col("bits") == F.col("id"), "left")
               .select("bits", "documents", "first_id", F.coalesce("component", "bits").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = work.store(grouped.join(first, "component").select("bits", "documents", "component_id"), "classes")

    # documents of hot fingerprints take their component from a small table, so that no task gets them all
    total = classes.agg(F.sum("documents")).first()[0] or 0
    hot = F.broadcast(classes.where(F.col("documents") > _HOT_SHARE * total))
    found = (prints.join(hot, "bits")
             .union(prints.join(hot, "bits", "left_anti").join(broadcast_if_small(classes), "bits")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies among all documents."""
    return link_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
