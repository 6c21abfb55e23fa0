"""N-gram Jaccard join: documents linked when their word n-gram sets overlap enough.

The documents-by-n-grams incidence matrix is multiplied with its transpose in
blocks of columns, and only where a pair can still reach the threshold.

1. Equal sets count once: their smallest doc_id stands for them.
2. The hash space of n-grams is cut into more blocks than a linked pair may
   have n-grams of its own, which the sizes bound.  So such a pair agrees in
   one whole block at least, and a hash of a block's n-grams finds it.  A
   passage that many documents share fills no block, so it gathers no list.
   Documents with too many empty blocks to be sure of that, mostly short ones,
   are also listed under their first n-grams in hash order (the prefix filter).
3. In every list each document meets the list's center, the document that is
   in most lists, as the origin of edited copies is; then only documents that
   are still in different components meet.  A group of near copies thus costs
   about one pair for each document, and no link between components is missed.
   These last pairs are weighed inside the join by their parities, 1,024 bits of
   which an n-gram turns one: sets that differ in too many bits make no row,
   so a large group of texts that are alike but not linked stays small.
   Pairs are dropped whose sizes, or whose number of differing blocks in a
   finer cut, rule the threshold out.
4. The overlap of the remaining pairs is counted over their whole sets.

Null, empty and wordless texts have no n-grams and link with nothing.  Rows
that share a doc_id count as one document.  A row without doc_id is left out
of the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.storage import Workspace, broadcast_if_small
from ratewise.llm.words import BLOCK_BYTES, SPACED, blocks, find_words, hash_words, mix, shingles

PARITIES = [f"parity_{k}" for k in range(16)]
SETS = ("doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, lists binary, outline binary, "
        + ", ".join(f"{c} bigint" for c in PARITIES))


def ngram_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted hashes, and their offsets."""
    words = find_words(column, SPACED)
    hashes, offsets = shingles(hash_words(words), words.offsets, width)
    document = np.repeat(np.arange(len(column)), np.diff(offsets))
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.concatenate(([0], np.cumsum(np.bincount(document[new], minlength=len(column)))))


def _sum_by(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def list_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lists that each document enters, and their numbers by document."""
    apart = (100 - percent) * sizes // percent  # most n-grams that a linked pair of this size doesn't share
    bits = np.ceil(np.log2(apart * 17 // 16 + 3)).astype(np.int64)
    larger = sizes * 100 // percent
    bits_of_larger = np.ceil(np.log2((100 - percent) * larger // percent * 17 // 16 + 3)).astype(np.int64)
    document = np.repeat(np.arange(len(sizes)), sizes)
    mixed, keys, owners = mix(hashes), [], []
    unsure = np.zeros(len(sizes), bool)
    for level, used in ((bits, sizes > 0), (bits_of_larger, (sizes > 0) & (bits_of_larger > bits))):
        at = np.flatnonzero(used[document])
        block = hashes[at] >> (64 - level[document[at]]).astype(np.uint64)
        owner = document[at]
        starts = np.flatnonzero(np.concatenate(([True], (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])))) \
            if len(at) else at
        keys.append(mix(_sum_by(mixed[at], starts) ^ mix(block[starts] * np.uint64(64)
                                                         + level[owner[starts]].astype(np.uint64))))
        owners.append(owner[starts])
        empty = (1 << level) - np.bincount(owner[starts], minlength=len(sizes))
        unsure |= used & (empty >= (1 << level) - apart)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.flatnonzero((place <= sizes[document] - -(-percent * sizes[document] // 100)) & unsure[document])
    keys.append(mixed[first])
    owners.append(document[first])
    owner = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def outlines(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> list[bytes]:
    """A byte for each of a set's blocks, four times as many as a partner may differ in.

    Sums of n-gram hashes modulo 256: bytes that differ prove a difference, and neighbours add up to coarser blocks.
    """
    mixed, ends = (mix(hashes) & np.uint64(255)).astype(np.uint8), np.cumsum(sizes)
    bits = np.ceil(np.log2((100 - percent) * sizes // percent + 3)).astype(np.int64) + 2
    out = []
    for start, end, level in zip((ends - sizes).tolist(), ends.tolist(), bits.tolist()):
        block = (hashes[start:end] >> np.uint64(64 - level)).astype(np.int64)
        out.append(np.bincount(block, mixed[start:end], 1 << level).astype(np.int64).astype(np.uint8).tobytes())
    return out


def parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, 64 bits per column: whether an odd number of its n-grams fall on the bit."""
    out = np.zeros((len(sizes), len(PARITIES)), np.uint64)
    spot = mix(hashes ^ np.uint64(0xABCDEF)) >> np.uint64(32)
    np.bitwise_xor.at(out, (np.repeat(np.arange(len(sizes)), sizes), (spot >> np.uint64(6)) % np.uint64(len(PARITIES))),
                      np.uint64(1) << (spot & np.uint64(63)))
    return out.view(np.int64)


def _near_enough(percent: int) -> Column:
    """Whether sizes and parities of the sets a and b allow a link: each n-gram in one set alone turns one bit."""
    bits = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in PARITIES), F.lit(0))
    return ((100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
            & ((100 + percent) * bits <= (100 - percent) * (F.col("a_size") + F.col("b_size"))))


def _may_link(percent: int):
    """Pairs that their sizes and the differing blocks of their outlines don't rule out."""
    def run(batches):
        for batch in batches:
            kept = []
            for n, m, left, right in zip(batch.column("a_size").to_pylist(), batch.column("b_size").to_pylist(),
                                         batch.column("a_outline"), batch.column("b_outline")):
                if 100 * min(n, m) < percent * max(n, m):
                    kept.append(False)
                    continue
                x, y = sorted((np.frombuffer(left.as_buffer(), np.uint8), np.frombuffer(right.as_buffer(), np.uint8)), key=len)
                y = y.reshape(len(x), -1).sum(axis=1, dtype=np.uint8)
                kept.append(int(np.count_nonzero(x != y)) <= (100 - percent) * min(n, m) // percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _summarize(width: int, percent: int):
    """doc_id, set size, a 128-bit fingerprint of the set, and the keys of its lists."""
    def run(batches):
        for block in blocks(batches):
            hashes, offsets = ngram_sets(block.column("text"), width)
            sizes = np.diff(offsets)
            prints = np.zeros((2, len(sizes)), np.uint64)
            for k, salt in enumerate((0x1234567, 0x89ABCDEF)):
                prints[k, sizes > 0] = _sum_by(mix(hashes ^ np.uint64(salt)), offsets[:-1][sizes > 0])
            keys, counts = list_keys(hashes, sizes, percent)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.array([keys[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary()),
                 pa.array(outlines(hashes, sizes, percent), pa.binary()),
                 *(pa.array(column) for column in parities(hashes, sizes).T)],
                names=["doc_id", "n_shingles", "print_a", "print_b", "lists", "outline", *PARITIES])
    return run


def _listed(batches):
    """One row per list that a document enters."""
    for batch in batches:
        for rows in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
            keys = [np.frombuffer(x, np.int64) for x in rows.column("lists").to_pylist()]
            counts = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.repeat(rows.column("doc_id").to_numpy(), counts))],
                names=["key", "id"])


def set_bytes(column: pa.Array, width: int) -> list[bytes]:
    hashes, offsets = ngram_sets(column, width)
    return [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


def sent_to_partners(encode):
    """For each row of (id, partners, text), what ``encode`` makes of the text, once per partner."""
    def run(batches):
        for block in blocks(batches):
            rows, size = [], 0
            schema = pa.schema([("id", pa.int64()), ("partner", block.schema.field("partners").type.value_type),
                                ("value", pa.binary())])
            for own, partners, value in zip(block.column("id").to_pylist(), block.column("partners"),
                                            encode(block.column("text"))):
                for partner in partners.as_py():
                    rows.append({"id": own, "partner": partner, "value": value})
                    size += len(value)
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def _count_overlaps(percent: int):
    def run(batches):
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((a, b)), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def in_common(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose key also stands beside another value of ``column``; the rows are dealt by key only once."""
    same = Window.partitionBy("key")
    return (rows.withColumn("low", F.min(column).over(same)).withColumn("high", F.max(column).over(same))
            .where("low < high").drop("low", "high"))


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every document.

    Two documents link when their sets of ``width``-word n-grams share at least ``percent`` of their union.
    """
    work = Workspace(documents, "jaccard_join")
    texts = documents.select("doc_id", "text")
    sets = work.store(texts.mapInArrow(_summarize(width, percent), SETS), "sets")
    prints = ["n_shingles", "print_a", "print_b"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = work.store(filled.groupBy(*prints).agg(F.min("doc_id").alias("id")), "classes")
    chosen = filled.join(broadcast_if_small(classes).select("id", *prints), [F.col("doc_id") == F.col("id"), *(
        filled[c] == classes[c] for c in prints)], "left_semi")
    members = work.store(in_common(chosen.select("doc_id", "lists").mapInArrow(_listed, "key bigint, id bigint"), "id"),
                         "members")
    entered = work.store(members.groupBy("id").agg(F.count("*").alias("entered")), "entered")
    centers = work.store(members.join(broadcast_if_small(entered), "id").groupBy("key")
                         .agg(F.max(F.struct("entered", -F.col("id"))).alias("most"))
                         .select("key", (-F.col("most.col2")).alias("center")), "centers")
    known = work.store(filled.join(broadcast_if_small(entered), F.col("doc_id") == F.col("id"))
                       .select("id", F.col("n_shingles").alias("size"), "outline", *PARITIES).dropDuplicates(["id"]), "outlines")
    outlined = known.select("id", "size", "outline")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose whole sets overlap enough: one set of each pair travels to the other."""
        pairs = work.store(pairs.distinct().join(outlined.toDF("a", "a_size", "a_outline"), "a")
                           .join(outlined.toDF("b", "b_size", "b_outline"), "b")
                           .mapInArrow(_may_link(percent), "a bigint, b bigint"), f"{name}-pairs")
        partners = work.store(pairs.groupBy(F.col("b").alias("id")).agg(F.collect_list("a").alias("partners")), f"{name}-partners")
        sent = (texts.join(broadcast_if_small(partners), F.col("doc_id") == F.col("id")).select("id", "partners", "text")
                .mapInArrow(sent_to_partners(lambda column: set_bytes(column, width)), "id bigint, partner bigint, value binary"))
        firsts = work.store(pairs.select(F.col("a").alias("id")).distinct().withColumn("partners", F.array("id")), f"{name}-firsts")
        own = (texts.join(broadcast_if_small(firsts), F.col("doc_id") == F.col("id")).select("id", "partners", "text")
               .mapInArrow(sent_to_partners(lambda column: set_bytes(column, width)), "id bigint, partner bigint, value binary"))
        both = (sent.toDF("b", "a", "right").join(own.select(F.col("id").alias("a"), F.col("value").alias("left")), "a")
                .select("a", "b", "left", "right"))
        return work.store(both.mapInArrow(_count_overlaps(percent), "a bigint, b bigint"), f"{name}-links")

    links = verified(members.join(broadcast_if_small(centers), "key").where("id != center").select(
        F.col("center").alias("a"), F.col("id").alias("b")), "first")
    found = connected_components(links, work, "first-components")
    placed = work.store(in_common(members.join(broadcast_if_small(found), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")), "component"), "placed")
    left = (placed.join(broadcast_if_small(work.store(known.select("id", "size", *PARITIES), "parities")), "id")
            .select("key", "id", "component", "size", *PARITIES))
    ones, others = (left.toDF("key", side, *(f"{side}_{c}" for c in left.columns[2:])) for side in "ab")
    more = verified(ones.join(others, "key").where((F.col("a_component") < F.col("b_component")) & _near_enough(percent))
                    .select("a", "b"), "more")
    found = connected_components(links.union(more), work, "components")
    return (sets.select("doc_id", *prints).join(classes, prints, "left")
            .join(found.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component it is in when 85 % of four-word n-grams in common make a link."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
