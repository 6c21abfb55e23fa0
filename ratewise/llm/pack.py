"""Packing of documents into training sequences, certified by lower bounds.

Documents are encoded and only those longer than a sequence are cut.  The
pieces are dealt over partitions, and each partition packs its own by
best-fit decreasing.  Dual feasible functions give a lower bound on the
number of sequences that a partition's lengths need.  Where the packing meets
the bound it is optimal and stays, but for its emptiest sequence; partitions
with a gap, and those emptiest sequences, give their documents back.  These
are dealt anew over fewer partitions and packed again, as long as this saves
sequences and at most ``ROUNDS`` times; what the last packing gives stays.

Null texts count as empty: a document without tokens holds only the end id.
Repeated ids and texts are packed like any others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tokens import Encoder, read_definition, tokenizer_path
from ratewise.llm.words import blocks
from ratewise.sources.tables import new_run_root

CAPACITY = 1024
END_ID = 2
PIECES_PER_PARTITION = 50_000
#: Texts encoded at once; beside the tokenizer and the words it knows, a worker then needs little memory.
ENCODED_BYTES = 1 << 20
ROUNDS = 5

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = f"{PIECES}, part int, bin bigint, offset bigint, bins bigint, bound bigint, loose boolean"


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document's token ids: full ones, after a first one that holds the remainder."""
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def cut(batches):
        encoder, end = Encoder.of(shared.value), np.array([end_id], "<u4").tobytes()
        for block in blocks(batches, limit=ENCODED_BYTES):
            rows = []
            for doc, raw in zip(block.column("doc_id").to_pylist(), encoder.encode_column(block.column("text"))):
                raw += end
                total = len(raw) // 4
                borders = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(raw[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(borders[:-1], borders[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The least number of sequences that these lengths may need, by two families of dual feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(object)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    held = np.bincount(lengths, minlength=capacity + 1)
    for least in range(1, capacity // 2 + 1):  # long pieces fill a sequence, short ones below the border vanish
        middle = held[least:capacity - least + 1] @ sizes[least:capacity - least + 1]
        best = max(best, -(-int(held[capacity - least + 1:].sum() * capacity + middle) // capacity))
    for k in range(1, 21):  # lengths in steps of 1 / k, unless they are exact multiples of 1 / (k + 1)
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int(held @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each length; the lengths must fall."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: a bin has r places left
    for k, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            own, room, made = made, capacity, made + 1
        bins[k], offsets[k] = own, capacity - room
        if room > length:
            with_room[room - length].append(own)
            rooms |= 1 << (room - length)
    return bins, offsets


def _pack_partition(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        bound = lower_bound(lengths, capacity)
        return rows.assign(bin=bins, offset=offsets, bins=len(filled), bound=bound,
                           loose=(len(filled) > bound) | (bins == filled.argmin()))
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into sequences of at most ``capacity`` tokens.

    Adds sequence_id and offset, and, as a certificate, the number of sequences and the lower bound of the
    partition that packed the piece.
    """
    spark = pieces.sparkSession
    folder = new_run_root(spark, "packing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pieces = stored(pieces, "pieces")
    todo, count, used, kept = pieces, pieces.count(), None, []
    for turn in range(ROUNDS):
        parts = max(1, -(-count // PIECES_PER_PARTITION))
        dealt = todo.select(*pieces.columns, F.expr(f"cast(pmod(xxhash64(doc_id, piece, {turn}), {parts}) as int)")
                            .alias("part"))
        placed = stored(dealt.groupBy("part").applyInPandas(_pack_partition(capacity), PLACED), f"round-{turn}")
        made = (placed.groupBy("part").agg(F.max("bins").alias("bins"), F.max("bound").alias("bound"),
                                           F.count_if("loose").alias("loose"))
                .agg(F.sum("bins"), F.sum("loose"), F.sum(F.when(F.col("bins") > F.col("bound"), F.col("bins"))
                                                          .otherwise(1))).first())
        if used is not None and made[0] >= used:
            break  # the packing before this one is as good
        numbered = placed.withColumn("sequence_id", F.expr(f"(({turn}L << 24) + part << 32) + bin"))
        if kept:
            kept[-1] = kept[-1].where("not loose")
        kept.append(numbered)
        if parts == 1:
            break
        todo, count, used = placed.where("loose"), made[1], made[2]
    out = kept[0]
    for more in kept[1:]:
        out = out.unionAll(more)
    return out.select(*pieces.columns, "sequence_id", "offset", "bins", "bound")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: the place of each piece."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_pieces(cut_documents(documents, tokenizer_path("byte_bpe_50k.json"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
