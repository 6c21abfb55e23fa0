"""Token ids in flat binary files with 64-bit document offsets, for memory-mapped reading.

Documents are range-partitioned by id, and every partition writes one set of
files: ``part-N.ids`` (unsigned 16- or 32-bit little-endian token ids, by the
vocabulary's size), ``part-N.offsets`` (where each document starts, and the
end) and ``part-N.documents`` (document ids).  Offsets count from the start
of the part; the part's base, a prefix sum over the parts before it, turns
them into places in the whole token stream.

Files are written under a name of the task attempt and then renamed, so a
repeated or speculative task replaces them with equal ones.  The folder must
be one that all executors reach.  Null texts count as empty and hold only the
end id; repeated document ids stay apart.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.tokens import Encoder, read_definition, tokenizer_path
from ratewise.llm.words import blocks
from ratewise.sources.tables import new_run_root

END_ID = 1


@contextmanager
def _file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A new file to write to, which gets its name once it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    own = f"{path}/_{name}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(own) as out:
        yield out
    store.move(own, f"{path}/{name}")


def _get(folder: str, name: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where the store is a local or mounted folder."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[dict]:
    """Encode ``text``, append ``end_id`` to each document, write all in ascending doc_id order.

    Returns the parts in order, each with its numbers of documents and tokens and its base; the same list is
    stored as ``parts.json``.
    """
    spark = documents.sparkSession
    definition = read_definition(tokenizer)
    kind = "<u2" if max(Encoder(definition).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)

    def write(batches):
        encoder, end = Encoder.of(shared.value), np.array([end_id], kind).tobytes()
        own = blocks(batches)
        first = next(own, None)
        if first is None:
            return
        part, documents, tokens = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:06d}"
        with (_file(folder, f"{name}.ids") as ids, _file(folder, f"{name}.offsets") as offsets,
              _file(folder, f"{name}.documents") as names):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for block in chain([first], own):
                encoded = encoder.encode_column(block.column("text"))
                for raw in encoded:
                    ids.write(np.frombuffer(raw, "<u4").astype(kind).tobytes() + end)
                ends = tokens + np.cumsum([len(raw) // 4 + 1 for raw in encoded], dtype="<i8")
                offsets.write(ends.tobytes())
                names.write(block.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                documents, tokens = documents + len(ends), int(ends[-1])
        yield pa.RecordBatch.from_pylist([{"part": part, "documents": documents, "tokens": tokens}])

    parts = sorted(documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "part bigint, documents bigint, tokens bigint").collect())
    bases = accumulate((p.tokens for p in parts), initial=0)
    out = [{**p.asDict(), "base": base, "kind": kind} for p, base in zip(parts, bases)]
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/parts.json") as file:
        file.write(json.dumps(out).encode())
    return out


def read_tokens(spark: SparkSession, folder: str, parts: list[dict]) -> DataFrame:
    """Per document of the files: doc_id, start in the whole stream, n_tokens, and a checksum of its ids."""

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                name = f"part-{part['part']:06d}"
                ids, offsets = _get(folder, f"{name}.ids", part["kind"]), _get(folder, f"{name}.offsets", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(_get(folder, f"{name}.documents", "<i8"))), pa.array(offsets[:-1] + part["base"]),
                     pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(parts or [], "part bigint, documents bigint, tokens bigint, base bigint, kind string")
    return (listed.repartition(max(1, len(parts)))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as token files and read back: each one's place, length and checksum."""
    folder = new_run_root(spark, "token_files")
    parts = write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder,
                         tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_tokens(spark, folder, parts)
