"""Line dedup: multi-line chunks that repeat anywhere in the corpus are kept once.

Pairs of lines that follow each other, blank ones aside, are counted over the
corpus.  A text is cut where pairs that repeat meet one that occurs once, so a
repeated block of two lines or more is a chunk of its own.  Inside a block a
rolling hash over neighbouring lines cuts further, so that blocks which repeat
only in part have chunks in common.  A chunk of two or more lines with words that
was seen before, in order of doc_id and place, is removed once its bytes are found
equal to the first one's.  Single lines are never removed.

Only hashes of pairs and chunks are shuffled to find repeats; texts travel only to
meet their document's marks.  Everything runs as DataFrame expressions.

Null and empty texts stay as they are.  Rows that share a doc_id count as one
document and don't repeat each other.  A row without doc_id is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace, broadcast_if_small

#: On average every so many lines a border is proposed inside a block; borders are two lines apart at least.
BORDER_EVERY = 2
_LINES_WITH_WORDS = r"\S\s*\n\s*\S"


def _paired(rows: DataFrame, text: Column) -> DataFrame:
    """Adds ``lines``, ``filled``, the places of lines with words, and ``pairs``, a hash of each two that follow."""
    return (rows.withColumn("lines", F.split(text, "\n"))
            .withColumn("filled", F.expr(r"filter(transform(lines, (x, i) -> if(x rlike '\\S', i, null)), i -> i is not null)"))
            .withColumn("pairs", F.expr("""transform(slice(filled, 2, greatest(size(filled) - 1, 0)),
                (i, k) -> xxhash64(get(lines, get(filled, k)), get(lines, i)))""")))


def repeated_pairs(rows: DataFrame, work: Workspace) -> DataFrame:
    """Per doc_id the sorted numbers ``repeated`` of its pairs of lines that occur more than once in the corpus."""
    # the outer form: else Spark adds a filter on the pairs' number and finds them again for it
    pairs = work.store(_paired(rows, F.col("text")).select("doc_id", F.posexplode_outer("pairs").alias("number", "pair"))
                       .where("pair is not null"), "pairs")
    often = work.store(pairs.groupBy("pair").count().where("count > 1").select("pair"), "repeated-pairs")
    return work.store(pairs.join(broadcast_if_small(often), "pair").groupBy("doc_id")
                      .agg(F.sort_array(F.collect_set("number")).alias("repeated")), "repeated")


def _chunked(rows: DataFrame, text: Column, every: int) -> DataFrame:
    """Adds ``chunks``: the text cut at its borders; joined by line ends they give back the text.

    ``rows`` has ``repeated`` from :func:`repeated_pairs`.
    """
    return (_paired(rows, text)
            .withColumn("starts", F.expr(f"""array_sort(array_distinct(filter(concat(array(0),
                transform(filter(repeated, (p, k) -> not get(repeated, k - 1) <=> p - 1), p -> get(filled, p)),
                transform(filter(repeated, (p, k) -> not get(repeated, k + 1) <=> p + 1), p -> get(filled, p + 1) + 1),
                transform(filter(repeated, (p, k) -> get(repeated, k - 3) <=> p - 3
                    and pmod(get(pairs, p - 2), {every}) = 0 and pmod(get(pairs, p - 3), {every}) != 0),
                    p -> get(filled, p))), i -> i < size(lines))))"""))
            .withColumn("starts", F.coalesce("starts", F.array(F.lit(0))))
            .withColumn("chunks", F.expr("""if(lines is null, null, transform(starts, (s, k) -> array_join(
                slice(lines, s + 1, coalesce(get(starts, k + 1), size(lines)) - s), '\\n')))"""))
            .drop("lines", "filled", "pairs", "starts", "repeated"))


def repeated_chunks(documents: DataFrame, pairs: DataFrame, work: Workspace, every: int = BORDER_EVERY) -> DataFrame:
    """Per doc_id with chunks to remove: their numbers and hashes in the array ``removed``."""
    rows = documents.select("doc_id", "text").join(broadcast_if_small(pairs), "doc_id")
    # the outer form: else Spark adds a filter on the chunks' number and cuts each text again for it
    found = work.store(_chunked(rows, F.col("text"), every)
                       .select("doc_id", F.posexplode_outer("chunks").alias("number", "chunk"))
                       .where(F.col("chunk").rlike(_LINES_WITH_WORDS))
                       .select("doc_id", "number", F.xxhash64("chunk").alias("hash")), "hashes")
    firsts = (found.groupBy("hash").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    marked = work.store(found.join(firsts, "hash").groupBy("doc_id").agg(F.collect_set(F.struct(
        "number", "hash", (F.struct("doc_id", "number") == F.col("first")).alias("is_first"))).alias("found")), "marks")
    texts = work.store(_chunked(rows.join(broadcast_if_small(marked), "doc_id"), F.col("text"), every)
                       .select("doc_id", "chunks", F.inline_outer("found"))
                       .select("doc_id", "hash", "number", "is_first", F.get("chunks", "number").alias("chunk")), "texts")
    kept = texts.where("is_first").select("hash", F.col("chunk").alias("first_chunk")).distinct()
    return work.store(texts.where("not is_first").join(kept, "hash").where(F.col("chunk") == F.col("first_chunk"))
                      .groupBy("doc_id").agg(F.collect_set(F.struct("number", "hash")).alias("removed")), "removed")


def remove_repeated_chunks(documents: DataFrame, every: int = BORDER_EVERY) -> DataFrame:
    """One row per document: ``row`` with its columns as they were, its new ``text``, n_chunks and n_removed."""
    work = Workspace(documents, "line_dedup")
    pairs = repeated_pairs(documents.select("doc_id", "text").where("doc_id is not null"), work)
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    joined = (rows.join(broadcast_if_small(pairs), "doc_id", "left")
              .join(broadcast_if_small(repeated_chunks(documents, pairs, work, every)), "doc_id", "left"))
    return (_chunked(joined, F.col("row.text"), every)
            .withColumn("left", F.expr("""if(removed is null, chunks, filter(chunks,
                (c, i) -> not array_contains(removed, struct(i as number, xxhash64(c) as hash))))"""))
            .select("row", F.when(F.col("removed").isNull(), F.col("row.text"))
                    .otherwise(F.array_join("left", "\n")).alias("text"),
                    F.coalesce(F.size("chunks"), F.lit(0)).cast("long").alias("n_chunks"),
                    F.coalesce(F.size("chunks") - F.size("left"), F.lit(0)).cast("long").alias("n_removed")))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after globally repeated multi-line chunks are removed."""
    out = remove_repeated_chunks(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", "text", "n_chunks", "n_removed")
