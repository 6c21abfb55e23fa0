"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns the place of every piece in its
sequence.  Stages are written as Parquet and read again, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.decontaminate import remove_contamination
from ratewise.llm.jaccard_join import link_documents
from ratewise.llm.line_dedup import remove_repeated_chunks
from ratewise.llm.pack import cut_documents, pack_pieces
from ratewise.llm.storage import Workspace, broadcast_if_small
from ratewise.llm.tokens import tokenizer_path
from ratewise.llm.toxicity import learn, remove_toxic
from ratewise.operators.partitioning import fence


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, holds for toxic go."""
    return remove_toxic(docs, learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Multi-line chunks stay where they stand first; documents of which nothing else remains go."""
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    # fenced: else Spark moves the filter below the cutting and repeats that for each condition
    return fence(remove_repeated_chunks(docs)).where(~F.coalesce(emptied, F.lit(False))).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id."""
    work = Workspace(docs, "near_copies")
    copies = work.store(link_documents(docs).where("component_id != doc_id").select(F.col("doc_id").alias("copy")), "copies")
    copies = broadcast_if_small(copies)
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 1,024."""
    return pack_pieces(cut_documents(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = Workspace(docs, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
