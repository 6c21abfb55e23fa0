"""Quality rules: hashed n-gram likelihood ratio between trusted texts and the whole corpus.

Words and pairs of neighbouring words are hashed to a fixed number of
buckets.  Two multinomials over the buckets, one of the trusted documents and
one of all documents, give each bucket a log-likelihood ratio; a document's
score is the mean over its n-grams, so long and short texts compare.  Buckets
with little evidence are pulled to a ratio of one.  A document is kept if it
passes the base rules and its score reaches a fixed threshold.

Everything runs as DataFrame expressions.  The corpus is read twice, once to
count and once to score.  Counting combines rows within each task, so its
shuffle holds at most one row per bucket and task; scoring shuffles nothing
and looks the ratios up in one array with an entry per bucket.

One row comes out per row of the input, repeated rows included.  Null, empty
and wordless texts have zero counts and a score of zero and fail the base
rules.  Without any trusted document all ratios are one, so only the base
rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace, broadcast_if_small

BUCKETS = 1 << 16
#: N-grams that a bucket must hold before its own ratio outweighs the pull to one.
EVIDENCE = 20
THRESHOLD = -0.07

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def ngram_buckets(buckets: int) -> Column:
    """The buckets of all words and of all pairs of neighbours in the column ``words``."""
    return F.expr(f"""concat(
        transform(words, w -> cast(pmod(xxhash64(w), {buckets}) as int)),
        transform(slice(words, 2, greatest(size(words) - 1, 0)),
                  (w, i) -> cast(pmod(xxhash64(get(words, i), w), {buckets}) as int)))""")


def bucket_ratios(corpus: DataFrame, buckets: int = BUCKETS, evidence: int = EVIDENCE) -> DataFrame:
    """One array with each bucket's log-likelihood ratio of trusted to all texts.

    ``corpus`` has text and the boolean trusted.
    """
    found = (corpus.select(words(F.col("text")).alias("words"), "trusted")
             .select(F.explode_outer(ngram_buckets(buckets)).alias("bucket"), "trusted")
             .where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("n_all"), F.count_if("trusted").alias("n_trusted")))
    unseen = corpus.sparkSession.range(buckets).select(
        F.col("id").cast("int").alias("bucket"), F.lit(0).alias("n_all"), F.lit(0).alias("n_trusted"))
    return (found.unionByName(unseen).groupBy("bucket").agg(F.sum("n_all").alias("n_all"),
                                                            F.sum("n_trusted").alias("n_trusted"))
            .agg(F.array_sort(F.collect_list(F.struct("bucket", "n_all", "n_trusted"))).alias("counts"),
                 F.greatest(F.sum("n_all"), F.lit(1)).alias("sum_all"), F.sum("n_trusted").alias("sum_trusted"))
            .select(F.expr(f"""transform(counts, c -> cast(ln(
                (c.n_trusted + {evidence}) / (c.n_all * sum_trusted / sum_all + {evidence})) as float))""")
                    .alias("ratios")))


def base_rules(documents: DataFrame) -> DataFrame:
    """doc_id, the words and the counts behind the base rules of each document.

    For repeated three-word windows, the windows' hashes are sorted with their positions, so that equal ones are
    neighbours; each one found adds the words that the one before it doesn't cover.
    """
    return (documents
            .select("doc_id", "text", words(F.col("text")).alias("words"),
                    F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
            .select("doc_id", "text", "words", "lines", F.expr("""transform(
                slice(words, 1, greatest(size(words) - 2, 0)),
                (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))""").alias("windows"))
            .withColumn("windows", F.expr("""if(size(array_distinct(windows)) < size(windows),
                sort_array(transform(windows, (h, i) -> struct(h as hash, cast(i as bigint) as place))),
                cast(array() as array<struct<hash: bigint, place: bigint>>))"""))
            .withColumn("places", F.expr("""sort_array(transform(
                filter(windows, (x, k) -> x.hash <=> get(windows, k - 1).hash or x.hash <=> get(windows, k + 1).hash),
                x -> x.place))"""))
            .select("doc_id", "words",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.coalesce(F.length(F.regexp_replace("text", _SYMBOLS, "")), F.lit(0)).cast("long").alias("n_symbols"),
                    F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long")
                    .alias("n_dup_lines"),
                    F.expr("""aggregate(transform(places, (p, k) -> least(3L, p - coalesce(get(places, k - 1), -3L))),
                                        0L, (a, x) -> a + x)""").alias("n_repeat_words")))


def judge_quality(documents: DataFrame, ratios: DataFrame, threshold: float = THRESHOLD,
                  buckets: int = BUCKETS) -> DataFrame:
    """The base counts, the verdict and the score of each document; ``ratios`` is from :func:`bucket_ratios`."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (base_rules(documents)
            .select("doc_id", *counts, failed.alias("base_failed"), ngram_buckets(buckets).alias("buckets"),
                    ratios.scalar().alias("ratios"))
            .withColumn("score", F.expr("""aggregate(buckets, 0D, (sum, b) -> sum + get(ratios, b))
                                           / greatest(size(buckets), 1)"""))
            .select("doc_id", *counts, "base_failed",
                    (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score"))


def with_trust(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``trusted``: whether their id is labelled as good.

    Trusted ids are kept as bits, 4 kB for each range of 32,768 ids, so they can be broadcast for a long time
    before texts would have to be shuffled to meet them.
    """
    good = labels.where("quality = 1 and doc_id is not null").groupBy(F.bitmap_bucket_number("doc_id").alias("id_range"))
    ranges = Workspace(documents, "quality").store(
        good.agg(F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bits")), "trusted")
    known = F.expr("""conv(hex(substring(bits, cast(bitmap_bit_position(doc_id) div 8 + 1 as int), 1)), 16, 10)
                      & shiftleft(1, cast(bitmap_bit_position(doc_id) % 8 as int)) != 0""")
    return (documents.withColumn("id_range", F.bitmap_bucket_number("doc_id"))
            .join(broadcast_if_small(ranges), "id_range", "left")
            .withColumn("trusted", F.coalesce(known, F.lit(False))).drop("id_range", "bits"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document judged by the base rules and by its likeness to the documents labelled as good."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    corpus = with_trust(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(documents, bucket_ratios(corpus))
