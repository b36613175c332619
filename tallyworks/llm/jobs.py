"""Predefined corpus jobs for a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from tallyworks.llm import decontamination, mixing, token_files, toxicity
from tallyworks.llm.encoding import tokenizer_path
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.line_quality import clean_lines
from tallyworks.llm.sharding import assign_shards
from tallyworks.llm.simhash import group_near_duplicates
from tallyworks.llm.token_counts import count_by_paragraph
from tallyworks.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tallyworks.session import scratch_folder

SHARDS = 8
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
END_ID = 0
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus, excluding the holdout labels."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(
        read_table(spark, corpus_dir, "documents"), train_labels
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix the same size as ``docs``, using the default weights and epoch limit."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def encode_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files to ``output_dir`` (default: a scratch directory) and return their digest."""
    output_dir = output_dir or scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, output_dir, tokenizer_path(), END_ID)
    return token_files.digest_token_files(docs.sparkSession, output_dir)


def paragraph_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's tokens by paragraph."""
    counts = count_by_paragraph(
        read_table(spark, corpus_dir, "documents"), tokenizer_path()
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("long"))


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return text statistics, line removal metrics and the ``kept`` flag for each document."""
    cleaned = clean_lines(read_table(spark, corpus_dir, "documents"))
    return cleaned.withColumn("clean_chars", length("clean_text").cast("long")).drop(
        "clean_text"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, corpus_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        read_table(spark, corpus_dir, "documents"), shards=SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licenses in each document."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    return group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item and its position."""
    docs = read_table(spark, corpus_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count and first slot in the standard mix."""
    return mixing.compute_token_allocations(
        plan_standard_mix(read_table(spark, corpus_dir, "documents"))
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def url_verdicts(
    spark: SparkSession, corpus_dir: str, blocklist: DataFrame
) -> DataFrame:
    """Classify ``pages`` as allowed or blocked using the default rules and ``blocklist``."""
    return classify_urls(read_table(spark, corpus_dir, "pages"), blocklist, URL_RULES)


def token_file_digest(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's location and checksum."""
    return encode_and_verify(read_table(spark, corpus_dir, "documents"), output_dir)
