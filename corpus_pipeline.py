"""Corpus pipeline: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the session, the previous stage's output, and the directory with the ``labels``
and ``benchmark`` tables. Every stage except the last returns rows from its input with all columns
unchanged, including extra columns of any name. No stage truncates long texts, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import decontamination, jobs, mixing, simhash, toxicity
from tallyworks.session import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently, so null ids and duplicates don't affect the result. A score of
    exactly 0.5 counts as toxic. Null and empty texts are kept; without labels, all rows are kept.
    """
    return toxicity.remove_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each cluster.

    Null and empty texts form one cluster. A null id is kept only if its cluster has no non-null
    id, and identical rows are reduced to one.
    """
    return simhash.remove_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an exact or edited copy of a benchmark item.

    Null and empty texts are kept. Rows with null or duplicate ids are checked independently.
    """
    leaks = decontamination.find_leaks(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to the source mix, preserving its id.

    A null source is treated as its own source. Null ids and duplicate rows get no special handling.
    Null and empty texts contribute no words and are dropped.
    """
    return mixing.sample_documents(docs, jobs.plan_standard_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files; return their locations and checksums.

    Rows are ordered by id, nulls first. A null or empty text is encoded as just the end token.
    """
    return jobs.encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, storing each result in the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
