"""From raw documents to tokens for training, in five stages.

1. ``quality``: documents below the quality rules go.
2. ``near_duplicates``: one document of every group of near copies stays.
3. ``decontamination``: documents with passages of the benchmark go.
4. ``secrets``: credentials in texts are replaced by a placeholder.
5. ``encoding``: texts become token ids.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.  Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrecon.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from payrecon.llm.tables import read_table, send_code, stored


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    send_code(spark)
    return quality.keep_good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near duplicates."""
    send_code(spark)
    return near_duplicates.keep_one_per_class(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    known = decontamination.benchmark_windows(read_table(spark, folder, "benchmark"))
    return decontamination.remove_contaminated(docs, spark.sparkContext.broadcast(known))


def secret_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    return secret_scan.redact_documents(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token ids, with their number and a digest of the decoded text."""
    send_code(spark)
    return bpe.encode_documents(docs, bpe.rank_path(), drop=("n_chars",))


STAGES = [
    ("quality", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("secrets", secret_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
