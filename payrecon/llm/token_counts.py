"""Counting tokens once per distinct text, with a cache of stored counts.

The cache is a Parquet table of content digest, tokenizer digest and count.
Documents are joined to it by digest; only texts it lacks are encoded, each
distinct one once, and their counts are appended.  A changed tokenizer file has
another digest, so counts of different versions never mix.

Runs of white space count as one space in the digest, which changes no count:
the tokenizer drops white space.  A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.chunks import ChunkEncoder, text_slices
from payrecon.llm.tables import read_table, stored
from payrecon.sources.sinks import fresh_folder

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


@cache
def _counter(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return ChunkEncoder(lambda chunks: [len(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])


def _count(texts: DataFrame, path: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of rows ``digest``, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, values in text_slices(batch.column(1)):
                counts = pa.array([sum(counts) for counts in _counter(path)(values)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(values)), counts], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens bigint")


def tokenizer_digest(path: str) -> str:
    """Digest that names one version of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts, none when the folder does not exist yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache_folder: str, path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` of UTF-8 and ``n_tokens``.

    Counts of texts new to the cache at ``cache_folder`` are appended to it.
    """
    spark, version = docs.sparkSession, tokenizer_digest(path)
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.unhex(F.md5(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), digest.alias("digest"))
    rows = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "content-digests")

    counted = read_cache(spark, cache_folder).where(F.col("tokenizer") == version)
    misses = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(counted, "digest", "left_anti")
    # One document stands for all with its digest, so copies are not moved with their texts.
    same = texts["digest"].eqNullSafe(misses["digest"]) & texts["doc_id"].eqNullSafe(misses["doc_id"])
    new = _count(texts.join(misses, same, "left_semi"), path).dropDuplicates(["digest"])
    new.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_folder)

    counted = read_cache(spark, cache_folder).where(F.col("tokenizer") == version).dropDuplicates(["digest"])
    return rows.join(counted, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, cache_folder: str | None = None,
                          path: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context length.

    Without ``cache_folder`` the run starts with an empty cache of its own.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, folder, "documents"), cache_folder or fresh_folder(spark, "token-counts"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
