"""Exactly-once appends for streaming jobs.

Each micro-batch is written to its own folder, ``<output>/batch_id=<n>``,
replacing whatever a failed attempt of the same batch left there.  Spark's
checkpoint records which input each batch id covers, so a batch replayed
after a stop reads the same input and overwrites its own folder: nothing is
lost and nothing is counted twice.  Readers see the output as one Parquet
table partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(output: str, batch_id: int) -> str:
    """The folder holding one micro-batch of ``output``."""
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(output, batch_id))


def read_batches(spark: SparkSession, output: str, schema: T.StructType | None = None) -> DataFrame:
    """Every written micro-batch as one table, with its ``batch_id``.

    With ``schema`` an output that has no batch yet reads as an empty table.
    """
    try:
        return spark.read.parquet(output)
    except Exception:
        if schema is None:
            raise
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        return spark.createDataFrame([], full)


def read_appended(spark: SparkSession, output: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows appended so far, without the batch column."""
    return read_batches(spark, output, schema).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, output: str, key: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest row per ``key`` of a stream that appends changed rows only.

    Aggregating streams write, per batch, the new value of every group the
    batch touched; the current value of a group is the one from its latest
    batch.  ``max_by`` keeps this a single partially aggregated shuffle.
    """
    rows = read_batches(spark, output, schema)
    values = [c for c in rows.columns if c not in (key, BATCH_COLUMN)]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("__latest")
    )
    return latest.select(key, *[F.col(f"__latest.{c}").alias(c) for c in values])
