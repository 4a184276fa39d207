"""Writing outputs and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_COLUMN = "output"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing any previous version."""
    df.write.mode("overwrite").parquet(path)


def output_path(folder: str, name: str) -> str:
    """Where :func:`publish` keeps the rows of the output ``name``."""
    return f"{folder.rstrip('/')}/{OUTPUT_COLUMN}={name}"


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the output ``name`` of ``folder``, replacing its previous version, and read it back.

    Each output is a partition of the folder.  Spark writes the new rows aside and puts them
    in place of the old ones once all tasks are done, so a failed run leaves the old version.
    """
    spark, path = df.sparkSession, output_path(folder, name)
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(OUTPUT_COLUMN, F.lit(name))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(OUTPUT_COLUMN).parquet(folder)
    if not written.get["rows"]:  # no rows, no partition: nothing was replaced yet
        write_parquet(df.limit(0), path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, stream progress and outputs of registered
    runs under it, so every executor sees them and they survive executor
    loss.  The setting must be made by whoever builds the session.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared work folder."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Used for intermediates read by several steps, so each input is read once
    and a lost executor does not force recomputing them.  Spark knows the size
    of the result when it plans a join.
    """
    folder = fresh_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
