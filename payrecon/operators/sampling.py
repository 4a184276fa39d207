"""Reproducible uniform samples of a table, for looking at staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.columns import row_json

DEFAULT_SAMPLE_ROWS = 100
DEFAULT_SEED = 2025


def sample_rows(df: DataFrame, n: int = DEFAULT_SAMPLE_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Rows are drawn by a seeded hash of their content and a copy number, so
    repeated rows are drawn one by one and the result does not depend on how the
    table is split into files or tasks.  Only digests and counts are shuffled.
    """
    content = F.xxhash64(F.lit(seed), row_json(df.columns))
    counts = df.groupBy(content.alias("__row")).agg(F.count("*").alias("__copies"))
    copies = counts.select("__row", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy"))
    drawn = copies.orderBy(F.xxhash64("__row", "__copy"), "__row", "__copy").limit(n).groupBy("__row").agg(F.count("*").alias("__drawn"))
    # At most n rows were drawn, so their list is small.
    found = df.withColumn("__row", content).join(F.broadcast(drawn), "__row").dropDuplicates(["__row"])
    return found.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__drawn"))).select(*df.columns)
