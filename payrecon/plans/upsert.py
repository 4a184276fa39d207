"""Merging a fresh staging load into the stored priced bookings.

Rewriting every priced booking for each day's load would cost a full pass
over the history.  Instead the stored table is cut by ranges of the booking
``id``.  Staging numbers its bookings in the order they arrive, so a day's load
touches the newest ranges and those of the few bookings it corrects; only
these are written again.

A merge replaces every stored row of a loaded booking, also when the booking
no longer has a price, for example after it moved to a job without a rate card.

The table is a folder with two parts.  ``rows`` holds each range under the
version that wrote it, and ``versions`` lists the versions of every range, of
which the latest counts.  A merge writes its rows first and lists them last, in
one file, so a merge that stops midway leaves the table as it was.  Superseded
versions stay until the owner of the table deletes them.  Run one merge at a time.

Stored rows that a merge keeps are copied by the task that reads them; only the
rows of the load are shuffled.  So each merge adds a file or more to every range
that it touches; write the table anew now and then to join them.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.sources.sinks import materialize

RANGE_COLUMN = "id_range"
VERSION_COLUMN = "version"
#: Booking ids in one range.
IDS_PER_RANGE = 1_000_000


def id_range(ids_per_range: int = IDS_PER_RANGE) -> Column:
    """The range of a booking id; bookings without an id have the range -1."""
    return F.coalesce(F.floor(F.col("id") / ids_per_range), F.lit(-1)).cast("long").alias(RANGE_COLUMN)


def _in_ranges(priced: DataFrame, ids_per_range: int) -> DataFrame:
    """Priced rows with their range, brought together by it."""
    return priced.withColumn(RANGE_COLUMN, id_range(ids_per_range)).hint("rebalance", RANGE_COLUMN)


def _write_rows(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").partitionBy(RANGE_COLUMN).parquet(folder)


def _list_version(path: str, version: int, ranges: DataFrame) -> None:
    """Make the rows written under ``version`` the content of ``ranges``."""
    ranges.withColumn(VERSION_COLUMN, F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _version_folder(path: str, version: int) -> str:
    return f"{path}/rows/{VERSION_COLUMN}={version}"


def _newest(spark: SparkSession, path: str) -> DataFrame:
    """The version that counts of each range."""
    return spark.read.parquet(f"{path}/versions").groupBy(RANGE_COLUMN).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))


def _id_bitmaps(ids: DataFrame) -> DataFrame:
    """The numbers in ``id`` as bitmaps of 4 KB for each 32,768 consecutive ones, 120 MB for a billion."""
    number = F.col("id").cast("long")
    return ids.where("id IS NOT NULL").groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bitmap"))


def _without(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` is not in ``bitmaps``; rows without an id stay.

    All tasks get the bitmaps, so the wide rows need no shuffle.
    """
    number = F.col("id").cast("long")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bitmaps["bitmap"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.getbit(byte, (place % 8).cast("int")) == 1
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(number) == bitmaps["bucket"], "left")
    return found.where(~F.coalesce(listed, F.lit(False))).select(*[rows[c] for c in rows.columns])


def write_priced_table(priced: DataFrame, path: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Store priced bookings as a new table at ``path``."""
    version, rows = time.time_ns(), _in_ranges(priced, ids_per_range)
    _write_rows(rows, _version_folder(path, version))
    written = priced.sparkSession.read.schema(rows.schema).parquet(_version_folder(path, version))
    _list_version(path, version, written.select(RANGE_COLUMN).distinct())


def read_priced_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored priced bookings."""
    key = [RANGE_COLUMN, VERSION_COLUMN]
    return spark.read.parquet(f"{path}/rows").join(_newest(spark, path), key, "left_semi").drop(*key)


def upsert_priced_bookings(spark: SparkSession, path: str, loaded: DataFrame, priced: DataFrame,
                           ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge a fresh load into the table at ``path``.

    ``loaded`` holds the bookings as loaded, of which only ``id`` is read, and
    ``priced`` their priced rows.  ``ids_per_range`` must be the number the
    table was written with.  Bookings without an id are added, never replaced.

    The touched ranges are listed on the driver, two numbers for each million bookings,
    so that Spark opens only their folders.  Kept rows are copied one range a core at a
    time: a task sorts what it writes, and would otherwise hold more of a larger table.
    """
    ranges = loaded.select(id_range(ids_per_range)).distinct()
    bitmaps = materialize(_id_bitmaps(loaded.select("id")))
    stored = spark.read.parquet(f"{path}/rows")
    touched = _newest(spark, path).join(ranges, RANGE_COLUMN, "left_semi").orderBy(RANGE_COLUMN).collect()

    version = time.time_ns()
    _write_rows(_in_ranges(priced, ids_per_range), _version_folder(path, version))
    at_once = spark.sparkContext.defaultParallelism
    for at in range(0, len(touched), at_once):
        current = F.lit(False)
        for number, last in touched[at : at + at_once]:
            current = current | ((F.col(RANGE_COLUMN) == number) & (F.col(VERSION_COLUMN) == last))
        _write_rows(_without(stored.where(current).drop(VERSION_COLUMN), bitmaps), _version_folder(path, version))
    _list_version(path, version, ranges)
