"""Paysheet CSV files: finding them and splitting them into records.

Paysheets arrive as small CSV files, each with its own preamble and header.
The reconciliation works on a two-column frame ``(file_name, content)``, one
row per file, which comes either from a folder of files
(:func:`read_paysheet_folder`) or from a table that stores the files
(:func:`paysheet_files_table`).  Splitting a file into records and cells is
done by Spark expressions on each row, so files are parsed in parallel, in
whichever task holds them, and never pass through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.sources.staging import wanted_tasks

# One CSV record: quoted fields may hold commas, quotes and line breaks;
# records end in LF, CRLF or the end of the text.  A quote opens a field only at
# the start of a cell and only if another one ends the cell; any other quote, and
# a carriage return without a line feed, is data.  Java regex syntax.
_CELL = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = _CELL + "(?:," + _CELL + ")*+"
_RECORD_END = r"(?:\r?\n|\z)"
RECORD_PATTERN = r"(?!\z)(" + _RECORD + ")" + _RECORD_END

# A byte-order mark at the very start of a file.
BOM_PATTERN = "\\A\ufeff"

# One cell of a CSV record and the comma or end that closes it: a quoted
# cell may hold commas, line breaks and doubled quotes; a cell that is not
# quoted runs to the next comma.  Java regex syntax.
CELL_PATTERN = r'(?!\z)("(?:[^"]|"")*+"|[^,]*+)(?:,|\z)'

DEFAULT_PREAMBLE_RECORDS = 3


class EmptyPaysheetFolderError(ValueError):
    """A paysheet folder holds no file to reconcile against."""


def read_paysheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as ``(file_name, received_at, content)``.

    ``file_name`` is the path relative to ``folder``, ``received_at`` the time of its last change.  Spark skips hidden
    files and names starting with ``_`` or ``.``; when no file is left the
    read raises :class:`EmptyPaysheetFolderError`, since a reconciliation
    against no paysheets would silently report nothing as paid.  The check
    reads at most one file.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))
    )
    if files.select("path").limit(1).count() == 0:
        raise EmptyPaysheetFolderError(f"No paysheet file under {folder}")
    return _relative_names(files, root, "received_at")


def read_paysheet_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files arriving under ``folder``, oldest first."""
    root = folder.rstrip("/")
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(root).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    return _relative_names(files, root)


def _root_prefix(root: str) -> str:
    # The text that starts every file path under ``root`` as Spark reports it:
    # local folders come back as ``file:/abs/path``, other stores keep their URI.
    if root.startswith("file://"):
        return root[len("file://"):]
    if root.startswith("file:"):
        return root[len("file:"):]
    if "://" in root:
        return root
    return os.path.abspath(root)


def _relative_names(files: DataFrame, root: str, *keep: str) -> DataFrame:
    prefix = _root_prefix(root).rstrip("/") + "/"
    path = F.col("path")
    at = F.locate(prefix, path)
    name = F.when(at > 0, path.substr(at + F.lit(len(prefix)), F.length(path))).otherwise(
        F.substring_index(path, "/", -1)
    )
    return files.select(name.alias("file_name"), *keep, "content")


def paysheet_files_table(spark: SparkSession, path: str) -> DataFrame:
    """Paysheet files kept in a table as ``(file_name, received_at, content)``."""
    return spark.read.parquet(path)


def csv_cells(record: Column) -> Column:
    """The cells of one CSV record as an array of strings.

    An unquoted empty cell is NULL; a quoted cell loses its quotes and its
    doubled quotes become single ones, so a quoted empty cell is empty text.
    Cells past the end of a record read as NULL (``get`` beyond the array).
    """
    raw = F.regexp_extract_all(record, F.lit(CELL_PATTERN), 1)

    def unquote(cell: Column) -> Column:
        quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell == F.lit(""), F.lit(None).cast("string")).when(quoted, inner).otherwise(cell)

    return F.transform(raw, unquote)


def header_record(content: Column, preamble: int = DEFAULT_PREAMBLE_RECORDS) -> Column:
    """The record after the preamble, read from the start of the file only.

    Empty text when the file has fewer records; the rest of the file is
    never scanned, so checking headers costs little even for large files.
    """
    pattern = r"\A(?:" + _RECORD + _RECORD_END + "){" + str(preamble) + r"}(?!\z)(" + _RECORD + ")"
    return F.regexp_extract(F.regexp_replace(content, BOM_PATTERN, ""), pattern, 1)


def split_records(content: Column) -> Column:
    """The records of a file's text, byte-order mark removed."""
    text = F.regexp_replace(content, BOM_PATTERN, "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def spread_files(files: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread paysheet files over the cluster's cores when the scan gives too few tasks.

    A file is the unit of parsing work and may explode into thousands of
    records, while a Parquet row group or a packed text split can hold many
    files, so a small table can land in one task.  Only then are the files
    hashed by name over :func:`~payrecon.sources.staging.wanted_tasks`; a scan
    that already has enough partitions is left alone, so large inputs pay no
    extra shuffle.
    """
    tasks = wanted_tasks(files, parallelism)
    return files.repartition(tasks, "file_name") if tasks else files
