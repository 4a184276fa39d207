"""Data-quality reports on the staging tables.

These explain where rows go missing or multiply before anyone trusts the
reconciliation: repeated rows, jobs with several rate cards, workers
registered twice, text that does not parse, bookings that cannot be priced.
Repeats are counted by grouping on whole rows, which Spark aggregates
map-side, so even a group of copies holding a third of a table is
collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.columns import row_json
from payrecon.functions.parsing import (
    is_blank,
    lenient_date,
    lenient_double,
    parse_clock_time,
    runs_overnight,
    shift_hours,
)
from payrecon.operators.cleaning import (
    BOOKING_NUMBER_COLUMNS,
    BOOKING_TIME_COLUMNS,
    FINANCIAL_NUMBER_COLUMNS,
    clean_bookings,
)
from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, join_tables


def copy_counts(df: DataFrame) -> DataFrame:
    """Each distinct row content with the number of rows holding it (NULLs equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))


def row_digest(df: DataFrame):
    """A SHA-256 digest of a row's whole content, NULLs told apart from values.

    The JSON form names every non-NULL field, so two rows share a digest
    only if they agree on every column; times count to the microsecond.
    """
    return F.sha2(row_json(df.columns), 256)


def repeated_rows(table_name: str, df: DataFrame) -> DataFrame:
    """One row: contents occurring more than once, and rows beyond the first copy.

    Rows are grouped by their digest, so the shuffle carries 32 bytes and a
    count per distinct content instead of whole rows with long free text.
    """
    counts = df.groupBy(row_digest(df).alias("__digest")).agg(F.count(F.lit(1)).alias("__copies"))
    return counts.agg(
        F.count(F.when(F.col("__copies") > 1, F.lit(1))).alias("repeated"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("extra_copies"),
    ).select(F.lit(table_name).alias("table_name"), "repeated", "extra_copies")


def staging_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated row contents and extra copies for each named table."""
    parts = [repeated_rows(name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_financials_jobs(financials: DataFrame) -> DataFrame:
    """Jobs with two or more financials rows: row count and distinct versions."""
    counts = copy_counts(financials)
    return (
        counts.where(F.col("job_number").isNotNull())
        .groupBy("job_number")
        .agg(F.sum("__copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def repeated_worker_numbers(workers: DataFrame) -> DataFrame:
    """Worker numbers with two or more worker rows: row count and distinct ids."""
    return (
        workers.where(F.col("staff_number").isNotNull())
        .groupBy("staff_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids"))
        .where(F.col("rows") >= 2)
    )


def shared_invoice_jobs(financials: DataFrame) -> DataFrame:
    """Invoices carried by two or more distinct job numbers."""
    return (
        financials.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(F.countDistinct("job_number").alias("jobs"))
        .where(F.col("jobs") >= 2)
    )


def one_per_id(df: DataFrame) -> DataFrame:
    """One row per ``id``; rows equal in id are copies, so any copy will do.

    Planned as an aggregate, so copies collapse map-side.
    """
    return df.dropDuplicates(["id"])


def duration_sources(bookings: DataFrame) -> DataFrame:
    """Per booking id: the resolved duration and which source settled it.

    ``stated`` when the parsed duration is a number other than NaN;
    ``hours_worked`` when it is NaN and hours worked parsed to anything but
    NULL; ``none`` when the resolved duration is NULL; otherwise ``clock``.
    """
    raw = one_per_id(bookings.select("id", "arrival_time", "finish_time", "duration", "hours_worked"))
    parsed = raw.withColumns({
        "__stated": lenient_double(F.col("duration")),
        "__worked": lenient_double(F.col("hours_worked")),
    })
    resolved = clean_bookings(parsed)
    source = (
        F.when(F.col("__stated").isNotNull() & ~F.isnan(F.col("__stated")), F.lit("stated"))
        .when(F.isnan(F.col("__stated")) & F.col("__worked").isNotNull(), F.lit("hours_worked"))
        .when(F.col("duration").isNull(), F.lit("none"))
        .otherwise(F.lit("clock"))
    )
    return resolved.select("id", "duration", source.alias("source"))


def shift_clock_hours(bookings: DataFrame) -> DataFrame:
    """Per booking id: parsed arrival and finish, whole clock hours, overnight flag."""
    raw = one_per_id(bookings.select("id", "arrival_time", "finish_time"))
    timed = raw.select(
        "id",
        parse_clock_time(F.col("arrival_time")).alias("arrival_time"),
        parse_clock_time(F.col("finish_time")).alias("finish_time"),
    )
    return timed.select(
        "id", "arrival_time", "finish_time",
        shift_hours(F.col("arrival_time"), F.col("finish_time")).alias("clock_hours"),
        runs_overnight(F.col("arrival_time"), F.col("finish_time")).alias("overnight"),
    )


def _failure_counts(table_name: str, df: DataFrame, parsers: Mapping[str, object]) -> DataFrame:
    """Counts per column, all columns of one table in a single scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, parse in parsers.items():
        raw = F.col(name)
        parsed = parse(raw)
        blank = raw.isNotNull() & is_blank(raw)
        failed = raw.isNotNull() & ~is_blank(raw) & parsed.isNull()
        nan = parsed.isNotNull() & F.isnan(parsed) if parse is lenient_double else F.lit(False)
        aggs += [
            F.count(F.when(raw.isNull(), F.lit(1))).alias(f"{name}__null"),
            F.count(F.when(blank, F.lit(1))).alias(f"{name}__blank"),
            F.count(F.when(failed, F.lit(1))).alias(f"{name}__failed"),
            F.count(F.when(nan, F.lit(1))).alias(f"{name}__nan"),
        ]
    totals = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__null").alias("null_rows"),
            F.col(f"{name}__blank").alias("blank_rows"),
            F.col(f"{name}__failed").alias("failed_rows"),
            F.col(f"{name}__nan").alias("nan_rows"),
        )
        for name in parsers
    ]))
    return totals.select(F.col("__rows").alias("rows"), per_column.alias("c")).select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        "rows",
        F.col("c.null_rows").alias("null_rows"),
        F.col("c.blank_rows").alias("blank_rows"),
        F.col("c.failed_rows").alias("failed_rows"),
        F.col("c.nan_rows").alias("nan_rows"),
    )


def parse_failure_counts(bookings: DataFrame, financials: DataFrame, jobs: DataFrame,
                         names: tuple[str, str, str] = ("staging_booking_tb", "staging_financials_tb",
                                                        "staging_jobs_tb")) -> DataFrame:
    """Per parsed text column: rows, NULL, blank, unparseable and NaN counts."""
    booking_parsers = {c: parse_clock_time for c in BOOKING_TIME_COLUMNS}
    booking_parsers.update({c: lenient_double for c in BOOKING_NUMBER_COLUMNS})
    financial_parsers = {c: lenient_double for c in FINANCIAL_NUMBER_COLUMNS}
    job_parsers = {"date_of_job": lenient_date}
    return (
        _failure_counts(names[0], bookings, booking_parsers)
        .unionByName(_failure_counts(names[1], financials, financial_parsers))
        .unionByName(_failure_counts(names[2], jobs, job_parsers))
    )


def unpriced_bookings(bookings: DataFrame, financials: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Raw bookings that give no priced row, with the reason.

    ``no job number`` for a NULL or empty job number, else ``no financials``
    when no financials row has an exactly equal job number.
    """
    blank_job = F.col("job_number").isNull() | (F.col("job_number") == F.lit(""))
    no_number = bookings.where(blank_job).withColumn("reason", F.lit("no job number"))
    numbered = bookings.where(~blank_job)
    no_rates = join_tables(numbered, financials.select("job_number"), "job_number",
                           how="left_anti", hot=hot_jobs).withColumn("reason", F.lit("no financials"))
    return no_number.unionByName(no_rates)


def repeated_paysheet_files(files: DataFrame) -> DataFrame:
    """Paysheet files whose whole content equals another file's.

    A file sent twice under a new name doubles its invoices' rows in the
    summary.  One row per such file: ``file_name``, ``received_at``,
    ``first_copy`` (the earliest received file with that content, ties by
    name) and ``copies`` (files with that content).  Contents are compared
    by SHA-256; each group is reduced to one row map-side and joined back,
    so a content shared by many files never gathers in one task's memory.
    """
    hashed = files.select("file_name", "received_at", F.sha2(F.col("content"), 256).alias("__content"))
    groups = (
        hashed.groupBy("__content")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by(F.col("file_name"), F.struct("received_at", "file_name")).alias("first_copy"),
        )
        .where(F.col("copies") > 1)
    )
    return hashed.join(groups, "__content").select("file_name", "received_at", "first_copy", "copies")
