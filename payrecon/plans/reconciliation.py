"""The reconciliation: job pay totals beside recorded and paid amounts.

The functions here compose the operators into the three outputs a payroll
team reviews:

* ``bookings`` - every booking priced against its job's rate card,
* ``stocktake_summary`` - each job's computed total beside its recorded
  amounts and the paid total of its invoice in every paysheet file,
* ``booking_detail`` - priced bookings of known workers on jobs dated inside
  the season window, with the worker's name and the job's totals.

All functions take and return DataFrames and never act on data themselves,
so callers decide what is materialised.  Aggregations run before joins, and
every join goes through :func:`payrecon.operators.joins.join_tables`, which
keeps a fixed column layout and splits hot keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, join_tables
from payrecon.operators.pricing import recorded_amounts

# The season window of the booking detail, both ends included.
SEASON_START = dt.date(2025, 3, 1)
SEASON_END = dt.date(2025, 10, 31)

JOB_ROW_COLUMNS: tuple[str, ...] = (
    "job_number", "updates_totals", "updates_amount", "paysheet_amount", "invoice_number", "name", "date_of_job",
)
WORKER_COLUMNS: tuple[str, ...] = ("staff_number", "first_name", "surname", "id")


def job_pay_totals(priced: DataFrame) -> DataFrame:
    """Sum of computed pay per job number (unordered).

    Aggregated map-side first, so a job holding a large share of bookings
    sends one partial row per task through the shuffle.
    """
    return priced.groupBy("job_number").agg(F.sum("amount_paid").alias("updates_totals"))


def order_jobs_descending(df: DataFrame) -> DataFrame:
    """Rows in descending job number order (by code point)."""
    return df.orderBy(F.col("job_number").desc())


def job_rows(priced: DataFrame, clean_financials: DataFrame, clean_jobs: DataFrame) -> DataFrame:
    """Each job's total beside every recorded-amount row and every jobs row.

    Inner matches: a job missing from either table has no row; k financials
    and m jobs rows give k x m rows.  Unordered; see :func:`job_reconciliation`.
    """
    totals = job_pay_totals(priced)
    with_recorded = join_tables(totals, recorded_amounts(clean_financials), "job_number")
    jobs = clean_jobs.select("job_number", "name", "date_of_job")
    return join_tables(with_recorded, jobs, "job_number")


def job_reconciliation(priced: DataFrame, clean_financials: DataFrame, clean_jobs: DataFrame) -> DataFrame:
    """:func:`job_rows` in descending job number order."""
    return order_jobs_descending(job_rows(priced, clean_financials, clean_jobs))


def in_window(df: DataFrame, start: dt.date = SEASON_START, end: dt.date = SEASON_END,
              column: str = "date_of_job") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; NULL dates dropped."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def windowed_jobs(jobs: DataFrame, start: dt.date = SEASON_START, end: dt.date = SEASON_END) -> DataFrame:
    """Reconciled jobs inside the window, earliest first, then by job number."""
    return in_window(jobs, start, end).orderBy(F.col("date_of_job").asc(), F.col("job_number").asc())


def stocktake_summary(jobs: DataFrame, file_totals: DataFrame, hot_invoices: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Pair each reconciled job row with its invoice's total in every file.

    An invoice in f files gives f rows per job row; jobs sharing an invoice
    each get its full total; NULL invoices never match.  File names are not
    output and totals are never summed across files.  An invoice on nearly every
    paysheet has many totals and few jobs, so ``hot_invoices`` splits the totals.
    """
    joined = join_tables(file_totals, jobs.select(*JOB_ROW_COLUMNS), "invoice_number", hot=hot_invoices)
    return joined.select(*JOB_ROW_COLUMNS, "stocktake_totals")


def with_workers(priced: DataFrame, workers: DataFrame, hot_workers: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Add every worker whose ``staff_number`` equals the booking's ``student_number``.

    Adds ``first_name``, ``surname`` and the worker's id as ``id_right``;
    bookings of unknown workers vanish, repeated workers multiply.
    """
    return join_tables(priced, workers.select(*WORKER_COLUMNS), "student_number", "staff_number", hot=hot_workers)


def booking_detail(priced: DataFrame, workers: DataFrame, jobs: DataFrame,
                   start: dt.date = SEASON_START, end: dt.date = SEASON_END,
                   hot_workers: HotKeys = NO_HOT_KEYS, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Priced bookings of known workers on jobs inside the window, with job totals.

    ``jobs`` are reconciled job rows (see :func:`job_rows`).  Every windowed
    row of the booking's job is added, so k financials rows give k x k
    copies; job totals still count bookings of unknown workers.  Pass ``jobs``
    as a stored table: Spark then knows its size and need not shuffle the wide
    booking rows by job number when it is small.
    """
    windowed = in_window(jobs.select(*JOB_ROW_COLUMNS), start, end)
    return join_tables(with_workers(priced, workers, hot_workers), windowed, "job_number", hot=hot_jobs)


def bookings_with_job(priced: DataFrame, workers: DataFrame, clean_jobs: DataFrame,
                      hot_workers: HotKeys = NO_HOT_KEYS, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Priced bookings of known workers with their job's name and date, no window."""
    jobs = clean_jobs.select("job_number", "name", "date_of_job")
    return join_tables(with_workers(priced, workers, hot_workers), jobs, "job_number", hot=hot_jobs)


def invoices_without_paysheet(jobs: DataFrame, file_totals: DataFrame) -> DataFrame:
    """Reconciled job rows whose invoice is NULL or appears in no paysheet file."""
    return join_tables(jobs.select(*JOB_ROW_COLUMNS), file_totals.select("invoice_number"),
                       "invoice_number", how="left_anti")


def paysheet_invoices_without_job(file_totals: DataFrame, jobs: DataFrame,
                                  hot_invoices: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Per-file invoice totals whose invoice matches no reconciled job row."""
    return join_tables(file_totals.select("file_name", "invoice_number", "stocktake_totals"),
                       jobs.select("invoice_number"), "invoice_number", how="left_anti", hot=hot_invoices)


def job_pay_differences(jobs: DataFrame, invoice_totals: DataFrame) -> DataFrame:
    """Each reconciled job row with its invoice's paid total and the gaps.

    ``invoice_totals`` holds one row per invoice (``files`` and ``paid``
    across all paysheet files).  Adds ``paid_files`` and ``invoice_paid``
    (NULL when no paysheet carries the invoice), ``computed_minus_recorded``
    (``updates_totals - updates_amount``) and ``computed_minus_paid``
    (``updates_totals - invoice_paid``).  Jobs sharing an invoice each see
    the invoice's whole paid total, as in the summary.
    """
    paid = invoice_totals.select(
        "invoice_number", F.col("files").alias("paid_files"), F.col("paid").alias("invoice_paid")
    )
    joined = join_tables(jobs.select(*JOB_ROW_COLUMNS), paid, "invoice_number", how="left")
    return joined.select(
        *JOB_ROW_COLUMNS, "paid_files", "invoice_paid",
        (F.col("updates_totals") - F.col("updates_amount")).alias("computed_minus_recorded"),
        (F.col("updates_totals") - F.col("invoice_paid")).alias("computed_minus_paid"),
    )
