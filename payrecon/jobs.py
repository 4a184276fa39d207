"""Jobs a payroll team runs, each taking a session and the inputs' folder.

Every function here reads the staging tables and paysheet files from a
folder of Parquet copies (``<folder>/<table>.parquet``), builds one result
and returns it as a DataFrame; the writing jobs also take an output folder.
For database sources build :class:`payrecon.plans.inputs.Inputs` with a
:class:`payrecon.sources.staging.JdbcStaging` and call the plan functions
directly; these wrappers are the same composition over Parquet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import paysheets as sheets
from payrecon.operators.domains import (
    FINANCIAL_DOMAINS,
    domain_violations,
    staging_domain_violations,
    validate_domains,
)
from payrecon.operators.joins import HotKeys, find_hot_keys
from payrecon.operators.sampling import DEFAULT_SAMPLE_ROWS, DEFAULT_SEED, sample_rows
from payrecon.plans import keys, payments, quality, reconciliation, reports, settlement, shifts
from payrecon.plans.inputs import Inputs
from payrecon.plans.reconciliation import SEASON_END, SEASON_START
from payrecon.sources.sinks import checkpoint_folder, materialize, publish
from payrecon.sources.staging import BOOKINGS, FINANCIALS, JOBS, STAGING_TABLES, read_staging_table

OUTPUTS: tuple[str, ...] = ("bookings", "stocktake_summary", "booking_detail")


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.from_folder(spark, folder)


# --- Reading and cleaning -------------------------------------------------


def read_staging(spark: SparkSession, folder: str, table: str = BOOKINGS) -> DataFrame:
    """One whole staging table exactly as stored."""
    return read_staging_table(spark, table, folder)


def sample_staging_rows(spark: SparkSession, folder: str, table: str = BOOKINGS,
                        n: int = DEFAULT_SAMPLE_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible uniform sample of ``n`` rows of a staging table."""
    return sample_rows(read_staging_table(spark, table, folder), n, seed)


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with parsed clock times, numbers and settled hours."""
    return _inputs(spark, folder).clean_bookings


def clean_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Financials with numeric rates and recorded amounts; fails on an unknown status."""
    inputs = _inputs(spark, folder)
    validate_domains(domain_violations(FINANCIALS, inputs.financials, FINANCIAL_DOMAINS))
    return inputs.clean_financials


def clean_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with their date parsed."""
    return _inputs(spark, folder).clean_jobs


# --- The reconciliation -----------------------------------------------------


def _hot_invoices(inputs: Inputs, totals: DataFrame) -> HotKeys:
    """Invoices on more paysheets than one task should join; ``totals`` are stored."""
    return find_hot_keys(totals, "invoice_number", inputs.skew)


def _default_output(spark: SparkSession, folder: str) -> str:
    """Where outputs of the inputs in ``folder`` are kept unless the caller names a place."""
    return f"{checkpoint_folder(spark)}/outputs-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _checked_totals(inputs: Inputs) -> DataFrame:
    """Per-file invoice totals, after checking every file's header.

    Totals and header problems come from one reading of the files; the
    small result is kept in the shared folder, checked, then used.
    """
    checked = materialize(sheets.checked_file_totals(inputs.paysheet_files))
    sheets.validate_headers(checked.where(F.col("missing").isNotNull()).select("file_name", "missing"))
    return checked.where(F.col("missing").isNull()).select("file_name", "invoice_number", "stocktake_totals")


def priced_bookings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every booking priced against its job's rate card.

    Fails before anything is written if a label is outside its domain or a
    pricing column is missing.  The rows are written as the output ``bookings`` of the
    folder ``output``, replacing the previous version, and read back.
    """
    return publish(_inputs(spark, folder).priced(), output or _default_output(spark, folder), "bookings")


def job_pay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Computed pay per job, in descending job number order."""
    return reconciliation.order_jobs_descending(reconciliation.job_pay_totals(_inputs(spark, folder).priced()))


def job_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's computed total beside its recorded amounts, invoice, name and date."""
    inputs = _inputs(spark, folder)
    return reconciliation.job_reconciliation(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)


def windowed_jobs(spark: SparkSession, folder: str, start: dt.date = SEASON_START,
                  end: dt.date = SEASON_END) -> DataFrame:
    """Reconciled jobs dated inside the season window, earliest first."""
    inputs = _inputs(spark, folder)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    return reconciliation.windowed_jobs(rows, start, end)


def stocktake_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each reconciled job row beside its invoice's total in every paysheet file.

    Fails if any paysheet file lacks a needed header.  The rows are written as the output
    ``stocktake_summary`` of the folder ``output``, replacing the previous version.
    """
    inputs = _inputs(spark, folder)
    inputs.check()
    totals = _checked_totals(inputs)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    summary = reconciliation.stocktake_summary(rows, totals, _hot_invoices(inputs, totals))
    return publish(summary, output or _default_output(spark, folder), "stocktake_summary")


def booking_detail(spark: SparkSession, folder: str, output: str | None = None,
                   start: dt.date = SEASON_START, end: dt.date = SEASON_END) -> DataFrame:
    """Priced bookings of known workers on jobs inside the window, with job totals.

    Written as the output ``booking_detail`` of the folder ``output``, replacing the previous version.
    """
    inputs = _inputs(spark, folder)
    # Priced once for both the job totals and the detail.
    priced = materialize(inputs.priced())
    rows = materialize(reconciliation.job_rows(priced, inputs.clean_financials, inputs.clean_jobs))
    detail = reconciliation.booking_detail(priced, inputs.workers, rows, start, end,
                                           inputs.hot_workers, inputs.hot_jobs)
    return publish(detail, output or _default_output(spark, folder), "booking_detail")


def bookings_with_job(spark: SparkSession, folder: str) -> DataFrame:
    """Priced bookings of known workers with their job's name and date."""
    inputs = _inputs(spark, folder)
    return reconciliation.bookings_with_job(inputs.priced(), inputs.workers, inputs.clean_jobs,
                                            inputs.hot_workers, inputs.hot_jobs)


def run_reconciliation(inputs: Inputs, output: str, start: dt.date = SEASON_START,
                       end: dt.date = SEASON_END) -> DataFrame:
    """Build and write ``bookings``, ``stocktake_summary`` and ``booking_detail``.

    Every source is read once, and every check (label domains, pricing columns,
    paysheet headers) runs before the first output is written.  Each output
    replaces its previous version, so a rerun after a failure leaves exactly the
    outputs of an uninterrupted run.  Downstream outputs read the written bookings
    back instead of pricing again.  Returns the row count of each output.
    """
    spark = inputs.spark
    inputs = inputs.snapshot()
    inputs.check()
    totals = _checked_totals(inputs)
    financials = materialize(inputs.clean_financials)

    written = publish(inputs.priced_with(financials), output, "bookings")
    rows = materialize(reconciliation.job_rows(written, financials, inputs.clean_jobs))
    summary = publish(reconciliation.stocktake_summary(rows, totals, _hot_invoices(inputs, totals)), output, "stocktake_summary")
    detail = publish(reconciliation.booking_detail(written, inputs.workers, rows, start, end, inputs.hot_workers, inputs.hot_jobs),
                     output, "booking_detail")
    counts = [(name, df.count()) for name, df in zip(OUTPUTS, (written, summary, detail), strict=True)]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def reconciliation_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all three outputs from one reading of the inputs; return row counts.

    Without ``output`` they are kept in the session's shared work folder, one version for each ``folder``.
    """
    return run_reconciliation(_inputs(spark, folder), output or _default_output(spark, folder))


# --- Paysheets -------------------------------------------------------------


def paysheet_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept paysheet line with its invoice and cleaned amount."""
    files = _inputs(spark, folder).paysheet_files
    sheets.validate_headers(sheets.header_problems(files))
    return sheets.payments(sheets.data_records(files))


def paysheet_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice's paid total within each paysheet file."""
    return _checked_totals(_inputs(spark, folder))


def paysheet_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Paysheet files whose header lacks ``INVOICE NO.`` or ``AMOUNT PAID``."""
    return sheets.header_problems(_inputs(spark, folder).paysheet_files)


def paysheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Paysheet data records without a usable amount, with the reason."""
    files = _inputs(spark, folder).paysheet_files
    sheets.validate_headers(sheets.header_problems(files))
    return sheets.quarantine(sheets.data_records(files))


def invoice_totals_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice's number of files and paid total across all files."""
    return sheets.invoice_totals(_checked_totals(_inputs(spark, folder)))


def invoices_without_paysheet(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled jobs whose invoice is in no paysheet file."""
    inputs = _inputs(spark, folder)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    return reconciliation.invoices_without_paysheet(rows, _checked_totals(inputs))


def paysheet_invoices_without_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file paysheet invoice totals that match no reconciled job."""
    inputs = _inputs(spark, folder)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    totals = _checked_totals(inputs)
    return reconciliation.paysheet_invoices_without_job(totals, rows, _hot_invoices(inputs, totals))


# --- Payroll reports -------------------------------------------------------


def worker_pay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's bookings, jobs, hours and pay."""
    return reports.worker_pay_totals(_inputs(spark, folder).priced())


def top_workers_by_pay(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten best-paid workers, ranked."""
    return reports.top_workers_by_pay(reports.worker_pay_totals(_inputs(spark, folder).priced()), n)


def worker_month_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's bookings and pay per month of the job date."""
    inputs = _inputs(spark, folder)
    return reports.worker_month_pay(inputs.priced(), inputs.clean_jobs, inputs.hot_jobs)


def job_role_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's bookings, hours and pay split by position."""
    return reports.job_role_breakdown(_inputs(spark, folder).priced())


def monthly_job_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Computed and recorded job amounts per month of the job date."""
    inputs = _inputs(spark, folder)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    return reports.monthly_job_pay(rows)


def status_pay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Computed pay by the job's financial status."""
    return reports.status_pay_totals(_inputs(spark, folder).priced())


def job_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's priced bookings and distinct workers."""
    return reports.job_headcount(_inputs(spark, folder).priced())


def unknown_worker_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Priced bookings whose worker is not in the worker table."""
    inputs = _inputs(spark, folder)
    return reports.unknown_worker_bookings(inputs.priced(), inputs.workers, inputs.hot_workers)


# --- Data quality ------------------------------------------------------------


def enum_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the closed label domains, with their row counts."""
    inputs = _inputs(spark, folder)
    return staging_domain_violations(inputs.stored_bookings, inputs.financials)


def unpriced_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bookings the pricing drops, with the reason."""
    inputs = _inputs(spark, folder)
    return quality.unpriced_bookings(inputs.stored_bookings, inputs.financials, inputs.hot_jobs)


def repeated_financials_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with more than one financials row."""
    return quality.repeated_financials_jobs(_inputs(spark, folder).financials)


def repeated_worker_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Worker numbers with more than one worker row."""
    return quality.repeated_worker_numbers(_inputs(spark, folder).workers)


def shared_invoice_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices carried by more than one job."""
    return quality.shared_invoice_jobs(_inputs(spark, folder).financials)


def staging_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows in each staging table."""
    inputs = _inputs(spark, folder)
    return quality.staging_duplicates({name: inputs.table(name) for name in STAGING_TABLES})


def duration_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which source settled each booking's hours."""
    return quality.duration_sources(_inputs(spark, folder).bookings)


def shift_clock_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking's parsed clock times, clock hours and overnight flag."""
    return quality.shift_clock_hours(_inputs(spark, folder).bookings)


def parse_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank, unparseable and NaN counts per parsed column."""
    inputs = _inputs(spark, folder)
    return quality.parse_failure_counts(inputs.bookings, inputs.financials, inputs.jobs,
                                        (BOOKINGS, FINANCIALS, JOBS))



# --- Added reports -------------------------------------------------------------


def repeated_paysheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paysheet files whose content equals another file's, with the first copy."""
    path = f"{folder.rstrip('/')}/paysheet_files.parquet"
    return quality.repeated_paysheet_files(spark.read.parquet(path))


def job_pay_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each reconciled job row with its invoice's paid total and the gaps to it."""
    inputs = _inputs(spark, folder)
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    return reconciliation.job_pay_differences(rows, sheets.invoice_totals(_checked_totals(inputs)))


def late_bookings(spark: SparkSession, folder: str, days: int = reports.DEFAULT_LATE_DAYS) -> DataFrame:
    """Per job and month, bookings that reached staging more than ``days`` days after the job."""
    inputs = _inputs(spark, folder)
    return reports.late_bookings(inputs.priced(), inputs.clean_jobs, days)


def zero_rate_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Worked hours that pricing pays at zero for want of a role or a rate."""
    return reports.zero_rate_hours(_inputs(spark, folder).priced())


def hours_beyond_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings paid for more hours than their clock times span."""
    return shifts.hours_beyond_clock(_inputs(spark, folder).priced())


def overlapping_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Workers booked on two different jobs at the same time."""
    inputs = _inputs(spark, folder)
    return shifts.overlapping_shifts(shifts.shifts(inputs.clean_bookings, inputs.clean_jobs, inputs.hot_jobs), inputs.skew)


def near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Job, worker and invoice codes that match nothing only for stray spaces or letter case."""
    inputs = _inputs(spark, folder)
    booked_jobs = materialize(keys.value_counts(inputs.stored_bookings, "job_number"))
    workers = keys.value_counts(inputs.stored_bookings, "student_number")
    invoices = keys.value_counts(paysheet_payments(spark, folder), "invoice_number")
    found = [
        keys.near_misses("booking-financials", booked_jobs, inputs.financials, "job_number"),
        keys.near_misses("booking-job", booked_jobs, inputs.jobs, "job_number"),
        keys.near_misses("booking-worker", workers, inputs.workers, "staff_number"),
        keys.near_misses("paysheet-financials", invoices, inputs.financials, "invoice_number"),
    ]
    return reduce(DataFrame.union, found)


# --- Payments per worker -------------------------------------------------------


def _worker_lines(inputs: Inputs, *keep: str) -> DataFrame:
    """Payment lines with their worker and hours, parsed once and stored.

    Fails if a file lacks the header of the invoice, the amount or the worker.
    """
    files = inputs.paysheet_files
    sheets.validate_headers(sheets.header_problems(files, headers=(*sheets.PAYMENT_HEADERS, sheets.WORKER_HEADER)))
    files = files.withColumn("digest", F.sha2("content", 256))
    records = sheets.data_records(files, cells=sheets.WORKER_CELLS, keep=keep)
    return materialize(sheets.payments(records, (*sheets.WORKER_CELLS, *keep)))


def paysheet_worker_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Paysheet lines whose worker was never booked on a job of the line's invoice."""
    inputs = _inputs(spark, folder)
    inputs.check()
    return payments.worker_mismatches(_worker_lines(inputs), inputs.stored_bookings, inputs.financials, inputs.hot_jobs, inputs.skew)


def repeated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made again in another paysheet that is no copy of the first."""
    return payments.repeated_payments(_worker_lines(_inputs(spark, folder), "digest", "received_at"))


def worker_invoice_reconciliation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each worker's computed pay for an invoice's jobs beside what paysheets paid for it.

    Written as the output ``worker_invoice_reconciliation`` of the folder ``output``,
    replacing the previous version.
    """
    inputs = _inputs(spark, folder)
    priced, lines = inputs.priced(), _worker_lines(inputs)
    tasks = payments.tasks_for(inputs.stored_bookings, lines)
    compared = payments.worker_invoices(priced, inputs.financials, lines, inputs.hot_jobs, tasks)
    return publish(compared, output or _default_output(spark, folder), "worker_invoice_reconciliation")


# --- Settling accounts ---------------------------------------------------------


def _earned_and_paid(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Bookings and payments, each counted once and stored; headers are checked first."""
    lines = _worker_lines(inputs, "digest", "received_at")
    return materialize(settlement.earned_once(inputs.priced())), materialize(settlement.paid_once(lines))


def payment_matching(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each booking beside the paysheet line that pays it, unpaid bookings and unexplained payments.

    Written as the output ``payment_matching`` of the folder ``output``, replacing the previous version.
    """
    inputs = _inputs(spark, folder)
    matched = settlement.match_payments(*_earned_and_paid(inputs), inputs.financials, inputs.hot_jobs)
    return publish(matched, output or _default_output(spark, folder), "payment_matching")


def job_settlement(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each job's computed pay beside its own share of what its invoice was paid.

    Written as the output ``job_settlement`` of the folder ``output``, replacing the previous version.
    """
    inputs = _inputs(spark, folder)
    settled = settlement.settle_jobs(*_earned_and_paid(inputs), inputs.financials, inputs.skew)
    return publish(settled, output or _default_output(spark, folder), "job_settlement")


def worker_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's pay earned, payments and balance owed, by day."""
    inputs = _inputs(spark, folder)
    return settlement.worker_statements(*_earned_and_paid(inputs), inputs.clean_jobs, inputs.hot_jobs)
