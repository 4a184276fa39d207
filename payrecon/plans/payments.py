"""Comparing what paysheets paid each worker with what was booked.

A paysheet line names a worker, an invoice and an amount.  Bookings know their job,
and financials tell which invoices a job is on.  So both sides meet at a worker and an
invoice.  ``lines`` are payment lines with the cells of
:data:`payrecon.operators.paysheets.WORKER_CELLS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.parsing import lenient_double, zero_fill
from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, SkewPolicy, find_hot_keys, join_tables

LINE_COLUMNS: tuple[str, ...] = ("file_name", "record", "student_number", "invoice_number", "hours", "amount_paid")
SIDES: tuple[str, ...] = ("bookings", "booked_hours", "computed", "payments", "paid_hours", "paid")
#: Rows that one task adds up by worker and invoice; about 200 MB of sums if all differ.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks that gives each about :data:`ROWS_PER_TASK` rows of stored tables."""
    return 1 + sum(table.count() for table in tables) // ROWS_PER_TASK


def job_invoices(financials: DataFrame) -> DataFrame:
    """Each pair of a job and an invoice that it is on, once."""
    return financials.where("job_number <> '' AND invoice_number IS NOT NULL").select("job_number", "invoice_number").distinct()


def worker_mismatches(lines: DataFrame, bookings: DataFrame, financials: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS,
                      skew: SkewPolicy | None = SkewPolicy()) -> DataFrame:
    """Payment lines whose worker has no priced booking on any job of the line's invoice.

    A booking is priced when its job has a financials row, so no price is worked out here.
    Lines without a worker are listed, and so are those whose invoice no job carries.
    """
    worked = bookings.where("student_number IS NOT NULL").select("student_number", "job_number").distinct()
    pair = F.struct("student_number", "invoice_number")
    booked = join_tables(worked, job_invoices(financials), "job_number", hot=hot_jobs).select(pair.alias("pair"))
    keyed = lines.select(*LINE_COLUMNS, F.when(F.col("student_number").isNotNull(), pair).alias("pair"))
    unmatched = join_tables(keyed, booked, "pair", how="left_anti", hot=find_hot_keys(keyed, "pair", skew))
    return unmatched.select("file_name", "record", "student_number", "invoice_number", "hours", "amount_paid")


def repeated_payments(lines: DataFrame) -> DataFrame:
    """Payments of one amount to one worker for one invoice that stand in two or more files.

    ``lines`` also have ``digest`` (of their file's text) and ``received_at``.
    Files of equal content count as one, named by the copy received first.  They hold the
    same lines, so their first copy is found among each payment's own rows.
    """
    payment = ["student_number", "invoice_number", "amount_paid"]
    usable = lines.where("student_number <> '' AND amount_paid IS NOT NULL")
    files = usable.groupBy(*payment, "digest").agg(F.min(F.struct("received_at", "file_name")).alias("first"))
    named = files.groupBy(*payment).agg(F.array_sort(F.collect_set("first.file_name")).alias("file_names"))
    return named.where(F.size("file_names") > 1)


def worker_invoices(priced: DataFrame, financials: DataFrame, lines: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS,
                    tasks: int | None = None) -> DataFrame:
    """Per worker and invoice the hours and pay booked on its jobs, beside those on paysheets.

    Workers and invoices found on one side only have zeros on the other.  Both sides are
    stacked and added up once, which keeps the rows without a worker together as one group.
    Nearly every row is a group of its own, so adding up early would only fill memory:
    the rows are dealt by group over ``tasks`` tasks (see :func:`tasks_for`) and added up there.
    """
    group = ["student_number", "invoice_number"]
    one, pay = F.lit(1).cast("long"), zero_fill("amount_paid")
    worked = priced.select("student_number", "job_number", one.alias("bookings"), zero_fill("duration").alias("booked_hours"), pay.alias("computed"))
    booked = join_tables(worked, job_invoices(financials), "job_number", hot=hot_jobs).drop("job_number")
    paid = lines.select(*group, one.alias("payments"), zero_fill(lenient_double("hours")).alias("paid_hours"), pay.alias("paid"))
    both = booked.unionByName(paid, allowMissingColumns=True)
    dealt = both.repartition(tasks, *group) if tasks else both
    return dealt.groupBy(*group).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long" if c in ("bookings", "payments") else "double").alias(c) for c in SIDES])
