"""Payroll reports over the priced bookings and the reconciliation.

Each report is one grouped aggregate.  Spark aggregates map-side before the
shuffle, and distinct counts are planned as a two-level aggregate keyed by
the pair, so a hot job or worker never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.parsing import zero_fill
from payrecon.functions.pricing import stated_rate
from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, join_tables


def _sum_ignoring_nan(col: str):
    c = F.col(col)
    return F.coalesce(F.sum(F.when(~F.isnan(c), c)), F.lit(0.0))


def worker_pay_totals(priced: DataFrame) -> DataFrame:
    """Per worker number (NULL one group): bookings, distinct jobs, hours and pay."""
    return priced.groupBy("student_number").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("job_number").alias("jobs"),
        F.sum(zero_fill(F.col("duration"))).alias("hours"),
        F.sum("amount_paid").alias("pay"),
    )


def top_workers_by_pay(worker_totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` workers with the highest pay, ranked 1..n.

    Ties on pay go to the lower worker number; NaN pay ranks above every
    number.  Planned as a per-partition top-n followed by one merge of at
    most ``n`` rows per partition.
    """
    order = [F.col("pay").desc(), F.col("student_number").asc()]
    top = worker_totals.where(F.col("student_number").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "student_number",
        "pay",
    )


def month_of(col: str = "date_of_job"):
    """First day of the month of a date column, NULL for NULL."""
    return F.trunc(F.col(col), "month")


def worker_month_pay(priced: DataFrame, clean_jobs: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Per worker and month of the job date: bookings and pay.

    Every jobs row of the booking's job is paired in, so repeated jobs rows
    multiply; the month of a NULL date is NULL.  Bookings are first reduced
    to one row per worker and job (map-side), so the join moves one row per
    pair instead of one per booking; pairing that row with each jobs row
    gives the same counts and sums as pairing every booking.
    """
    per_job = priced.groupBy("student_number", "job_number").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("amount_paid").alias("pay"),
    )
    jobs = clean_jobs.select("job_number", "date_of_job")
    dated = join_tables(per_job, jobs, "job_number", hot=hot_jobs)
    return dated.groupBy("student_number", month_of().alias("month")).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("pay").alias("pay"),
    )


def job_role_breakdown(priced: DataFrame) -> DataFrame:
    """Per job and position (empty and NULL apart): bookings, hours and pay."""
    return priced.groupBy("job_number", "job_position").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(zero_fill(F.col("duration"))).alias("hours"),
        F.sum("amount_paid").alias("pay"),
    )


def monthly_job_pay(jobs: DataFrame) -> DataFrame:
    """Per month of the job date: rows, distinct jobs, computed and recorded sums.

    Recorded amounts are summed ignoring NULL and NaN, 0 when none remain.
    """
    return jobs.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("job_number").alias("jobs"),
        F.sum("updates_totals").alias("updates_totals"),
        _sum_ignoring_nan("updates_amount").alias("updates_amount"),
        _sum_ignoring_nan("paysheet_amount").alias("paysheet_amount"),
    )


def status_pay_totals(priced: DataFrame) -> DataFrame:
    """Per financial status (NULL one group): bookings, distinct jobs and pay."""
    return priced.groupBy("status").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("job_number").alias("jobs"),
        F.sum("amount_paid").alias("pay"),
    )


def zero_rate_hours(priced: DataFrame) -> DataFrame:
    """Worked hours that earn nothing: the booking has no role, or its job no readable rate for it.

    A rate of 0 is a rate, so its hours are not listed.
    """
    rate = stated_rate()
    worked = (F.col("duration") > 0) & ~F.isnan("duration")
    return priced.where(worked & (rate.isNull() | F.isnan(rate))).groupBy("job_number", "job_position").agg(
        F.count("*").alias("bookings"), F.count_distinct("student_number").alias("workers"), F.sum("duration").alias("hours"))


def job_headcount(priced: DataFrame) -> DataFrame:
    """Per job: priced bookings and distinct non-NULL worker numbers."""
    return priced.groupBy("job_number").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("student_number").alias("workers"),
    )


def unknown_worker_bookings(priced: DataFrame, workers: DataFrame, hot_workers: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Priced bookings whose worker number matches no worker row exactly."""
    return join_tables(priced, workers.select("staff_number"), "student_number", "staff_number",
                       how="left_anti", hot=hot_workers)


# Calendar days after the job date beyond which a booking counts as late.
DEFAULT_LATE_DAYS = 14


def late_bookings(priced: DataFrame, clean_jobs: DataFrame, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per job and month of the job date: bookings that reached staging late.

    A booking is late when the calendar date of ``loaded_at`` is more than
    ``days`` days after the job date; a payroll run closed ``days`` days
    after the job would have missed it.  Every jobs row of the booking's job
    is paired in (repeated jobs rows multiply) and jobs without a date are
    skipped.  Columns: ``bookings`` (all priced bookings of the pairing),
    ``late_bookings``, ``late_pay`` (their computed pay) and
    ``max_days_late``; only groups with a late booking are listed.

    Bookings are first reduced to one row per job and load date, so the join
    moves a handful of rows per job however many bookings it holds.
    """
    per_day = priced.groupBy("job_number", F.to_date(F.col("loaded_at")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("amount_paid").alias("pay"),
    )
    jobs = clean_jobs.where(F.col("date_of_job").isNotNull()).select("job_number", "date_of_job")
    dated = join_tables(per_day, jobs, "job_number")
    delay = F.datediff(F.col("load_date"), F.col("date_of_job"))
    late = delay > F.lit(days)
    grouped = dated.groupBy("job_number", month_of().alias("month")).agg(
        F.sum("bookings").alias("bookings"),
        F.sum(F.when(late, F.col("bookings")).otherwise(F.lit(0))).alias("late_bookings"),
        F.sum(F.when(late, F.col("pay"))).alias("late_pay"),
        F.max(F.when(late, delay)).alias("max_days_late"),
    )
    return grouped.where(F.col("late_bookings") > 0)
