"""Properties that must hold whatever the data: totals add up, plans stay JVM-side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrecon import jobs
from payrecon.plans.inputs import Inputs
from payrecon.plans.reconciliation import job_pay_totals


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_totals_add_up_to_total_pay(spark, small_tables):
    priced = jobs.priced_bookings(spark, small_tables)
    total = priced.agg(F.sum("amount_paid")).first()[0]
    by_job = job_pay_totals(priced).agg(F.sum("updates_totals")).first()[0]
    by_worker = jobs.worker_pay_totals(spark, small_tables).agg(F.sum("pay")).first()[0]
    assert by_job == pytest.approx(total)
    assert by_worker == pytest.approx(total)


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    def totals():
        return sorted((r.job_number, round(r.updates_totals, 6)) for r in jobs.job_pay_totals(spark, small_tables).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = totals()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = totals()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_clock_hours_lie_in_a_day(spark, small_tables):
    hours = jobs.shift_clock_hours(spark, small_tables)
    lo, hi = hours.agg(F.min("clock_hours"), F.max("clock_hours")).first()
    assert 0 <= lo <= hi <= 23


def test_failure_counts_never_exceed_rows(spark, small_tables):
    bad = jobs.parse_failure_counts(spark, small_tables).where(
        F.col("null_rows") + F.col("blank_rows") + F.col("failed_rows") > F.col("rows")
    )
    assert bad.count() == 0


@pytest.mark.parametrize("name", ["priced_bookings", "stocktake_summary", "booking_detail", "paysheet_file_totals",
                                  "worker_pay_totals", "parse_failure_counts"])
def test_plans_have_no_python_or_cartesian_steps(spark, small_tables, name):
    text = plan_text(getattr(jobs, name)(spark, small_tables))
    for step in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in text


def test_scans_read_only_needed_columns(spark, small_tables):
    inputs = Inputs.from_folder(spark, small_tables)
    text = plan_text(jobs.job_headcount(spark, small_tables))
    assert "comments" not in text.split("ReadSchema")[1].split("\n")[0]
    assert inputs.bookings.columns[-2] == "comments"


def test_detail_does_not_shuffle_bookings_by_job_when_job_rows_are_small(spark, small_tables):
    # The stored job rows are counted and broadcast, so the wide booking rows
    # never pass through a shuffle keyed by job number.
    text = plan_text(jobs.booking_detail(spark, small_tables))
    assert "SortMergeJoin" not in text
    assert "hashpartitioning(job_number" not in text
