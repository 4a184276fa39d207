"""Publishing outputs, one reading of the sources, and labels checked for every result built on pay."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_reconciliation import BOOKINGS, booking, write_tables

from payrecon import jobs
from payrecon.operators.domains import DomainViolation
from payrecon.operators.sampling import sample_rows
from payrecon.plans.inputs import Inputs
from payrecon.sources.sinks import output_path, publish

PRICED_JOBS = [
    jobs.priced_bookings, jobs.job_pay_totals, jobs.job_reconciliation, jobs.windowed_jobs, jobs.stocktake_summary, jobs.booking_detail,
    jobs.bookings_with_job, jobs.reconciliation_run, jobs.invoices_without_paysheet, jobs.paysheet_invoices_without_job,
    jobs.worker_pay_totals, jobs.top_workers_by_pay, jobs.worker_month_pay, jobs.job_role_breakdown, jobs.monthly_job_pay,
    jobs.status_pay_totals, jobs.job_headcount, jobs.unknown_worker_bookings, jobs.job_pay_differences, jobs.late_bookings,
    jobs.zero_rate_hours, jobs.hours_beyond_clock, jobs.paysheet_worker_mismatch, jobs.worker_invoice_reconciliation,
]


@pytest.fixture(scope="module")
def unknown_position(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("manager")), bookings=[*BOOKINGS, booking(9, "W1", "STK1", "MANAGER")])


@pytest.mark.parametrize("job", PRICED_JOBS, ids=lambda job: job.__name__)
def test_unknown_labels_fail_all_that_is_built_on_pay(spark, unknown_position, job):
    with pytest.raises(DomainViolation, match="MANAGER"):
        job(spark, unknown_position)


def test_an_output_has_one_version_and_outlives_a_failed_run(spark, tmp_path):
    folder = str(tmp_path)
    rows = lambda: sorted(r[0] for r in spark.read.parquet(output_path(folder, "a")).collect())
    assert publish(spark.range(3), folder, "a").columns == ["id"]
    publish(spark.range(1), folder, "b")
    publish(spark.range(5, 7), folder, "a")
    assert rows() == [5, 6]
    failing = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, folder, "a")
    assert rows() == [5, 6]
    assert publish(spark.range(0), folder, "a").count() == 0 and rows() == []
    assert spark.read.parquet(output_path(folder, "b")).count() == 1


def test_jobs_replace_their_output_at_one_place(spark, tmp_path):
    tables, out = write_tables(spark, str(tmp_path / "in")), tmp_path / "out"
    for _ in range(2):
        assert jobs.priced_bookings(spark, tables, str(out)).count() == 5
        assert jobs.stocktake_summary(spark, tables, str(out)).count() == 4
    assert sorted(p.name for p in out.iterdir() if p.is_dir()) == ["output=bookings", "output=stocktake_summary"]


def test_a_run_reads_each_staging_table_once(spark, tmp_path):
    class Counting(type(Inputs.from_folder(spark, "x").source)):
        """Counts how often each table is read."""

        def read(self, spark, table):
            seen.append(table)
            return super().read(spark, table)

    seen: list[str] = []
    tables = write_tables(spark, str(tmp_path / "in"))
    inputs = Inputs(spark, Counting(tables))
    assert jobs.run_reconciliation(inputs, str(tmp_path / "out")).count() == 3
    assert len(seen) == len(set(seen)) == 4
    assert Path(tables).exists()


def test_samples_tell_microseconds_apart(spark):
    times = [(dt.datetime(2025, 1, 1, 0, 0, 0, i),) for i in (1, 2)]
    for kind in ("timestamp", "timestamp_ntz"):
        drawn = sample_rows(spark.createDataFrame(times, f"t {kind}"), 2).collect()
        assert sorted(r.t.microsecond for r in drawn) == [1, 2]
