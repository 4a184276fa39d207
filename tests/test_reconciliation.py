"""A worked example of the whole reconciliation, with rows built here.

Jobs: STK1 has one rate card and is dated inside the season window; STK2 has
two rate cards (so its bookings are priced twice) and is dated outside it;
STK3 has no rate card; one booking has an empty job number.  Worker W2 is not
in the worker table.  Every name and number is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrecon import jobs
from payrecon.operators.domains import DomainViolation
from payrecon.operators.paysheets import PaysheetHeaderError
from payrecon.operators.pricing import amount_paid

BOOKING_DDL = (
    "id bigint, student_number string, job_number string, booked string, group_name string, rating string, "
    "job_position string, responsible_for_qc string, arrival_time string, finish_time string, "
    "departure_time string, amount_paid string, duration string, hours_worked string, bonuses string, "
    "deductions string, comments string, loaded_at timestamp_ntz"
)
FIN_DDL = (
    "job_number string, status string, counter_cost_hr string, scanner_cost_hr string, "
    "auditor_controller_cost_hr string, assistant_co_ordinator_co_hr string, co_ordinator_cost_hr string, "
    "updates_amount string, paysheet_amount string, invoice_number string"
)
T0 = dt.datetime(2025, 6, 2, 9, 0)


def booking(id_, worker, job, position, duration="", worked="", bonuses="", deductions="",
            arrival="08:00 AM", finish="04:00 PM", booked="Booked"):
    return (id_, worker, job, booked, "G", "5", position, "N", arrival, finish, arrival, "TBC", duration, worked,
            bonuses, deductions, None, T0)


BOOKINGS = [
    booking(1, "W1", "STK1", "COUNTER", duration="8", bonuses="5"),
    booking(1, "W1", "STK1", "COUNTER", duration="8", bonuses="5"),
    booking(2, "W2", "STK1", "SCANNER", arrival="08:00 PM", finish="04:30 AM"),
    booking(3, "W1", "STK2", "COUNTER", duration="NaN", worked="6"),
    booking(4, "W1", "STK3", "COUNTER", duration="8"),
    booking(5, "W1", "", "COUNTER", duration="8"),
]
FINANCIALS = [
    ("STK1", "Invoiced", "10", "20", "30", "40", "50", "300", "n/a", "INV1"),
    ("STK2", "Planning", "10", "20", "30", "40", "50", "100", "", "INV2"),
    ("STK2", "Cancelled", "12", "20", "30", "40", "50", "100", "", "INV2"),
    ("", "Planning", "10", "20", "30", "40", "50", None, None, None),
]
JOBS = [("STK1", "Store One", "2025-06-01"), ("STK2", "Store Two", "2025-11-15"), ("STK3", "Store Three", "TBC")]
WORKERS = [("W1", "Ann", "Lee", 101)]
PREAMBLE = "Paysheet\nMade-up data\n\n"
SHEETS = [
    ("f1.csv", T0, PREAMBLE + "NAME,INVOICE NO.,AMOUNT PAID\nAnn,INV1,R60.00\nBen,INV1,R40\nCy,INV2,R132\n"),
    ("f2.csv", T0, PREAMBLE + "AMOUNT PAID,INVOICE NO.\nR7,INV1\n"),
]


def write_tables(spark, folder, bookings=BOOKINGS, financials=FINANCIALS, sheets=SHEETS):
    spark.createDataFrame(bookings, BOOKING_DDL).write.parquet(f"{folder}/staging_booking_tb.parquet")
    spark.createDataFrame(financials, FIN_DDL).write.parquet(f"{folder}/staging_financials_tb.parquet")
    spark.createDataFrame(JOBS, "job_number string, name string, date_of_job string") \
        .write.parquet(f"{folder}/staging_jobs_tb.parquet")
    spark.createDataFrame(WORKERS, "staff_number string, first_name string, surname string, id bigint") \
        .write.parquet(f"{folder}/staging_stocktaker_tb.parquet")
    spark.createDataFrame(sheets, "file_name string, received_at timestamp_ntz, content string") \
        .write.parquet(f"{folder}/paysheet_files.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")))


def test_priced_bookings(spark, tables):
    priced = jobs.priced_bookings(spark, tables)
    assert priced.columns[-6:] == ["status", "counter_cost_hr", "scanner_cost_hr", "auditor_controller_cost_hr",
                                   "assistant_co_ordinator_co_hr", "co_ordinator_cost_hr"]
    got = sorted((r.id, r.job_number, r.status, r.duration, r.amount_paid) for r in priced.collect())
    assert got == [
        (1, "STK1", "Invoiced", 8.0, 85.0),
        (1, "STK1", "Invoiced", 8.0, 85.0),
        (2, "STK1", "Invoiced", 8.0, 160.0),
        (3, "STK2", "Cancelled", 6.0, 72.0),
        (3, "STK2", "Planning", 6.0, 60.0),
    ]


def test_job_reconciliation_is_descending(spark, tables):
    rows = jobs.job_reconciliation(spark, tables).collect()
    assert [(r.job_number, r.updates_totals, r.updates_amount, r.paysheet_amount, r.invoice_number) for r in rows] == [
        ("STK2", 132.0, 100.0, None, "INV2"),
        ("STK2", 132.0, 100.0, None, "INV2"),
        ("STK1", 330.0, 300.0, None, "INV1"),
    ]
    assert rows[-1].date_of_job == dt.date(2025, 6, 1)


def test_stocktake_summary_pairs_every_file(spark, tables):
    got = sorted((r.job_number, r.stocktake_totals) for r in jobs.stocktake_summary(spark, tables).collect())
    assert got == [("STK1", 7.0), ("STK1", 100.0), ("STK2", 132.0), ("STK2", 132.0)]


def test_booking_detail_window_and_workers(spark, tables):
    detail = jobs.booking_detail(spark, tables)
    assert detail.columns[24:27] == ["first_name", "surname", "id_right"]
    got = sorted((r.id, r.first_name, r.id_right, r.updates_totals, r.name) for r in detail.collect())
    # Only W1's STK1 bookings: W2 is unknown and STK2 lies outside the window.
    assert got == [(1, "Ann", 101, 330.0, "Store One"), (1, "Ann", 101, 330.0, "Store One")]
    wide = jobs.booking_detail(spark, tables, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31))
    # STK2: one booking x two rate cards x two reconciled rows.
    assert wide.where(F.col("job_number") == "STK2").count() == 4


def test_windowed_jobs_are_ascending(spark, tables):
    rows = jobs.windowed_jobs(spark, tables, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31)).collect()
    assert [r.job_number for r in rows] == ["STK1", "STK2", "STK2"]


def test_unpriced_bookings_reasons(spark, tables):
    got = sorted((r.id, r.reason) for r in jobs.unpriced_bookings(spark, tables).collect())
    assert got == [(4, "no financials"), (5, "no job number")]


def test_unknown_workers_count_in_totals_only(spark, tables):
    got = [(r.id, r.amount_paid) for r in jobs.unknown_worker_bookings(spark, tables).collect()]
    assert got == [(2, 160.0)]


def test_reconciliation_run_writes_three_outputs_and_reruns(spark, tables, tmp_path):
    from payrecon.jobs import run_reconciliation
    from payrecon.plans.inputs import Inputs
    from payrecon.sources.sinks import output_path

    out = str(tmp_path / "outputs")
    first = {r.output: r.row_count for r in run_reconciliation(Inputs.from_folder(spark, tables), out).collect()}
    assert first == {"bookings": 5, "stocktake_summary": 4, "booking_detail": 2}
    again = {r.output: r.row_count for r in run_reconciliation(Inputs.from_folder(spark, tables), out).collect()}
    assert again == first
    assert spark.read.parquet(output_path(out, "bookings")).count() == 5


def test_value_outside_domain_fails_pricing(spark, tmp_path):
    bad = BOOKINGS + [booking(9, "W1", "STK1", "MANAGER")]
    folder = write_tables(spark, str(tmp_path / "bad"), bookings=bad)
    with pytest.raises(DomainViolation, match="MANAGER"):
        jobs.priced_bookings(spark, folder)


def test_unknown_status_fails_financials(spark, tmp_path):
    bad = FINANCIALS + [("STK9", "Paid", "1", "1", "1", "1", "1", "1", "1", "INV9")]
    folder = write_tables(spark, str(tmp_path / "bad_status"), financials=bad)
    with pytest.raises(DomainViolation, match="Paid"):
        jobs.clean_financials(spark, folder)


def test_missing_header_fails_summary(spark, tmp_path):
    sheets = SHEETS + [("f3.csv", T0, PREAMBLE + "NAME,INVOICE,AMOUNT PAID\nA,INV1,R1\n")]
    folder = write_tables(spark, str(tmp_path / "bad_sheet"), sheets=sheets)
    with pytest.raises(PaysheetHeaderError, match="f3.csv lacks INVOICE NO."):
        jobs.stocktake_summary(spark, folder)


def test_missing_pricing_column_is_named(spark):
    df = spark.createDataFrame([("COUNTER", 1.0)], "job_position string, duration double")
    with pytest.raises(ValueError, match="bonuses"):
        amount_paid(df)
