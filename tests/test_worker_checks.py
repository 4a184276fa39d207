"""Overlapping shifts, near-miss codes and payments per worker, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from test_reconciliation import T0, write_tables

from payrecon import jobs
from payrecon.functions.parsing import lenient_double
from payrecon.operators.joins import SkewPolicy
from payrecon.operators.paysheets import PaysheetHeaderError
from payrecon.plans import payments
from payrecon.plans.keys import near_misses, value_counts
from payrecon.plans.shifts import overlapping_shifts


@pytest.mark.parametrize("split_rows", [3, 1_000_000])
def test_overlaps_equal_comparing_all_pairs(spark, split_rows):
    rng, start = random.Random(4), dt.datetime(2025, 6, 1)
    rows = []
    for i in range(300):
        begins = start + dt.timedelta(minutes=30 * rng.randrange(48 * 6))
        worker = "busy" if i % 3 == 0 else f"w{rng.randrange(8)}"  # one worker holds a third of all shifts
        rows.append((i, worker, f"j{rng.randrange(5)}", begins, begins + dt.timedelta(minutes=30 * rng.randrange(1, 48))))
    rows.append((301, "night", "j1", start + dt.timedelta(hours=20), start + dt.timedelta(hours=24)))
    rows.append((302, "night", "j2", start + dt.timedelta(hours=24), start + dt.timedelta(hours=25)))
    expected = {
        (a[1], a[0], a[2], b[0], b[2], max(a[3], b[3]), min(a[4], b[4])) for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] != b[2] and a[3] < b[4] and b[3] < a[4]}
    table = spark.createDataFrame(rows, "id long, student_number string, job_number string, starts_at timestamp_ntz, ends_at timestamp_ntz")
    found = [tuple(r) for r in overlapping_shifts(table, SkewPolicy(split_rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 500


def test_near_misses_ignore_outer_spaces_and_ascii_case_only(spark):
    left = ["STK1", " stk1", " STK1　", "stk2\n", "STK 2", "É1", "é1 ", "", "  ", None, "none", " stk1"]
    right = ["STK1", "STK2", "Stk2 ", "É1", " ", "", None, "STK2"]
    counts = value_counts(spark.createDataFrame([(v,) for v in left], "a string"), "a")
    found = near_misses("link", counts, spark.createDataFrame([(v,) for v in right], "b string"), "b")
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted([
        (" stk1", "STK1", 2), (" STK1　", "STK1", 1), ("stk2\n", "STK2", 1), ("stk2\n", "Stk2 ", 1)])


# Paysheets made up for the test; the third file is the first one sent again.
HEAD = "Paysheet\nMade-up data\n\nSTUDENT NO.,INVOICE NO.,AMOUNT PAID,HOURS\n"
FIRST = HEAD + "W1,INV1,R50.00,5\nW1,INV2,R7,NaN\n,INV1,R1,2\nW3,INV1,R9\nW1,NONE,R3,1\n"
SHEETS = [
    ("a.csv", T0 + dt.timedelta(days=1), FIRST),
    ("b.csv", T0, HEAD + "W1,INV1,50,5\nW1,INV1,50,5\nW2,INV1,N/A,1\nW2,INV1,N/A,1\n"),
    ("c.csv", T0, FIRST),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("sheets")), sheets=SHEETS)


def test_whole_files_sent_twice_are_no_repeated_payments(spark, tables):
    assert [tuple(r) for r in jobs.repeated_payments(spark, tables).collect()] == [("W1", "INV1", 50.0, ["b.csv", "c.csv"])]


def test_lines_of_workers_never_booked_on_the_invoice(spark, tables):
    found = sorted((r.file_name, r.record, r.hours) for r in jobs.paysheet_worker_mismatch(spark, tables).collect())
    assert found == [(name, n, hours) for name in ("a.csv", "c.csv") for n, hours in ((3, "2"), (4, None), (5, "1"))]


def test_both_sides_of_a_worker_and_invoice_stand_side_by_side(spark, tables, tmp_path):
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.worker_invoice_reconciliation(spark, tables, str(tmp_path)).collect()}
    assert got == {
        ("W1", "INV1"): (2, 16.0, 170.0, 4, 20.0, 200.0), ("W2", "INV1"): (1, 8.0, 160.0, 2, 2.0, 0.0),
        ("W1", "INV2"): (2, 12.0, 132.0, 2, 0.0, 14.0), (None, "INV1"): (0, 0.0, 0.0, 2, 4.0, 2.0),
        ("W3", "INV1"): (0, 0.0, 0.0, 2, 0.0, 18.0), ("W1", "NONE"): (0, 0.0, 0.0, 2, 2.0, 6.0)}
    paid = {r.invoice_number: r.paid for r in jobs.invoice_totals_all_files(spark, tables).collect()}
    assert paid == {i: sum(v[5] for (_, j), v in got.items() if j == i) for i in paid}


def test_sheets_without_worker_numbers_are_refused(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), sheets=[("x.csv", T0, "a\nb\n\nINVOICE NO.,AMOUNT PAID\nINV1,R1\n")])
    for job in (jobs.repeated_payments, jobs.paysheet_worker_mismatch, jobs.worker_invoice_reconciliation):
        with pytest.raises(PaysheetHeaderError, match="x.csv lacks STUDENT NO."):
            job(spark, folder)


def test_nan_is_a_number_in_any_case_and_with_any_sign(spark):
    texts = ["nan", "NaN", "-nan", "+NAN", "-NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_double("t"))
    assert all(math.isnan(r[0]) for r in rows.collect())


def test_sums_by_worker_and_invoice_are_dealt_over_the_given_tasks(spark):
    priced = spark.createDataFrame([("W1", "STK1", 2.0, 10.0), (None, "STK1", 1.0, 5.0), (None, "STK1", None, 5.0)],
                                   "student_number string, job_number string, duration double, amount_paid double")
    financials = spark.createDataFrame([("STK1", "INV1")], "job_number string, invoice_number string")
    lines = spark.createDataFrame([("W1", "INV1", "2", 9.0), ("W2", "INV2", "x", None)],
                                  "student_number string, invoice_number string, hours string, amount_paid double")
    compared = payments.worker_invoices(priced, financials, lines, tasks=23)
    assert compared.rdd.getNumPartitions() == 23
    assert sorted(map(tuple, compared.collect()), key=str) == sorted([
        ("W1", "INV1", 1, 2.0, 10.0, 1, 2.0, 9.0), (None, "INV1", 2, 1.0, 10.0, 0, 0.0, 0.0), ("W2", "INV2", 0, 0.0, 0.0, 1, 0.0, 0.0)], key=str)
