"""Merging a fresh load into stored priced bookings."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payrecon.operators.cleaning import clean_bookings, clean_financials
from payrecon.operators.pricing import price_bookings
from payrecon.plans.upsert import _id_bitmaps, _without, read_priced_table, upsert_priced_bookings, write_priced_table
from test_reconciliation import BOOKING_DDL, BOOKINGS, FIN_DDL, FINANCIALS, booking


def load(spark, rows):
    """Bookings as loaded, and priced."""
    loaded = spark.createDataFrame(rows, BOOKING_DDL)
    return loaded, price_bookings(clean_bookings(loaded), clean_financials(spark.createDataFrame(FINANCIALS, FIN_DDL)))


def test_changed_bookings_are_replaced_and_new_ones_added(spark, tmp_path):
    stored = str(tmp_path / "priced")
    write_priced_table(load(spark, BOOKINGS)[1], stored, ids_per_range=2)
    fresh = [
        booking(3, "W1", "STK2", "COUNTER", duration="9"),  # corrected hours for booking 3
        booking(7, "W3", "STK1", "AUDITOR", duration="2"),  # a new booking
    ]
    upsert_priced_bookings(spark, stored, *load(spark, fresh), ids_per_range=2)
    last = max(Path(stored, "rows").iterdir())
    assert {p.name for p in last.glob("id_range=*")} <= {"id_range=1", "id_range=3"}

    expected = load(spark, [r for r in BOOKINGS if r[0] != 3] + fresh)[1]
    got = read_priced_table(spark, stored)
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())


def test_moved_bookings_leave_no_stale_copy(spark, tmp_path):
    stored = str(tmp_path / "priced")
    write_priced_table(load(spark, [booking(i, "W1", "STK1", "COUNTER", duration="8") for i in (1, 2)])[1], stored)
    moved = [booking(1, "W1", "STK2", "COUNTER", duration="8"), booking(2, "W1", "no rate card", "COUNTER", duration="8")]
    upsert_priced_bookings(spark, stored, *load(spark, moved))
    got = sorted((r.id, r.job_number, r.amount_paid) for r in read_priced_table(spark, stored).collect())
    assert got == [(1, "STK2", 80.0), (1, "STK2", 96.0)]


def test_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    stored = str(tmp_path / "priced")
    loaded, priced = load(spark, BOOKINGS)
    write_priced_table(priced, stored)
    before = sorted(read_priced_table(spark, stored).collect())
    broken = priced.withColumn("amount_paid", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        upsert_priced_bookings(spark, stored, loaded, broken)
    assert sorted(read_priced_table(spark, stored).collect()) == before


def test_a_merge_opens_only_the_ranges_it_touches(spark, tmp_path):
    stored = tmp_path / "priced"
    rows = [booking(i, "W1", "STK1", "COUNTER", duration="8") for i in range(1, 8)]
    write_priced_table(load(spark, rows)[1], str(stored), ids_per_range=2)
    for file in stored.glob("rows/*/id_range=3/*.parquet"):
        file.write_bytes(b"made up for the test: reading this file fails")
    upsert_priced_bookings(spark, str(stored), *load(spark, [booking(2, "W1", "STK1", "COUNTER", duration="4")]), ids_per_range=2)
    newest = spark.read.parquet(str(max((stored / "rows").iterdir())))
    assert sorted((r.id, r.duration) for r in newest.collect()) == [(2, 4.0), (3, 8.0)]


def test_a_merge_shuffles_no_stored_rows(spark, tmp_path):
    stored = str(tmp_path / "priced")
    rows = [booking(i, "W1", "STK1", "COUNTER", duration="8") for i in (-70000, -1, 0, 7, 8, 32767, 32768, 32769, 100000, None)]
    write_priced_table(load(spark, rows)[1], stored)
    changed = [booking(i, "W1", "STK1", "COUNTER", duration="4") for i in (-1, 8, 32768, 32769, None)]
    upsert_priced_bookings(spark, stored, *load(spark, changed))
    got = sorted((r.id is None, r.id or 0, r.duration) for r in read_priced_table(spark, stored).collect())
    assert got == [(False, i, 4.0 if i in (-1, 8, 32768, 32769) else 8.0) for i in (-70000, -1, 0, 7, 8, 32767, 32768, 32769, 100000)] + [
        (True, 0, 4.0), (True, 0, 8.0)]
    kept = _without(spark.read.parquet(f"{stored}/rows"), _id_bitmaps(spark.range(5)))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning(id" not in plan
