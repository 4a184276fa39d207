"""Matching payments to bookings and settling jobs, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from payrecon.plans import settlement

EARNED_DDL = "id long, student_number string, job_number string, amount double"
PAID_DDL = "student_number string, invoice_number string, amount double, file_name string, record int"


def test_cents_are_judged_on_the_decimal_as_written(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 0.004: None, 0.0: None, float("inf"): None, float("nan"): None, 7.0: 7.0}
    rows = spark.createDataFrame([(a,) for a in cases], "a double")
    assert [r[0] for r in rows.select(settlement.in_cents(rows["a"])).collect()] == list(cases.values())


@pytest.fixture(scope="module")
def accounts(spark):
    """Made-up bookings and payments; one worker's equal amounts hold a third of both."""
    rng = random.Random(8)
    who = lambda: "busy" if rng.random() < 0.33 else rng.choice(["w1", "w2", "", None])
    amount = lambda worker: 50.0 if worker == "busy" else rng.choice([20.0, 30.0, -10.0])
    earned = [(i, w, rng.choice(["j1", "j2", "j3", "j4"]) if w != "busy" else "j1", amount(w)) for i in range(300) for w in [who()]]
    paid = [(w, "i1" if w == "busy" else rng.choice(["i1", "i2", "lost", ""]), amount(w), f"f{i % 7}", i // 7) for i in range(240) for w in [who()]]
    financials = [("j1", "i1"), ("j1", "i9"), ("j1", ""), ("j2", "i1"), ("j3", "i2"), ("j4", None), ("j5", "i2"), (None, "i3"), ("", "i1")]
    return earned, paid, financials, {"j1": "i1", "j2": "i1", "j3": "i2", "j4": None, "j5": "i2"}


def _frames(spark, accounts):
    earned, paid, financials, _ = accounts
    return (spark.createDataFrame(earned, EARNED_DDL), spark.createDataFrame(paid, PAID_DDL),
            spark.createDataFrame(financials, "job_number string, invoice_number string"))


@pytest.mark.parametrize("ids", [7, 1_000_000])
def test_each_booking_and_payment_is_used_once(spark, accounts, monkeypatch, ids):
    monkeypatch.setattr(settlement, "IDS_PER_BLOCK", ids)
    earned, paid, _, invoice = accounts
    waiting, expected = defaultdict(list), set()
    for worker, number, amount, file, record in sorted(paid, key=lambda p: p[3:]):
        waiting[(worker, number, amount) if worker and number else (file, record)].append((worker, number, amount, file, record))
    for id_, worker, job, amount in earned:
        match = waiting.get((worker, invoice[job], amount)) if worker and invoice[job] else None
        expected.add((worker, invoice[job], amount, id_, *(match.pop(0)[3:] if match else (None, None))))
    expected |= {(*p[:3], None, *p[3:]) for left in waiting.values() for p in left}
    found = [tuple(r) for r in settlement.match_payments(*_frames(spark, accounts)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_shares_add_up_to_all_that_was_earned_and_paid(spark, accounts):
    earned, paid, _, invoice = accounts
    found = {(r.job_number, r.invoice_number): r for r in settlement.settle_jobs(*_frames(spark, accounts)).collect()}
    assert set(found) == {*invoice.items(), (None, "lost"), (None, "")}
    assert sum(r.computed for r in found.values()) == pytest.approx(sum(e[3] for e in earned))
    assert sum(r.paid for r in found.values()) == pytest.approx(sum(p[2] for p in paid))
    one, two = found["j1", "i1"], found["j2", "i1"]
    assert one.paid * two.computed == pytest.approx(two.paid * one.computed)
    assert found["j4", None].paid == found["j5", "i2"].paid == 0


def test_jobs_without_pay_share_their_invoice_equally(spark):
    earned = spark.createDataFrame([(1, "w", "a", -5.0)], EARNED_DDL)
    paid = spark.createDataFrame([("w", "i", 9.0, "f", 1)], PAID_DDL)
    financials = spark.createDataFrame([("a", "i"), ("b", "i"), ("c", "i")], "job_number string, invoice_number string")
    assert {r.job_number: r.paid for r in settlement.settle_jobs(earned, paid, financials).collect()} == dict.fromkeys("abc", pytest.approx(3.0))
