"""Payroll reports over small priced bookings built here."""

from __future__ import annotations

import datetime as dt

from payrecon.plans.reports import late_bookings

D = dt.date
T = dt.datetime


def test_late_bookings_counts_calendar_days_past_the_limit(spark):
    priced = spark.createDataFrame(
        [
            ("J1", T(2025, 3, 15, 23, 59), 10.0),   # 14 days after: on time
            ("J1", T(2025, 3, 16, 0, 1), 20.0),     # 15 days after: late
            ("J1", T(2025, 5, 1, 8, 0), 5.0),       # 61 days after: late
            ("J1", T(2025, 2, 20, 8, 0), 7.0),      # before the job: on time
            ("J2", T(2025, 9, 1, 8, 0), 1.0),       # job without a date
            ("J3", T(2025, 4, 2, 8, 0), 3.0),       # only on time
            ("J9", T(2026, 1, 1, 8, 0), 4.0),       # no jobs row
        ],
        "job_number string, loaded_at timestamp_ntz, amount_paid double",
    )
    jobs = spark.createDataFrame(
        [("J1", D(2025, 3, 1)), ("J2", None), ("J3", D(2025, 4, 1))],
        "job_number string, date_of_job date",
    )
    got = late_bookings(priced, jobs, days=14).collect()
    assert [tuple(r) for r in got] == [("J1", D(2025, 3, 1), 4, 2, 25.0, 61)]


def test_late_bookings_repeat_for_each_jobs_row(spark):
    priced = spark.createDataFrame(
        [("J1", T(2025, 7, 1, 9, 0), 8.0), ("J1", T(2025, 7, 1, 10, 0), 2.0)],
        "job_number string, loaded_at timestamp_ntz, amount_paid double",
    )
    # Two jobs rows for one job: one dated so the bookings are late, one not.
    jobs = spark.createDataFrame(
        [("J1", D(2025, 6, 1)), ("J1", D(2025, 6, 25)), ("J1", D(2025, 6, 2))],
        "job_number string, date_of_job date",
    )
    got = late_bookings(priced, jobs, days=14).collect()
    assert [tuple(r) for r in got] == [("J1", D(2025, 6, 1), 6, 4, 20.0, 30)]
