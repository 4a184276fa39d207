"""Edge cases of the column functions that turn staging text into values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from payrecon.functions import (
    blank_to_null,
    clean_currency,
    lenient_date,
    lenient_double,
    parse_clock_time,
    pay_formula,
    resolve_duration,
    role_rate,
    shift_hours,
    zero_fill,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="v string"):
    rows = one_column(spark, values, ddl).select(fn(F.col("v")).alias("r")).collect()
    return [r.r for r in rows]


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize(
    "text, expected",
    [
        ("412.50", 412.5), ("7.5", 7.5), ("8.", 8.0), (".5", 0.5), ("-20", -20.0), ("+3", 3.0),
        ("1e3", 1000.0), ("NaN", math.nan), ("nan", math.nan), ("inf", math.inf), ("-Infinity", -math.inf),
        (" 8 ", None), ("7,5", None), ("1,412.50", None), ("R412.50", None), ("8h", None), ("12d", None),
        ("TBC", None), ("-", None), ("eight", None), ("", None), (None, None), ("0x1p3", None),
    ],
)
def test_lenient_double(spark, text, expected):
    assert same(apply(spark, lenient_double, [text])[0], expected)


def test_blank_to_null_keeps_other_text_untrimmed(spark):
    values = ["", " ", "\t", " ", "　 ", " 60 ", "n/a", None]
    assert apply(spark, blank_to_null, values) == [None, None, None, None, None, " 60 ", "n/a", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("08:30 PM", (20, 30)), ("8:30 PM", (20, 30)), ("08:30 pm", (20, 30)), ("12:00 AM", (0, 0)),
        ("12:15 PM", (12, 15)), ("1:05 am", (1, 5)), ("20:30", None), ("8:30PM", None), ("08:30  PM", None),
        ("00:30 AM", None), ("13:00 PM", None), ("9:5 AM", None), (" 8:30 PM", None), ("", None), (None, None),
    ],
)
def test_parse_clock_time(spark, text, expected):
    got = apply(spark, parse_clock_time, [text])[0]
    if expected is None:
        assert got is None
    else:
        assert got == dt.datetime(1970, 1, 1, *expected)


@pytest.mark.parametrize(
    "arrival, finish, hours",
    [
        ("08:45 AM", "05:15 PM", 8), ("08:00 PM", "04:30 AM", 8), ("09:00 AM", "09:00 AM", 0),
        ("09:00 AM", "08:59 AM", 23), ("11:30 PM", "12:10 AM", 0), (None, "05:00 PM", None), ("bad", "05:00 PM", None),
    ],
)
def test_shift_hours_truncates_and_wraps_midnight(spark, arrival, finish, hours):
    df = spark.createDataFrame([(arrival, finish)], "a string, f string")
    got = df.select(shift_hours(parse_clock_time("a"), parse_clock_time("f")).alias("h")).first().h
    assert got == hours


@pytest.mark.parametrize(
    "duration, worked, clock, expected",
    [
        (7.5, 3.0, 8, 7.5),              # a stated duration wins
        (math.nan, 6.0, 8, 6.0),         # NaN falls back to hours worked
        (None, 6.0, 8, 8.0),             # NULL skips hours worked and takes clock hours
        (math.nan, None, 8, 8.0),        # NaN with NULL hours worked takes clock hours
        (math.nan, math.nan, 8, math.nan),  # NaN with NaN stays NaN
        (None, None, None, None),
    ],
)
def test_resolve_duration(spark, duration, worked, clock, expected):
    df = spark.createDataFrame([(duration, worked, clock)], "d double, w double, c bigint")
    got = df.select(resolve_duration("d", "w", "c").alias("r")).first().r
    assert same(got, expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-06-14", dt.date(2025, 6, 14)), ("2025-6-4", dt.date(2025, 6, 4)), ("2025/06/14", None),
        ("14/06/2025", None), ("2025-06-14 07:00", None), ("2025-02-30", None), ("TBC", None), ("", None),
        (None, None), ("2025", None),
    ],
)
def test_lenient_date(spark, text, expected):
    assert apply(spark, lenient_date, [text])[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("R412.50", 412.5), ('R 1,412.50', 1412.5), ("-R41.25", -41.25), ("(412.50)", 412.5),
        ("R412,50", 41250.0), ("412.50", 412.5), ("R. 412", 0.412), ("N/A", None), ("*", None),
        ("100-", None), ("1.2.3", None), ("", None), (None, None),
    ],
)
def test_clean_currency_ignores_locale(spark, text, expected):
    got = apply(spark, clean_currency, [text])[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_zero_fill(spark):
    got = apply(spark, zero_fill, [None, math.nan, 2.5, math.inf], "v double")
    assert got == [0.0, 0.0, 2.5, math.inf]


def test_role_rate_and_pay_formula(spark):
    rows = [
        ("COUNTER", 10.0, 20.0, 30.0, 40.0, 50.0, 8.0, 5.0, 1.0),
        ("SCANNER", 10.0, 20.0, 30.0, 40.0, 50.0, 8.0, None, None),
        ("AUDITOR", 10.0, 20.0, 30.0, 40.0, 50.0, 1.0, 0.0, 0.0),
        ("CONTROLLER", 10.0, 20.0, 30.0, 40.0, 50.0, 1.0, 0.0, 0.0),
        ("ASS COORD", 10.0, 20.0, 30.0, 40.0, 50.0, 1.0, 0.0, 0.0),
        ("COORD", 10.0, 20.0, 30.0, 40.0, 50.0, 1.0, 0.0, 0.0),
        ("", 10.0, 20.0, 30.0, 40.0, 50.0, 8.0, 5.0, 0.0),
        (None, 10.0, 20.0, 30.0, 40.0, 50.0, 8.0, 0.0, 7.0),
        ("COUNTER", math.nan, 20.0, 30.0, 40.0, 50.0, math.nan, 2.0, 0.0),
    ]
    ddl = ("job_position string, counter_cost_hr double, scanner_cost_hr double, auditor_controller_cost_hr double, "
           "assistant_co_ordinator_co_hr double, co_ordinator_cost_hr double, duration double, bonuses double, "
           "deductions double")
    df = spark.createDataFrame(rows, ddl)
    got = [r.p for r in df.select(pay_formula(role_rate(), "duration", "bonuses", "deductions").alias("p")).collect()]
    assert got == [84.0, 160.0, 30.0, 30.0, 40.0, 50.0, 5.0, -7.0, 2.0]
