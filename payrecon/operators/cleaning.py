"""Cleaning the staging tables: text in, typed columns out.

Each function keeps one row per input row, repeats included, and the input
column order; columns it does not parse pass through untouched, so extra
staging columns reach the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.functions.parsing import (
    blank_to_null,
    lenient_date,
    lenient_double,
    parse_clock_time,
    resolve_duration,
    shift_hours,
)
from payrecon.functions.pricing import RATE_COLUMNS

# Booking columns holding clock times and numbers.
BOOKING_TIME_COLUMNS: tuple[str, ...] = ("arrival_time", "finish_time", "departure_time")
BOOKING_NUMBER_COLUMNS: tuple[str, ...] = ("amount_paid", "duration", "hours_worked", "bonuses", "deductions")

# Financials columns holding rates and recorded amounts.
FINANCIAL_NUMBER_COLUMNS: tuple[str, ...] = RATE_COLUMNS + ("updates_amount", "paysheet_amount")


def _parse_time(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.col(name).cast("timestamp_ntz")
    return parse_clock_time(F.col(name))


def _parse_number(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType):
        return F.col(name).cast("double")
    return lenient_double(F.col(name))


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Parse clock times and numbers and settle each booking's hours.

    Clock times become times on 1970-01-01; ``amount_paid``, ``duration``,
    ``hours_worked``, ``bonuses`` and ``deductions`` become doubles; then
    ``duration`` is replaced by the stated duration, hours worked when the
    stated duration is NaN, or whole clock hours from arrival to finish.
    """
    parsed = {c: _parse_time(bookings, c) for c in BOOKING_TIME_COLUMNS if c in bookings.columns}
    parsed.update({c: _parse_number(bookings, c) for c in BOOKING_NUMBER_COLUMNS if c in bookings.columns})
    typed = bookings.withColumns(parsed)
    hours = shift_hours(F.col("arrival_time"), F.col("finish_time"))
    return typed.withColumn("duration", resolve_duration(F.col("duration"), F.col("hours_worked"), hours))


def clean_financials(financials: DataFrame) -> DataFrame:
    """Parse the five hourly rates and the two recorded amounts into doubles.

    White-space-only text is NULL; other text is parsed untrimmed, so padded
    numbers, currency symbols and decimal commas are NULL while ``NaN`` is NaN.
    """
    exprs = {}
    for c in FINANCIAL_NUMBER_COLUMNS:
        if c not in financials.columns:
            continue
        if isinstance(financials.schema[c].dataType, T.NumericType):
            exprs[c] = F.col(c).cast("double")
        else:
            exprs[c] = lenient_double(blank_to_null(F.col(c)))
    return financials.withColumns(exprs)


def clean_job_date(df: DataFrame, name: str = "date_of_job"):
    """The job date column as a date, whatever type it is stored as."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return lenient_date(F.col(name))


def clean_jobs(jobs: DataFrame) -> DataFrame:
    """Turn ``date_of_job`` text of the form ``yyyy-M-d`` into a date."""
    return jobs.withColumn("date_of_job", clean_job_date(jobs))
