"""Reports on when workers were at work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.parsing import clock_of
from payrecon.functions.pricing import role_rate
from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, SkewPolicy, find_hot_keys, join_tables
from payrecon.sources.sinks import materialize

_MIDNIGHT = dt.datetime(1970, 1, 1)


def shifts(clean_bookings: DataFrame, clean_jobs: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """When each booking's worker was at work: ``starts_at`` and ``ends_at``.

    One row per booking and date of its job.  Bookings without a worker, a date or one of the
    times have no shift, nor have those whose times are equal.  A shift that finishes
    earlier in the day than it starts ends on the next day.
    """
    timed = clean_bookings.where("student_number <> '' AND arrival_time <> finish_time").select(
        "id", "student_number", "job_number", "arrival_time", "finish_time").distinct()
    dates = clean_jobs.where("date_of_job IS NOT NULL").select("job_number", "date_of_job").distinct()
    day = F.col("date_of_job").cast("timestamp_ntz")
    at = lambda name: day + (F.col(name) - F.lit(_MIDNIGHT).cast("timestamp_ntz"))
    next_day = F.when(F.col("finish_time") < F.col("arrival_time"), F.expr("INTERVAL 1 DAY")).otherwise(F.expr("INTERVAL 0 DAY"))
    return join_tables(timed, dates, "job_number", hot=hot_jobs).select(
        "id", "student_number", "job_number", at("arrival_time").alias("starts_at"), (at("finish_time") + next_day).alias("ends_at"))


def overlapping_shifts(all_shifts: DataFrame, skew: SkewPolicy | None = SkewPolicy()) -> DataFrame:
    """Pairs of shifts that one worker has on different jobs at the same time.

    Of two overlapping shifts, one is under way on the day the other starts.  So each shift
    is looked up among those its worker has under way that day, never among all of them,
    and each pair is met once.  Shifts that only touch do not overlap.
    """
    stored = materialize(all_shifts)
    slot = lambda day: F.struct("student_number", day.alias("day")).alias("slot")
    later = stored.select("*", slot(F.to_date("starts_at")))
    days = F.sequence(F.to_date("starts_at"), F.to_date(F.col("ends_at") - F.expr("INTERVAL 1 SECOND")))
    under_way = stored.withColumn("on", F.explode(days)).select(
        slot(F.col("on")), *[F.col(c).alias(f"first_{c}") for c in ("id", "job_number", "starts_at", "ends_at")])
    met = join_tables(later, under_way, "slot", hot=find_hot_keys(later, "slot", skew)).where(
        (F.col("job_number") != F.col("first_job_number")) & (F.col("starts_at") < F.col("first_ends_at"))
        & (F.struct("first_starts_at", "first_id") < F.struct("starts_at", "id")))
    low = F.col("id") < F.col("first_id")
    pick = lambda name, smaller: F.when(low == F.lit(smaller), F.col(name)).otherwise(F.col(f"first_{name}"))
    return met.select(
        "student_number", pick("id", True).alias("id"), pick("job_number", True).alias("job_number"),
        pick("id", False).alias("other_id"), pick("job_number", False).alias("other_job_number"),
        F.col("starts_at").alias("overlap_from"), F.least("ends_at", "first_ends_at").alias("overlap_to"))


def hours_beyond_clock(priced: DataFrame) -> DataFrame:
    """Bookings paid for more hours than lie between arrival and finish, and what the excess costs.

    Each booking counts once, at the highest rate that its job's financials give for its role.
    """
    minutes = F.pmod(clock_of("finish_time") - clock_of("arrival_time"), F.lit(24 * 60))
    timed = priced.select("id", "student_number", "job_number", "job_position", "duration", (minutes / 60).alias("clock_time"), role_rate().alias("rate"))
    beyond = timed.where((F.col("duration") > F.col("clock_time")) & (F.col("duration") < float("inf")))
    once = beyond.groupBy("id", "student_number", "job_number", "job_position", "duration", "clock_time").agg(F.max("rate").alias("rate"))
    excess = F.col("duration") - F.col("clock_time")
    return once.select("id", "student_number", "job_number", "job_position", "duration", "clock_time",
                       excess.alias("excess"), (excess * F.col("rate")).alias("excess_pay"))
