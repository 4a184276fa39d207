"""Odd paysheet text, reproducible samples, early checks and database options."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payrecon import jobs
from payrecon.operators.domains import DomainViolation, validate_domains
from payrecon.operators.sampling import sample_rows
from payrecon.plans.quality import row_digest
from payrecon.sources.paysheets import csv_cells, split_records
from payrecon.sources.staging import JdbcStaging


def test_stray_quotes_and_carriage_returns_are_data(spark):
    # Deliberately odd CSV text, made up for the test.
    text = 'a,R10 5",c\r\nd,"x, ""y""\nz",f\ng\rh,"open,i\nj,k,l'
    rows = spark.createDataFrame([(text,)], "t string").select(F.explode(split_records(F.col("t"))).alias("r"))
    assert [r[0] for r in rows.select(csv_cells(F.col("r"))).collect()] == [
        ["a", 'R10 5"', "c"], ["d", 'x, "y"\nz', "f"], ["g\rh", '"open', "i"], ["j", "k", "l"]]


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 1000).alias("a"), F.lit(None).cast("string").alias("b"))
    drawn = [Counter(sample_rows(df.repartition(n), 100, 3).collect()) for n in (1, 7)]
    assert drawn[0] == drawn[1] and sum(drawn[0].values()) == 100
    assert sample_rows(df.limit(3), 100).count() == 3


def test_digest_tells_microseconds_apart(spark):
    times = [(dt.datetime(2025, 1, 1, 0, 0, 0, 1),), (dt.datetime(2025, 1, 1, 0, 0, 0, 2),)]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(times, f"t {kind}")
        assert df.select(row_digest(df)).distinct().count() == 2


def _copy(spark, folder, out, change):
    for name in ("staging_booking_tb", "staging_financials_tb", "staging_jobs_tb", "staging_stocktaker_tb", "paysheet_files"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        change(name, table).write.parquet(f"{out}/{name}.parquet")


def test_missing_columns_are_named_together(spark, small_tables, tmp_path):
    _copy(spark, small_tables, tmp_path, lambda _, t: t.drop("duration", "scanner_cost_hr"))
    with pytest.raises(ValueError, match="duration, scanner_cost_hr"):
        jobs.priced_bookings(spark, str(tmp_path))


@pytest.mark.parametrize("job", [jobs.priced_bookings, jobs.job_pay_totals, jobs.stocktake_summary, jobs.booking_detail])
def test_unknown_positions_fail_before_pricing(spark, small_tables, tmp_path, job):
    _copy(spark, small_tables, tmp_path, lambda name, t: t.withColumn("job_position", F.lit("MANAGER")) if "booking" in name else t)
    with pytest.raises(DomainViolation, match="MANAGER"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("low, high", [(1, 9), (dt.date(2025, 1, 1), dt.date(2025, 2, 1)), (dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 2, 1))])
def test_database_slices_take_text_bounds(low, high):
    class Reader:
        """Stands in for Spark's reader and keeps the options it is given."""

        read = property(lambda self: self)
        jdbc = lambda self, *args, **kwargs: self
        first = lambda self: {"lo": low, "hi": high}
        format = lambda self, name: self
        load = lambda self: self.given

        def options(self, **given):
            self.given = given
            return self

    given = JdbcStaging("jdbc:x", partition_columns={"t": "c"}).read(Reader(), "t")
    assert (given["lowerBound"], given["upperBound"], given["partitionColumn"]) == (str(low), str(high), "c")


def test_wrong_labels_are_counted_without_gathering_them_in_one_task(spark, monkeypatch):
    found = spark.range(1, 501).selectExpr("'t' AS table_name", "'c' AS column_name", "concat('v', id) AS value", "id AS rows")
    plans, collect = [], type(found).collect
    monkeypatch.setattr(type(found), "collect", lambda df: plans.append(df._jdf.queryExecution().toString()) or collect(df))
    with pytest.raises(DomainViolation, match=r"^500 values .*: t\.c='v500' \(500 rows\); .*'v481' \(481 rows\)$"):
        validate_domains(found)
    assert plans and not any("Window" in plan or "SinglePartition" in plan for plan in plans)
