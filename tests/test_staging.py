"""Reading staging tables as stored, and typing chosen columns on request."""

from __future__ import annotations

import pytest

from payrecon.sources import staging
from payrecon.sources.staging import (
    JdbcStaging,
    StagingReadError,
    read_staging_table,
    spread_narrow_scan,
    with_schema_overrides,
)


def test_missing_table_is_named(spark, tmp_path):
    with pytest.raises(StagingReadError, match="staging_jobs_tb"):
        read_staging_table(spark, "staging_jobs_tb", str(tmp_path))


def test_table_is_read_as_stored(spark, small_tables):
    df = read_staging_table(spark, "staging_booking_tb", small_tables)
    raw = spark.read.parquet(f"{small_tables}/staging_booking_tb.parquet")
    assert df.schema == raw.schema
    assert df.count() == raw.count()


def test_schema_overrides_cast_named_columns(spark):
    df = spark.createDataFrame([("12", "x", "2025-01-02")], "a string, b string, d string")
    typed = with_schema_overrides(df, {"a": "int", "d": "date"})
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "string", "date"]
    with pytest.raises(ValueError, match="zz"):
        with_schema_overrides(df, {"zz": "int"})


def test_jdbc_options_carry_overrides_and_fetch_size():
    src = JdbcStaging("jdbc:postgresql://db/x", {"user": "u"},
                      schema_overrides={"staging_booking_tb": {"id": "BIGINT", "job_number": "STRING"}})
    props = src._props("staging_booking_tb")
    assert props["customSchema"] == "id BIGINT, job_number STRING"
    assert props["user"] == "u" and props["fetchsize"] == "10000"
    assert "customSchema" not in src._props("staging_jobs_tb")


def test_only_tables_of_few_tasks_are_spread(spark, monkeypatch):
    tasks = lambda n: spread_narrow_scan(spark.range(0, 100, 1, n)).rdd.getNumPartitions()
    assert tasks(1) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(staging, "ENOUGH_TASKS", 2)
    assert (tasks(1), tasks(2), tasks(3)) == (2, 2, 3)
