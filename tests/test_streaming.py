"""Streaming jobs: restarts neither skip nor repeat input, and end at the batch result."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from payrecon import jobs
from payrecon.operators.cleaning import clean_financials
from payrecon.operators.domains import DomainViolation
from payrecon.operators.joins import SkewPolicy
from payrecon.sources.paysheets import read_paysheet_stream
from payrecon.streaming import bookings as booking_streams
from payrecon.streaming import paysheets as paysheet_streams
from test_reconciliation import BOOKING_DDL, BOOKINGS, FIN_DDL, FINANCIALS, SHEETS, booking, write_tables


def run(query):
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def financials(spark):
    return clean_financials(spark.createDataFrame(FINANCIALS, FIN_DDL))


def land(spark, rows_, folder):
    spark.createDataFrame(rows_, BOOKING_DDL).write.mode("append").parquet(folder)


@pytest.mark.parametrize("skew", [SkewPolicy(), SkewPolicy(split_rows=1)])
def test_pricing_stream_resumes_after_stop(spark, tmp_path, financials, skew):
    landing, out, progress = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "progress")
    land(spark, BOOKINGS[:3], landing)
    schema = spark.read.parquet(landing).schema

    def once():
        stream = spark.readStream.schema(schema).parquet(landing)
        run(booking_streams.start_booking_pricing(stream, financials, out, progress, available_now=True, skew=skew))

    once()
    assert booking_streams.priced_so_far(spark, out).count() == 3
    land(spark, BOOKINGS[3:], landing)
    once()
    once()  # nothing new: no batch, no repeats
    folder = write_tables(spark, str(tmp_path / "tables"))
    expected = jobs.priced_bookings(spark, folder)
    got = booking_streams.priced_so_far(spark, out)
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())


def test_job_totals_stream_keeps_running_sums(spark, tmp_path, financials):
    landing, out, progress = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "progress")
    schema = spark.createDataFrame([], BOOKING_DDL).schema
    for part in (BOOKINGS[:2], BOOKINGS[2:]):
        land(spark, part, landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        run(booking_streams.start_job_totals(stream, financials, out, progress, available_now=True))
    got = rows(booking_streams.current_job_totals(spark, out), "job_number", "updates_totals")
    assert got == [("STK1", 330.0), ("STK2", 132.0)]


@pytest.mark.parametrize("start", [booking_streams.start_booking_pricing, booking_streams.start_job_totals])
@pytest.mark.parametrize("labels", [("COUNTER", "Maybe"), ("MANAGER", "Booked")])
def test_booking_streams_fail_on_unknown_labels(spark, tmp_path, financials, start, labels):
    landing = str(tmp_path / "landing")
    land(spark, [booking(9, "W1", "STK1", labels[0], booked=labels[1])], landing)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    query = start(stream, financials, str(tmp_path / "out"), str(tmp_path / "progress"), available_now=True)
    with pytest.raises(StreamingQueryException, match="Maybe|MANAGER"):
        run(query)


@pytest.mark.parametrize("start", [booking_streams.start_booking_pricing, booking_streams.start_job_totals])
def test_booking_streams_refuse_unknown_status(spark, tmp_path, financials, start):
    landing = str(tmp_path / "landing")
    land(spark, BOOKINGS, landing)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    with pytest.raises(DomainViolation, match="Lost"):
        start(stream, financials.withColumn("status", F.lit("Lost")), str(tmp_path / "out"), str(tmp_path / "progress"))


def test_paysheet_stream_picks_up_each_file_once(spark, tmp_path):
    incoming, out, progress = tmp_path / "incoming", str(tmp_path / "out"), str(tmp_path / "progress")
    incoming.mkdir()

    def once():
        run(paysheet_streams.start_paysheet_totals(read_paysheet_stream(spark, str(incoming)), out, progress,
                                                   available_now=True))

    (incoming / "f1.csv").write_text(SHEETS[0][2])
    once()
    (incoming / "f2.csv").write_text(SHEETS[1][2])
    once()
    once()
    got = rows(paysheet_streams.appended_rows(spark, out), "file_name", "invoice_number", "stocktake_totals")
    assert got == [("f1.csv", "INV1", 100.0), ("f1.csv", "INV2", 132.0), ("f2.csv", "INV1", 7.0)]


@pytest.mark.parametrize("skew", [SkewPolicy(), SkewPolicy(split_rows=1)])
def test_summary_stream_appends_rows_per_file(spark, tmp_path, skew):
    folder = write_tables(spark, str(tmp_path / "tables"))
    incoming, out = tmp_path / "incoming", str(tmp_path / "out")
    incoming.mkdir()
    for name, _, content in SHEETS:
        (incoming / name).write_text(content)
    job_rows = jobs.job_reconciliation(spark, folder)
    run(paysheet_streams.start_summary_extension(read_paysheet_stream(spark, str(incoming)), job_rows, out,
                                                 str(tmp_path / "progress"), available_now=True, skew=skew))
    got = rows(paysheet_streams.appended_rows(spark, out), "job_number", "stocktake_totals")
    assert got == rows(jobs.stocktake_summary(spark, folder), "job_number", "stocktake_totals")


def test_paysheet_stream_fails_a_file_without_headers(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    (incoming / "bad.csv").write_text("a\nb\nc\nNAME,AMOUNT PAID\nX,1\n")
    query = paysheet_streams.start_paysheet_totals(read_paysheet_stream(spark, str(incoming)), str(tmp_path / "out"),
                                                   str(tmp_path / "progress"), available_now=True)
    with pytest.raises(StreamingQueryException, match="bad.csv lacks INVOICE NO."):
        run(query)
