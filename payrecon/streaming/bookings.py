"""Pricing bookings as they land in staging.

Bookings reach staging continuously, some of them months after their job.
These jobs read the landing rows as a stream and the financials as a table,
so every arriving booking is priced like a batch booking; nothing is
watermarked or dropped as late, because a late booking is still owed.

* :func:`start_booking_pricing` appends priced rows, one folder per
  micro-batch, after checking each batch's labels.
* :func:`start_job_totals` keeps each job's running pay total in Spark's
  state store and appends the totals a batch changed.

Progress lives in the checkpoint folder, so a restarted query resumes at
the first unfinished batch and replays it into the same output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrecon.operators.cleaning import clean_bookings
from payrecon.operators.domains import BOOKING_DOMAINS, FINANCIAL_DOMAINS, domain_violations, validate_domains
from payrecon.operators.joins import SkewPolicy, find_hot_keys
from payrecon.operators.pricing import price_bookings
from payrecon.streaming.sinks import read_appended, read_latest, write_batch


def _start(stream: DataFrame, checkpoint: str, available_now: bool, name: str | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def _check_status(clean_financials: DataFrame) -> None:
    validate_domains(domain_violations("staging_financials_tb", clean_financials, FINANCIAL_DOMAINS))


def _with_known_labels(bookings: DataFrame) -> DataFrame:
    """``bookings``, failing on a label outside its domain.

    The check is part of ``job_position``, which every price depends on, so it
    always runs.
    """
    failure = F.lit("Bookings hold a value outside its closed domain:")
    known = F.lit(True)
    for column, values in BOOKING_DOMAINS.items():
        known = known & (F.col(column).isNull() | F.col(column).isin(list(values)))
        failure = F.concat(failure, F.lit(f" {column}="), F.coalesce(column, F.lit("NULL")))
    return bookings.withColumn("job_position", F.when(known, F.col("job_position")).otherwise(F.raise_error(failure)))


def start_booking_pricing(bookings: DataFrame, clean_financials: DataFrame, output: str, checkpoint: str,
                          available_now: bool = False, name: str | None = None,
                          bookings_table: str = "staging_booking_tb",
                          skew: SkewPolicy | None = SkewPolicy()) -> StreamingQuery:
    """Price a stream of raw staging bookings against cleaned financials.

    An unknown ``status`` in the financials fails the call.
    Each micro-batch is checked first: a ``booked`` or ``job_position``
    value outside its domain fails the query before the batch is written.
    The batch is then cleaned, paired with every rate card of its job and
    priced exactly as :func:`payrecon.operators.pricing.price_bookings`
    does, and written to its own folder under ``output``.  Jobs that hold more
    of a batch's bookings than ``skew`` allows one task are split, as a first
    batch may bring years of them.
    """

    def price_batch(batch: DataFrame, batch_id: int) -> None:
        # Checks read a few short columns; keeping whole bookings would fill the memory that pricing needs.
        keys = batch.select("job_number", *BOOKING_DOMAINS).persist()
        try:
            validate_domains(domain_violations(bookings_table, keys, BOOKING_DOMAINS))
            hot_jobs = find_hot_keys(keys, "job_number", skew)
        finally:
            keys.unpersist()
        write_batch(price_bookings(clean_bookings(batch), clean_financials, hot_jobs), output, batch_id)

    _check_status(clean_financials)
    return _start(bookings, checkpoint, available_now, name).foreachBatch(price_batch).start()


def start_job_totals(bookings: DataFrame, clean_financials: DataFrame, output: str, checkpoint: str,
                     available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Keep each job's computed pay total current as bookings arrive.

    The running sums are streaming state, saved with every batch in the
    checkpoint folder; in update mode each batch appends the new totals of
    the jobs it touched.  :func:`current_job_totals` reads the latest total
    of every job.  Labels outside their domains fail the call or the query, as
    in :func:`start_booking_pricing`.
    """
    _check_status(clean_financials)
    priced = price_bookings(clean_bookings(_with_known_labels(bookings)), clean_financials)
    totals = priced.groupBy("job_number").agg(F.sum("amount_paid").alias("updates_totals"))
    writer = _start(totals, checkpoint, available_now, name).outputMode("update")
    return writer.foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id)).start()


def priced_so_far(spark: SparkSession, output: str) -> DataFrame:
    """Every booking priced by :func:`start_booking_pricing` so far."""
    return read_appended(spark, output)


def current_job_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest total of every job written by :func:`start_job_totals`."""
    return read_latest(spark, output, "job_number")
