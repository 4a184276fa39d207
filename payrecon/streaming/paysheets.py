"""Totalling paysheet files as they arrive.

Paysheet files come in one at a time, often weeks after the job.  A file is
complete when it arrives, so its per-invoice totals are final at once: these
jobs total each micro-batch of files on its own, append the result and keep
no streaming state.  Files are picked up by the stream source in arrival
order; the checkpoint folder records which files each batch took, so a
restart neither skips nor repeats a file.

* :func:`start_paysheet_totals` appends each file's invoice totals.
* :func:`start_summary_extension` appends each file's summary rows: its
  invoice totals beside every reconciled job carrying the invoice.

A file lacking the ``INVOICE NO.`` or ``AMOUNT PAID`` header fails the
query before its batch is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrecon.operators.joins import SkewPolicy, find_hot_keys
from payrecon.operators.paysheets import checked_file_totals, validate_headers
from payrecon.plans.reconciliation import stocktake_summary
from payrecon.streaming.sinks import read_appended, write_batch


@contextmanager
def checked_batch_totals(files: DataFrame) -> Iterator[DataFrame]:
    """Per-file invoice totals of a batch of files, after checking their headers.

    The totals are cached within the block and released at its end.
    """
    checked = checked_file_totals(files).persist()
    try:
        validate_headers(checked.where(F.col("missing").isNotNull()).select("file_name", "missing"))
        yield checked.where(F.col("missing").isNull()).select("file_name", "invoice_number", "stocktake_totals")
    finally:
        checked.unpersist()


def _start(files: DataFrame, checkpoint: str, available_now: bool, name: str | None):
    writer = files.select("file_name", "content").writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def start_paysheet_totals(files: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                          name: str | None = None) -> StreamingQuery:
    """Append the invoice totals of every arriving paysheet file.

    ``files`` is a stream of ``(file_name, content)``, such as
    :func:`payrecon.sources.paysheets.read_paysheet_stream` gives.
    """

    def total_batch(batch: DataFrame, batch_id: int) -> None:
        with checked_batch_totals(batch) as totals:
            write_batch(totals, output, batch_id)

    return _start(files, checkpoint, available_now, name).foreachBatch(total_batch).start()


def start_summary_extension(files: DataFrame, job_rows: DataFrame, output: str, checkpoint: str,
                            available_now: bool = False, name: str | None = None,
                            skew: SkewPolicy | None = SkewPolicy()) -> StreamingQuery:
    """Append the reconciliation summary rows of every arriving paysheet file.

    ``job_rows`` are reconciled job rows (see
    :func:`payrecon.plans.reconciliation.job_rows`), computed once from the
    staging tables; materialise them before starting so batches reuse them.
    Invoices with more totals in a batch than ``skew`` allows one task are split.
    """

    def extend(batch: DataFrame, batch_id: int) -> None:
        with checked_batch_totals(batch) as totals:
            hot_invoices = find_hot_keys(totals, "invoice_number", skew)
            write_batch(stocktake_summary(job_rows, totals, hot_invoices), output, batch_id)

    return _start(files, checkpoint, available_now, name).foreachBatch(extend).start()


def appended_rows(spark: SparkSession, output: str) -> DataFrame:
    """Every row a paysheet stream has appended so far."""
    return read_appended(spark, output)
