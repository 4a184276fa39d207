"""Paysheet records, payments, per-file invoice totals and quarantine.

A paysheet file has a preamble, a header record naming its columns in any
order, and data records.  Cells are picked by header name in each file, so
files with reordered or extra columns are read alike.  Every step is a
Spark expression on the file row, followed by an explode, so no file ever
leaves its task and no Python runs per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.parsing import clean_currency
from payrecon.sources.paysheets import DEFAULT_PREAMBLE_RECORDS, csv_cells, header_record, split_records

INVOICE_HEADER = "INVOICE NO."
AMOUNT_HEADER = "AMOUNT PAID"
WORKER_HEADER = "STUDENT NO."
HOURS_HEADER = "HOURS"
#: Headers without which no payment can be read.
PAYMENT_HEADERS: tuple[str, ...] = (INVOICE_HEADER, AMOUNT_HEADER)
#: Further raw cells that tell who a payment went to and for how long.
WORKER_CELLS: dict[str, str] = {"student_number": WORKER_HEADER, "hours": HOURS_HEADER}


class PaysheetHeaderError(ValueError):
    """A paysheet file lacks a header the reconciliation needs."""


def header_problems(files: DataFrame, preamble: int = DEFAULT_PREAMBLE_RECORDS,
                    headers: Sequence[str] = PAYMENT_HEADERS) -> DataFrame:
    """Files whose header record lacks one of ``headers``.

    ``missing`` lists the missing names in that order, comma separated.
    """
    cells = csv_cells(header_record(F.col("content"), preamble))
    missing = F.filter(F.array(*map(F.lit, headers)), lambda name: ~F.coalesce(F.array_contains(cells, name), F.lit(False)))
    return files.select("file_name", F.array_join(missing, ", ").alias("missing")).where(F.col("missing") != F.lit(""))


def validate_headers(problems: DataFrame, sample: int = 20) -> None:
    """Raise :class:`PaysheetHeaderError` if any file lacks a needed header."""
    rows = problems.orderBy("file_name").limit(sample).collect()
    if rows:
        listed = "; ".join(f"{r['file_name']} lacks {r['missing']}" for r in rows)
        raise PaysheetHeaderError(f"Paysheet files without the needed headers: {listed}")


def data_records(files: DataFrame, preamble: int = DEFAULT_PREAMBLE_RECORDS, cells: Mapping[str, str] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Every data record of every file with its raw invoice and amount cells.

    Columns: ``file_name``, ``record`` (1 for the first data record),
    ``invoice_number``, ``amount_text``, ``invoice_pos``, ``amount_pos``, then
    one column for each of ``cells`` (name to header) and the columns ``keep`` of the file.
    A file lacking a header gives NULL cells for it; callers validate first.
    """
    more = dict(cells or {})
    records = split_records(F.col("content"))
    header = F.get(records, preamble)
    head_cells = F.when(header.isNotNull(), csv_cells(header))
    per_file = files.select(
        "file_name",
        F.slice(records, preamble + 2, F.greatest(F.size(records) - preamble - 1, F.lit(0))).alias("data"),
        F.coalesce(F.array_position(head_cells, INVOICE_HEADER), F.lit(0)).cast("int").alias("invoice_pos"),
        F.coalesce(F.array_position(head_cells, AMOUNT_HEADER), F.lit(0)).cast("int").alias("amount_pos"),
        F.array(*[F.coalesce(F.array_position(head_cells, header), F.lit(0)).cast("int") for header in more.values()]).alias("places"),
        *keep,
    )
    exploded = per_file.select(
        "file_name", "invoice_pos", "amount_pos", "places", *keep,
        F.posexplode("data").alias("pos", "text"),
    )
    found = csv_cells(F.col("text"))
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("record"),
        F.get(found, F.col("invoice_pos") - 1).alias("invoice_number"),
        F.get(found, F.col("amount_pos") - 1).alias("amount_text"),
        "invoice_pos",
        "amount_pos",
        *[F.get(found, F.col("places")[i] - 1).alias(name) for i, name in enumerate(more)],
        *keep,
    )


def payments(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kept payment lines with their cleaned amount and the columns ``keep``.

    Records whose amount is NULL or exactly ``*``, or whose invoice is NULL,
    are dropped.  ``amount_paid`` is the amount with every character except
    digits, point and minus deleted, parsed as a plain decimal, else NULL.
    """
    kept = records.where(
        F.col("amount_text").isNotNull()
        & (F.col("amount_text") != F.lit("*"))
        & F.col("invoice_number").isNotNull()
    )
    return kept.select(
        "file_name", "record", "invoice_number", "amount_text",
        clean_currency(F.col("amount_text")).alias("amount_paid"), *keep,
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Data records that give no usable amount, with the first reason that applies."""
    amount = clean_currency(F.col("amount_text"))
    reason = (
        F.when(F.col("invoice_number").isNull(), F.lit("no invoice"))
        .when(F.col("amount_text").isNull(), F.lit("no amount"))
        .when(F.col("amount_text") == F.lit("*"), F.lit("star"))
        .when(amount.isNull(), F.lit("unparseable"))
    )
    return (
        records.select("file_name", "record", "invoice_number", "amount_text", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def file_invoice_totals(kept_payments: DataFrame) -> DataFrame:
    """Sum each invoice's amounts within each file.

    NULL amounts are ignored; a group whose amounts are all NULL totals 0.0.
    Files are never merged, so an invoice in two files has two rows.
    """
    return kept_payments.groupBy("file_name", "invoice_number").agg(
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("stocktake_totals")
    )


def union_file_totals(*totals: DataFrame) -> DataFrame:
    """Stack per-file invoice totals computed separately (UNION ALL, no re-aggregation)."""
    if not totals:
        raise ValueError("No paysheet totals to combine")
    out = totals[0]
    for part in totals[1:]:
        out = out.unionByName(part)
    return out


def invoice_totals(file_totals: DataFrame) -> DataFrame:
    """Each invoice across all files: how many files hold it and their sum."""
    return file_totals.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("stocktake_totals").alias("paid"),
    )


def checked_file_totals(files: DataFrame, preamble: int = DEFAULT_PREAMBLE_RECORDS) -> DataFrame:
    """Per-file invoice totals and header problems from one reading of the files.

    Rows with a NULL ``missing`` are totals as in :func:`file_invoice_totals`;
    a file lacking a needed header gives one row naming what it lacks in
    ``missing`` and no totals.  The result is small (files x invoices), so a
    caller can materialise it once, validate it, then use the totals.
    """
    records = split_records(F.col("content"))
    header = F.get(records, preamble)
    head_cells = F.when(header.isNotNull(), csv_cells(header))
    per_file = files.select(
        "file_name",
        F.slice(records, preamble + 2, F.greatest(F.size(records) - preamble - 1, F.lit(0))).alias("data"),
        F.coalesce(F.array_position(head_cells, INVOICE_HEADER), F.lit(0)).cast("int").alias("invoice_pos"),
        F.coalesce(F.array_position(head_cells, AMOUNT_HEADER), F.lit(0)).cast("int").alias("amount_pos"),
    )
    missing = F.concat_ws(
        ", ",
        F.when(F.col("invoice_pos") == 0, F.lit(INVOICE_HEADER)),
        F.when(F.col("amount_pos") == 0, F.lit(AMOUNT_HEADER)),
    )
    flagged = per_file.select(
        "file_name", "invoice_pos", "amount_pos",
        F.when(missing != F.lit(""), missing).alias("missing"),
        F.explode_outer("data").alias("text"),
    )
    ok = F.col("missing").isNull()
    cells = csv_cells(F.col("text"))
    recs = flagged.select(
        "file_name",
        "missing",
        F.when(ok, F.get(cells, F.col("invoice_pos") - 1)).alias("invoice_number"),
        F.when(ok, F.get(cells, F.col("amount_pos") - 1)).alias("amount_text"),
    )
    kept = recs.where(
        ~ok
        | (F.col("amount_text").isNotNull() & (F.col("amount_text") != F.lit("*")) & F.col("invoice_number").isNotNull())
    )
    return kept.groupBy("file_name", "invoice_number", "missing").agg(
        F.when(F.col("missing").isNull(),
               F.coalesce(F.sum(clean_currency(F.col("amount_text"))), F.lit(0.0))).alias("stocktake_totals")
    ).select("file_name", "invoice_number", "stocktake_totals", "missing")
