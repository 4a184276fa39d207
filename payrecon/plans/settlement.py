"""Settling accounts: what was earned against what was paid, each counted once.

Financials rows, repeated bookings and paysheets sent twice all multiply amounts in the
reconciliation outputs.  Here every booking counts once and every paysheet once, so both
sides add up to what was really earned and paid:

* :func:`match_payments` finds the paysheet line that pays each booking;
* :func:`settle_jobs` divides what an invoice was paid among its jobs;
* :func:`worker_statements` gives each worker's balance after each day.

Amounts are in cents: rounded to two places, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, SkewPolicy, find_hot_keys, join_tables

MATCH_COLUMNS: tuple[str, ...] = ("student_number", "invoice_number", "amount", "id", "file_name", "record")
#: What a booking and the payment for it have in common.
_MATCHED_BY: tuple[str, ...] = ("student_number", "invoice_number", "amount")
#: Bookings ranked by one task: those of one key whose ids lie in a range of this width.
IDS_PER_BLOCK = 1_000_000


def in_cents(amount: Column) -> Column:
    """The amount rounded to cents; null if that is null, infinite, not a number or zero."""
    cents = F.round(amount, 2)
    return F.when((F.abs(cents) < float("inf")) & (cents != 0), cents)


def earned_once(priced: DataFrame) -> DataFrame:
    """Each priced booking once: ``id``, ``student_number``, ``job_number`` and ``amount``.

    A booking priced by several rate cards counts with its highest finite pay.  Bookings
    without a pay in cents are left out.
    """
    finite = F.when(F.abs("amount_paid") < float("inf"), F.col("amount_paid"))
    once = priced.groupBy("id", "student_number", "job_number").agg(in_cents(F.max(finite)).alias("amount"))
    return once.where("amount IS NOT NULL")


def paid_once(lines: DataFrame) -> DataFrame:
    """Each payment once: ``student_number``, ``invoice_number``, ``amount``, ``file_name``, ``record``, ``received_at``.

    ``lines`` also have the ``digest`` of their file's text.  Files of equal content hold
    the same records, so each record is taken from the copy received first.
    """
    kept = lines.select("digest", "record", "received_at", "file_name", "student_number", "invoice_number",
                        in_cents(F.col("amount_paid")).alias("amount")).where("amount IS NOT NULL")
    rest = F.struct("received_at", "file_name", "student_number", "invoice_number", "amount")
    first = kept.groupBy("digest", "record").agg(F.min(rest).alias("first"))
    return first.select("first.student_number", "first.invoice_number", "first.amount", "first.file_name", "record", "first.received_at")


def job_invoice(financials: DataFrame) -> DataFrame:
    """Each job with its least non-empty invoice number, null if it has none."""
    invoice = F.min(F.when(F.col("invoice_number") != "", F.col("invoice_number")))
    return financials.where("job_number <> ''").groupBy("job_number").agg(invoice.alias("invoice_number"))


def _ranked(rows: DataFrame, block: Column, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` among those matched by the same values.

    ``block`` rises with ``order``.  Rows are ranked within their block and the rows of earlier
    blocks are added, so values that very many rows share are ranked by many tasks.
    """
    rows = rows.withColumn("block", block)
    key = [*_MATCHED_BY, "block"]
    before = Window.partitionBy(*_MATCHED_BY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*key).agg(F.count("*").alias("size"))
    earlier = sizes.select(*key, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    within = rows.withColumn("within", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return within.join(earlier, key).withColumn("rank", F.col("within") + F.col("earlier")).drop("block", "within", "earlier")


def match_payments(earned: DataFrame, paid: DataFrame, financials: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Bookings beside the payment for them, then unpaid bookings and unexplained payments.

    Worker, invoice and amount must be equal.  Among several, the first booking by id goes
    with the first payment by file and record, and so on, so none is used twice.
    ``earned`` and ``paid`` are read more than once and should be stored.
    """
    bookings = join_tables(earned, job_invoice(financials), "job_number", how="left", hot=hot_jobs).select(*_MATCHED_BY, "id")
    payments = paid.select(*_MATCHED_BY, "file_name", "record")
    named = F.coalesce((F.col("student_number") != "") & (F.col("invoice_number") != ""), F.lit(False))
    pairs = _ranked(bookings.where(named), F.floor(F.col("id") / IDS_PER_BLOCK), "id").join(
        _ranked(payments.where(named), F.col("file_name"), "record"), [*_MATCHED_BY, "rank"], "full")
    unnamed = bookings.where(~named).unionByName(payments.where(~named), allowMissingColumns=True)
    return pairs.select(*MATCH_COLUMNS).unionByName(unnamed.select(*MATCH_COLUMNS))


def settle_jobs(earned: DataFrame, paid: DataFrame, financials: DataFrame, skew: SkewPolicy | None = SkewPolicy()) -> DataFrame:
    """Each job's computed pay beside its share of what its invoice was paid.

    Jobs on one invoice share its payments in proportion to their computed pay, a negative one
    counting as zero, or equally when none has any.  Payments for invoices without a job have
    rows of their own, so both columns add up to all that was earned and paid.
    """
    per_job = earned.groupBy("job_number").agg(F.sum("amount").alias("computed"))
    jobs = job_invoice(financials).join(per_job, "job_number", "left") \
        .select("job_number", "invoice_number", F.coalesce("computed", F.lit(0.0)).alias("computed"))
    weight = F.greatest("computed", F.lit(0.0))
    invoices = jobs.where("invoice_number IS NOT NULL").groupBy("invoice_number").agg(
        F.sum(weight).alias("weights"), F.count("*").alias("jobs"))
    received = paid.groupBy("invoice_number").agg(F.sum("amount").alias("received"))
    shared = join_tables(jobs, invoices.join(received, "invoice_number"), "invoice_number", how="left",
                         hot=find_hot_keys(jobs, "invoice_number", skew))
    share = F.when(F.col("weights") > 0, weight / F.col("weights")).otherwise(1 / F.col("jobs"))
    settled = shared.select("job_number", "invoice_number", "computed",
                            F.coalesce(F.col("received") * share, F.lit(0.0)).alias("paid"))
    unexplained = received.join(invoices, "invoice_number", "left_anti").select(
        F.lit(None).cast("string").alias("job_number"), "invoice_number", F.lit(0.0).alias("computed"), F.col("received").alias("paid"))
    return settled.unionByName(unexplained)


def worker_statements(earned: DataFrame, paid: DataFrame, clean_jobs: DataFrame, hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Per worker and day the pay earned, the payments and the balance still owed.

    Pay counts on the earliest date of its job, payments on the day their paysheet arrived.
    Bookings on jobs without a date come first, on a null day.  Entries without a worker
    are left out.
    """
    dates = clean_jobs.where("job_number IS NOT NULL").groupBy("job_number").agg(F.min("date_of_job").alias("day"))
    named = "student_number <> ''"
    entries = join_tables(earned.where(named), dates, "job_number", how="left", hot=hot_jobs).select(
        "student_number", "day", F.col("amount").alias("earned"), F.lit(0.0).alias("paid"))
    entries = entries.unionByName(paid.where(named).select(
        "student_number", F.to_date("received_at").alias("day"), F.lit(0.0).alias("earned"), F.col("amount").alias("paid")))
    days = entries.groupBy("student_number", "day").agg(F.sum("earned").alias("earned"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("student_number").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("earned") - F.col("paid")).over(so_far)
    return days.select("student_number", "day", *[F.round(c, 2).alias(name) for c, name in (
        (F.col("earned"), "earned"), (F.col("paid"), "paid"), (balance, "balance"))])
