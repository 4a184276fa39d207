"""Pricing bookings against their job's rate card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.pricing import RATE_COLUMNS, pay_formula, role_rate
from payrecon.operators.domains import PRICING_COLUMNS, require_columns
from payrecon.operators.joins import NO_HOT_KEYS, HotKeys, join_tables

RATE_CARD_COLUMNS: tuple[str, ...] = ("job_number", "status") + RATE_COLUMNS
RECORDED_AMOUNT_COLUMNS: tuple[str, ...] = ("job_number", "updates_amount", "paysheet_amount", "invoice_number")


def rate_card(financials: DataFrame) -> DataFrame:
    """Each financials row's job, status and five hourly rates."""
    return financials.select(*RATE_CARD_COLUMNS)


def recorded_amounts(financials: DataFrame) -> DataFrame:
    """Each financials row's job, recorded amounts and invoice."""
    return financials.select(*RECORDED_AMOUNT_COLUMNS)


def amount_paid(df: DataFrame) -> DataFrame:
    """Replace ``amount_paid`` by role rate x hours + bonuses - deductions.

    Raises ``ValueError`` naming any missing input column.
    """
    require_columns(df.columns, PRICING_COLUMNS)
    pay = pay_formula(role_rate(F.col("job_position")), F.col("duration"), F.col("bonuses"), F.col("deductions"))
    return df.withColumn("amount_paid", pay)


def price_bookings(clean_bookings: DataFrame, clean_financials: DataFrame,
                   hot_jobs: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Pair each booking with every rate card of its job and price it.

    Bookings without a rate card vanish; k rate cards give k priced copies.
    Rows whose job number is the empty string are dropped after pricing.
    """
    joined = join_tables(clean_bookings, rate_card(clean_financials), "job_number", hot=hot_jobs)
    return amount_paid(joined).where(F.col("job_number") != F.lit(""))
