"""Closed value domains and required columns.

``booked``, ``job_position`` and ``status`` may only hold a fixed set of
labels (NULL passes).  Any other value must stop the pricing job before it
writes anything.  The check is a separate aggregate rather than an inline
``raise_error`` so the optimizer cannot prune it away, and it reads only the
three label columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.pricing import RATE_COLUMNS

# Allowed booking states.
BOOKED_VALUES: tuple[str, ...] = ("To Be Booked", "Replaced", "Booked", "DP", "Replacing")

# Allowed job positions; the empty string is allowed.
JOB_POSITION_VALUES: tuple[str, ...] = ("", "COUNTER", "SCANNER", "AUDITOR", "CONTROLLER", "ASS COORD", "COORD")

# Allowed financial statuses of a job.
STATUS_VALUES: tuple[str, ...] = ("Planning", "Cancelled", "Payment Received", "Invoiced")

BOOKING_DOMAINS: dict[str, tuple[str, ...]] = {"booked": BOOKED_VALUES, "job_position": JOB_POSITION_VALUES}
FINANCIAL_DOMAINS: dict[str, tuple[str, ...]] = {"status": STATUS_VALUES}

# Columns the pricing step cannot work without.
PRICING_COLUMNS: tuple[str, ...] = ("job_position", "duration", "bonuses", "deductions") + RATE_COLUMNS


class DomainViolation(ValueError):
    """A label column holds a value outside its domain."""


def require_columns(present: Iterable[str], columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every column of ``columns`` that is not ``present``."""
    missing = sorted(set(columns) - set(present))
    if missing:
        raise ValueError(f"Bookings cannot be priced without the columns {', '.join(missing)}")


def domain_violations(table_name: str, df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column and offending value with the number of rows holding it.

    Exact text: case and spaces matter.  NULL passes.  All columns are
    checked in one pass; values are counted map-side before the shuffle.
    """
    checks = [
        F.when(~F.col(c).isin(list(values)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, values in domains.items()
    ]
    return (
        df.select(F.explode(F.array(*checks)).alias("bad"))
        .where(F.col("bad").isNotNull())
        .groupBy(F.col("bad.column_name").alias("column_name"), F.col("bad.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")
    )


def staging_domain_violations(bookings: DataFrame, financials: DataFrame,
                              bookings_name: str = "staging_booking_tb",
                              financials_name: str = "staging_financials_tb") -> DataFrame:
    """Violations of the booking and financials domains, as one table."""
    return domain_violations(bookings_name, bookings, BOOKING_DOMAINS).unionByName(
        domain_violations(financials_name, financials, FINANCIAL_DOMAINS)
    )


def validate_domains(violations: DataFrame, sample: int = 20) -> None:
    """Raise :class:`DomainViolation` if ``violations`` has any row."""
    rows = violations.orderBy(F.desc("rows")).limit(sample).collect()
    if rows:
        listed = "; ".join(f"{r['table_name']}.{r['column_name']}={r['value']!r} ({r['rows']} rows)" for r in rows)
        raise DomainViolation(f"{violations.count()} values outside their closed domains, the most frequent: {listed}")
