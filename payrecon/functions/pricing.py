"""The pay formula: role rate times hours plus bonuses minus deductions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon.functions.columns import as_column
from payrecon.functions.parsing import zero_fill

# Which rate-card column prices each job position.  An empty or NULL position
# has no rate and is priced at 0.
ROLE_RATE_COLUMNS: dict[str, str] = {
    "COUNTER": "counter_cost_hr",
    "SCANNER": "scanner_cost_hr",
    "AUDITOR": "auditor_controller_cost_hr",
    "CONTROLLER": "auditor_controller_cost_hr",
    "ASS COORD": "assistant_co_ordinator_co_hr",
    "COORD": "co_ordinator_cost_hr",
}

# The five rate-card columns, in rate-card order.
RATE_COLUMNS: tuple[str, ...] = (
    "counter_cost_hr",
    "scanner_cost_hr",
    "auditor_controller_cost_hr",
    "assistant_co_ordinator_co_hr",
    "co_ordinator_cost_hr",
)


def stated_rate(position="job_position", rates: Mapping[str, str] = ROLE_RATE_COLUMNS) -> Column:
    """The hourly rate as the rate card gives it for the booking's position, NULL without one."""
    pos = as_column(position)
    return F.coalesce(F.lit(None).cast("double"), *[F.when(pos == F.lit(role), F.col(rate)) for role, rate in rates.items()])


def role_rate(position="job_position", rates: Mapping[str, str] = ROLE_RATE_COLUMNS) -> Column:
    """The hourly rate of the booking's position, 0.0 when none applies.

    NULL and NaN rates count as 0.0 as well.
    """
    return zero_fill(stated_rate(position, rates))


def pay_formula(rate, duration, bonuses, deductions) -> Column:
    """``rate * duration + bonuses - deductions`` with NULL and NaN as 0.

    Never NULL, never rounded; may be negative; infinities propagate.
    """
    return (
        zero_fill(rate) * zero_fill(duration)
        + zero_fill(bonuses)
        - zero_fill(deductions)
    )
