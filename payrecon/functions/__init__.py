"""Column-level functions: parsing staging text and pricing shifts."""

from payrecon.functions.parsing import (
    BLANK_PATTERN,
    CLEAN_AMOUNT_PATTERN,
    CLOCK_PATTERN,
    DATE_PATTERN,
    NUMBER_PATTERN,
    blank_to_null,
    clean_currency,
    clock_minutes,
    is_blank,
    lenient_date,
    lenient_double,
    parse_clock_time,
    resolve_duration,
    runs_overnight,
    shift_hours,
    zero_fill,
)
from payrecon.functions.pricing import RATE_COLUMNS, ROLE_RATE_COLUMNS, pay_formula, role_rate

__all__ = [
    "BLANK_PATTERN",
    "CLEAN_AMOUNT_PATTERN",
    "CLOCK_PATTERN",
    "DATE_PATTERN",
    "NUMBER_PATTERN",
    "RATE_COLUMNS",
    "ROLE_RATE_COLUMNS",
    "blank_to_null",
    "clean_currency",
    "clock_minutes",
    "is_blank",
    "lenient_date",
    "lenient_double",
    "parse_clock_time",
    "pay_formula",
    "resolve_duration",
    "role_rate",
    "runs_overnight",
    "shift_hours",
    "zero_fill",
]
