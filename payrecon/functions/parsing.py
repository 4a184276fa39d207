"""Column expressions that turn staging text into typed values.

Every function takes and returns a ``Column`` built from native Spark
expressions, so the work stays inside whole-stage code generation and the
parsing rules are identical wherever they are used (batch, streaming, data
quality reports).  None of them depends on session settings such as ANSI mode
or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon.functions.columns import as_column

# A number is the whole, untrimmed text: an optional sign, digits with an
# optional point and fraction or a point and digits, an optional exponent; or
# inf, infinity or nan in any case.  Java regex syntax.
NUMBER_PATTERN = r"(?i)\A[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan)\z"

# Empty text or text made only of white space, Unicode spaces included.
BLANK_PATTERN = r"(?U)\A\s*\z"

# A clock time: hour 1-12 with an optional leading zero, a colon, a two-digit
# minute, one space and AM or PM in any case.
CLOCK_PATTERN = r"(?i)\A(0?[1-9]|1[0-2]):([0-5][0-9]) ([AP]M)\z"

# An ISO-like calendar date: four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
DATE_FORMAT = "yyyy-M-d"

# Characters that survive currency cleaning: digits, the point and the minus.
CURRENCY_DROP_PATTERN = r"[^0-9.\-]"

# What is left after currency cleaning must be a plain decimal number.
CLEAN_AMOUNT_PATTERN = r"\A-?(?:\d+(?:\.\d*)?|\.\d+)\z"

MINUTES_PER_DAY = 24 * 60


def is_blank(col) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return as_column(col).rlike(BLANK_PATTERN)


def blank_to_null(col) -> Column:
    """White-space-only text becomes NULL; any other text is kept untrimmed."""
    c = as_column(col)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def lenient_double(col) -> Column:
    """Parse untrimmed text as a double; anything that is not a number is NULL.

    Numeric inputs are widened to double unchanged.  The regex guard keeps
    Spark's cast from accepting padded text, type suffixes or hex floats.
    """
    c = as_column(col)
    text = c.cast("string")
    # Spark's cast knows "nan" in any case only without a sign.
    return F.when(text.rlike(NUMBER_PATTERN), F.coalesce(text.try_cast("double"), F.lit(float("nan"))))


def _clock_parts(c: Column) -> tuple[Column, Column]:
    # Taken by position from text the pattern accepted (``h:mm AM`` or
    # ``hh:mm AM``), which is much cheaper than extracting regex groups;
    # only evaluated on accepted text, so the casts cannot fail.
    hour = F.substring_index(c, ":", 1).cast("int") % 12
    minute = F.substring(c, -5, 2).cast("int")
    pm = F.upper(F.substring(c, -2, 2)) == F.lit("PM")
    return hour + F.when(pm, F.lit(12)).otherwise(F.lit(0)), minute


def clock_minutes(col) -> Column:
    """Minutes after midnight of a 12-hour clock time, NULL when malformed."""
    c = as_column(col)
    hour, minute = _clock_parts(c)
    return F.when(c.rlike(CLOCK_PATTERN), hour * 60 + minute)


def parse_clock_time(col) -> Column:
    """Parse ``08:30 PM``-style text into a time on 1970-01-01 (NTZ).

    Hour 1-12 with an optional leading zero, a colon, a two-digit minute,
    one space and AM or PM in any case; 12 AM is midnight.  Anything else,
    padded or 24-hour text included, is NULL.
    """
    c = as_column(col)
    hour, minute = _clock_parts(c)
    stamp = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), hour, minute, F.lit(0))
    return F.when(c.rlike(CLOCK_PATTERN), stamp)


def clock_of(ts) -> Column:
    """Minutes after midnight of a parsed clock timestamp."""
    t = as_column(ts)
    return F.hour(t) * 60 + F.minute(t)


def shift_hours(arrival, finish) -> Column:
    """Whole hours from arrival to finish, truncated.

    A finish earlier than the arrival is taken to be on the next day; equal
    times give 0; a NULL time gives NULL.  The result lies in 0..23.
    """
    a = clock_of(arrival)
    f = clock_of(finish)
    span = F.when(f < a, f + MINUTES_PER_DAY - a).otherwise(f - a)
    return F.floor(span / 60).cast("bigint")


def runs_overnight(arrival, finish) -> Column:
    """True when the shift finishes earlier in the day than it starts."""
    return clock_of(finish) < clock_of(arrival)


def resolve_duration(duration, hours_worked, clock_hours) -> Column:
    """Settle a booking's hours.

    The stated duration wins unless it is NaN, in which case hours worked is
    taken; if the result is NULL (stated duration NULL, or NaN with NULL hours
    worked) the clock hours are taken.  NaN with NaN stays NaN.
    """
    stated = as_column(duration)
    worked = as_column(hours_worked)
    clock = as_column(clock_hours).cast("double")
    return F.coalesce(F.nanvl(stated, worked), clock)


def lenient_date(col) -> Column:
    """Parse ``yyyy-M-d`` text into a real calendar date; anything else NULL.

    Date and timestamp inputs are converted directly.
    """
    c = as_column(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def zero_fill(col) -> Column:
    """NULL and NaN become 0.0; infinities are kept."""
    c = as_column(col).cast("double")
    return F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))


def clean_currency(col) -> Column:
    """Keep only digits, points and minus signs, then parse a plain decimal.

    Locale is ignored on purpose: ``R 1,234.50`` is 1234.5, ``(100.00)`` is
    100, ``R1 234,50`` is 123450 and ``R. 50`` is 0.5.  ``N/A``, ``100-`` and
    ``1.2.3`` are NULL.
    """
    kept = F.regexp_replace(as_column(col), CURRENCY_DROP_PATTERN, "")
    return F.when(kept.rlike(CLEAN_AMOUNT_PATTERN), kept.try_cast("double"))
