"""Where a pattern matches in a text, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept before and after a match, for judging it by its surroundings.
BEFORE, AFTER = 40, 20
_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """Running sums of an array, by blocks so that long arrays stay cheap."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    def by_block(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
        ahead = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))
        return let(ahead, lambda a: F.transform(values, lambda _, i: F.get(a, F.floor(i / _BLOCK).cast("int")) + total(
            F.slice(values, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK + 1))))

    return let(numbers, lambda values: F.when(F.size(values) > 0, by_block(values)).otherwise(F.array().cast("array<bigint>")))


def matches(text: Column, pattern: str, gap: Callable[[Column, Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches the empty string.

    An array of structs ``value``, ``start``, ``end`` (in characters, end
    exclusive), ``before`` and ``after``.  ``gap``, if given, makes the result
    from that array and the array of texts between the matches.
    """

    def located(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda value, i: (F.char_length(F.get(gaps, i)) + F.char_length(value)).cast("long"))
        return let(running_totals(lengths), lambda ends: F.transform(found, lambda value, i: F.struct(
            value.alias("value"), (F.get(ends, i) - F.char_length(value)).alias("start"), F.get(ends, i).alias("end"),
            F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AFTER)).alias("after"))))

    finish = gap or (lambda structs, _: structs)
    # Most texts have no match, and then the pattern need not run over them again to split them.
    gaps = lambda found: F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(text))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: let(gaps(f), lambda g: finish(located(f, g), g)))
