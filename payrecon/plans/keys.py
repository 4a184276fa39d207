"""Codes that match nothing only because of how they were typed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text between white space at both ends, Unicode spaces included.  Java regex syntax.
INNER_TEXT_PATTERN = r"(?Us)\A\s*+(.*?)\s*+\z"


def typed_alike(code: Column) -> Column:
    """``code`` without white space at its ends and with A-Z as a-z; equal for codes typed alike."""
    return F.translate(F.regexp_extract(code, INNER_TEXT_PATTERN, 1), ascii_uppercase, ascii_lowercase)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How many ``rows`` hold each ``value`` of a column."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))


def near_misses(link: str, left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Values of ``left`` that equal no value of ``right.column``, with those typed alike.

    ``left`` comes from :func:`value_counts`.  Only distinct values meet, so a code on a third
    of all rows is one row here.  Values without a candidate and blank ones are left out.
    """
    codes = right.where(F.col(column).isNotNull()).select(F.col(column).alias("candidate")).distinct()
    codes = codes.withColumn("alike", typed_alike(F.col("candidate"))).where("alike <> ''")
    missed = left.withColumn("alike", typed_alike(F.col("value"))).join(codes.select(F.col("candidate").alias("value")), "value", "left_anti")
    return missed.join(codes, "alike").select(F.lit(link).alias("link"), "value", "candidate", "rows")
