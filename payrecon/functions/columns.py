"""Small helpers shared by the column functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a ``Column``."""
    return col if isinstance(col, Column) else F.col(col)


def row_json(names: Iterable[str]) -> Column:
    """The named columns as JSON, NULLs left out and times written to the microsecond."""
    formats = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.struct(*map(F.col, names)), formats)
