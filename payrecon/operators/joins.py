"""Equi-joins that keep a predictable column layout and survive hot keys.

Two concerns live here:

* **Layout.**  A join keeps the left columns in order, then the right side's
  non-key columns; a right column whose name clashes with a left one gets the
  suffix ``_right`` (a worker's ``id`` becomes ``id_right``).  Spark's own
  ``join(on=...)`` moves the key to the front and would keep duplicate names,
  which cannot be written to Parquet.

* **Skew.**  One job (or one worker) may hold a large share of all bookings.
  A sort-merge join sends every row of a key to one task, so such a key
  would stall the stage.  :func:`find_hot_keys` lists every key above a row
  budget, with one partially aggregated count over the key column.
  :func:`join_tables` spreads the left rows of a hot key over several splits
  and repeats the few matching right rows for each split.  Left rows without a
  key match nothing, but left and anti joins keep them, so they are spread as
  well.  Whether a side is broadcast is left to Spark, which knows the sizes of
  scanned and stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.sources.sinks import materialize

RIGHT_SUFFIX = "_right"

_HOT_KEY = "__hot_key"
_SPLITS = "__splits"
_SALT = "__salt"
_RIGHT_KEY = "__right_key"


@dataclass(frozen=True)
class SkewPolicy:
    """``split_rows`` is the number of left rows that one task should join for a single key."""

    split_rows: int = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """A stored table of the hot values of one join key and the number of splits for each.

    It has at most one row per ``split_rows`` rows of the table it was made from.
    """

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, key: str, policy: SkewPolicy | None = SkewPolicy()) -> HotKeys:
    """All values of ``key`` with more rows than the policy's budget.

    Only the key column is read; the count is aggregated map-side, so even a
    key holding a third of all rows costs one row per task in the shuffle.
    """
    if policy is None:
        return NO_HOT_KEYS
    splits = F.ceil(F.count(F.lit(1)) / policy.split_rows)
    keys = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(_HOT_KEY)).agg(splits.alias(_SPLITS))
    table = materialize(keys.where(F.col(_SPLITS) > 1))
    return NO_HOT_KEYS if table.isEmpty() else HotKeys(table)


def _with_splits(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """``df`` with the number of splits of each row's key."""
    if not hot:
        return df.withColumn(_SPLITS, F.lit(1).cast("long"))
    tagged = df.join(hot.table, df[key] == hot.table[_HOT_KEY], "left")
    return tagged.drop(_HOT_KEY).withColumn(_SPLITS, F.coalesce(_SPLITS, F.lit(1)))


def _salt_left(left: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    # A row id keeps the salt to one narrow column, so unused columns stay unread.
    row = F.xxhash64(*(["id"] if "id" in left.columns and key != "id" else left.columns))
    salt = F.when(F.col(key).isNull(), row).otherwise(F.pmod(row, F.col(_SPLITS)))
    return _with_splits(left, key, hot).withColumn(_SALT, salt).drop(_SPLITS)


def _salt_right(right: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    splits = F.sequence(F.lit(0).cast("long"), F.col(_SPLITS) - 1)
    return _with_splits(right, key, hot).withColumn(_SALT, F.explode(splits)).drop(_SPLITS)


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str | None = None,
    how: str = "inner",
    hot: HotKeys = NO_HOT_KEYS,
    suffix: str = RIGHT_SUFFIX,
) -> DataFrame:
    """Equi-join on one key with a fixed column layout.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  For an inner or left join
    the result has the left columns in order, then the right columns except
    its key, a clashing name taking ``suffix``.  NULL keys never match; empty
    strings match each other.  ``hot`` lists the left side's keys to split (see
    :func:`find_hot_keys`).
    """
    right_on = right_on or left_on
    left_cols = list(left.columns)
    right_rest = [c for c in right.columns if c != right_on]
    renames = {c: (c + suffix if c in left_cols else c) for c in right_rest}
    r = right.select(
        F.col(right_on).alias(_RIGHT_KEY), *[F.col(c).alias(renames[c]) for c in right_rest]
    )
    if how in ("left_semi", "left_anti"):
        r = r.select(_RIGHT_KEY).distinct()

    if hot or how in ("left", "left_anti"):
        left, r = _salt_left(left, left_on, hot), _salt_right(r, _RIGHT_KEY, hot)
        joined = left.join(r, (left[left_on] == r[_RIGHT_KEY]) & (left[_SALT] == r[_SALT]), how)
    else:
        joined = left.join(r, left[left_on] == r[_RIGHT_KEY], how)

    if how in ("left_semi", "left_anti"):
        return joined.select(*[F.col(c) for c in left_cols])
    return joined.select(*[F.col(c) for c in left_cols], *[F.col(renames[c]) for c in right_rest])
