"""Reading the staging tables, either from the database or from Parquet copies.

The pricing jobs read four staging tables whole.  In production they live in
a relational database and are read over JDBC in parallel slices; for local
runs and tests the same tables are Parquet copies in one folder.  Both
readers return every row and column exactly as stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

BOOKINGS = "staging_booking_tb"
FINANCIALS = "staging_financials_tb"
JOBS = "staging_jobs_tb"
WORKERS = "staging_stocktaker_tb"
PAYSHEET_FILES = "paysheet_files"

#: Tasks at which a scan is never spread further: only tables of a few files are.
ENOUGH_TASKS = 64

STAGING_TABLES: tuple[str, ...] = (BOOKINGS, FINANCIALS, JOBS, WORKERS)


class StagingReadError(RuntimeError):
    """A staging table could not be read."""


class StagingSource:
    """Somewhere the staging tables can be read from."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class ParquetStaging(StagingSource):
    """Staging tables stored as ``<folder>/<table>.parquet``."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass(frozen=True)
class JdbcStaging(StagingSource):
    """Staging tables in a database reachable over JDBC.

    ``schema_overrides`` maps a table to ``{column: Spark SQL type}`` for
    columns whose database type should not be taken as is.
    ``partition_columns`` names, per table, a numeric, date or timestamp
    column used to split the read into ``num_partitions`` range slices; its
    bounds are looked up with one small ``min``/``max`` query.  Tables
    without such a column can be split with ``predicates``: one SQL
    condition per slice, which together must cover every row exactly once.
    A table with neither is read in one slice.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_columns: Mapping[str, str] = field(default_factory=dict)
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    schema_overrides: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10_000

    def _props(self, table: str) -> dict[str, str]:
        props = {"fetchsize": str(self.fetch_size)}
        props.update(self.properties)
        overrides = self.schema_overrides.get(table)
        if overrides:
            # Spark's JDBC reader types the named columns as given and infers the rest.
            props["customSchema"] = ", ".join(f"{c} {t}" for c, t in overrides.items())
        return props

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        props = self._props(table)
        column = self.partition_columns.get(table)
        if column is not None:
            bounds = spark.read.jdbc(
                self.url,
                f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS bounds",
                properties=props,
            ).first()
            if bounds is None or bounds["lo"] is None:
                return spark.read.jdbc(self.url, table, properties=props)
            # Bounds go as text, which the source reads as numbers, dates or timestamps.
            return spark.read.format("jdbc").options(**props, **{
                "url": self.url, "dbtable": table, "partitionColumn": column,
                "lowerBound": str(bounds["lo"]), "upperBound": str(bounds["hi"]), "numPartitions": str(self.num_partitions),
            }).load()
        slices = self.predicates.get(table)
        if slices:
            return spark.read.jdbc(self.url, table, predicates=list(slices), properties=props)
        return spark.read.jdbc(self.url, table, properties=props)


def with_schema_overrides(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given Spark SQL types; other columns stay as read.

    Casts use ``try_cast``, so a value that does not fit becomes NULL
    rather than failing the whole read.
    """
    missing = sorted(set(overrides) - set(df.columns))
    if missing:
        raise ValueError(f"Schema overrides name unknown columns: {', '.join(missing)}")
    return df.withColumns({c: df[c].try_cast(t) for c, t in overrides.items()})


def read_staging_table(spark: SparkSession, table: str, source: StagingSource | str) -> DataFrame:
    """Read one whole staging table as stored.

    ``source`` is a :class:`StagingSource` or a folder of Parquet copies.
    Any failure is raised as :class:`StagingReadError` naming the table.
    """
    src = ParquetStaging(source) if isinstance(source, str) else source
    try:
        df = src.read(spark, table)
        df.schema  # resolve now so a missing table fails here, not at the first action
    except Exception as exc:
        raise StagingReadError(f"Reading staging table {table} failed: {exc}") from exc
    return df


def wanted_tasks(df: DataFrame, parallelism: int | None = None) -> int | None:
    """The number of tasks to spread a scan over, or None if it has enough.

    That is ``parallelism`` (the default parallelism, but never more than
    :data:`ENOUGH_TASKS`), so a large table is not shuffled however many cores there are.
    """
    target = parallelism or min(df.sparkSession.sparkContext.defaultParallelism, ENOUGH_TASKS)
    return None if df.rdd.getNumPartitions() >= target else target


def spread_narrow_scan(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a table over the cluster's cores when its scan gives too few tasks.

    A Parquet file is split by row groups, so a small fact table stored as
    one file can arrive in a couple of partitions and leave most cores idle
    through cleaning and pricing.  Only then are the rows dealt round-robin
    over :func:`wanted_tasks`; a scan that already has enough partitions, as
    any large table has, is returned unchanged and pays no shuffle.
    """
    tasks = wanted_tasks(df, parallelism)
    return df.repartition(tasks) if tasks else df
