"""The five inputs of the reconciliation, read and cleaned once."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payrecon.operators.cleaning import clean_bookings, clean_financials, clean_jobs
from payrecon.operators.domains import PRICING_COLUMNS, require_columns, staging_domain_violations, validate_domains
from payrecon.operators.joins import HotKeys, SkewPolicy, find_hot_keys
from payrecon.operators.pricing import price_bookings
from payrecon.sources.paysheets import paysheet_files_table, read_paysheet_folder, spread_files
from payrecon.sources.sinks import fresh_folder
from payrecon.sources.staging import (
    BOOKINGS,
    FINANCIALS,
    JOBS,
    PAYSHEET_FILES,
    STAGING_TABLES,
    WORKERS,
    ParquetStaging,
    StagingSource,
    read_staging_table,
    spread_narrow_scan,
)


@dataclass
class Inputs:
    """Staging tables and paysheet files for one reconciliation.

    ``paysheet_folder`` names a folder of CSV files; without it the files are
    read from a ``paysheet_files`` table next to the staging tables (Parquet
    sources only).  ``skew`` decides which join keys are split; ``None``
    turns hot-key detection off.
    """

    spark: SparkSession
    source: StagingSource
    paysheet_folder: str | None = None
    skew: SkewPolicy | None = field(default_factory=SkewPolicy)
    _checked: bool = field(default=False, init=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> Inputs:
        """Inputs stored as Parquet copies in one folder."""
        return cls(spark, ParquetStaging(folder), **kwargs)

    def table(self, name: str) -> DataFrame:
        return read_staging_table(self.spark, name, self.source)

    @cached_property
    def stored_bookings(self) -> DataFrame:
        """Bookings as scanned, for passes that only count a few columns.

        Such passes are aggregated map-side in whatever tasks the scan gives,
        so spreading the rows first would only add a shuffle.
        """
        return self.table(BOOKINGS)

    @cached_property
    def bookings(self) -> DataFrame:
        """Bookings spread over the cores, for the row-by-row parsing work."""
        return spread_narrow_scan(self.stored_bookings)

    @cached_property
    def financials(self) -> DataFrame:
        return self.table(FINANCIALS)

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table(JOBS)

    @cached_property
    def workers(self) -> DataFrame:
        return self.table(WORKERS)

    @cached_property
    def paysheet_files(self) -> DataFrame:
        if self.paysheet_folder is not None:
            return spread_files(read_paysheet_folder(self.spark, self.paysheet_folder))
        if isinstance(self.source, ParquetStaging):
            table = paysheet_files_table(self.spark, self.source.path(PAYSHEET_FILES))
            return spread_files(table.select("file_name", "received_at", "content"))
        raise ValueError("paysheet_folder is required when staging tables come from a database")

    @cached_property
    def clean_bookings(self) -> DataFrame:
        return clean_bookings(self.bookings)

    @cached_property
    def clean_financials(self) -> DataFrame:
        return clean_financials(self.financials)

    @cached_property
    def clean_jobs(self) -> DataFrame:
        return clean_jobs(self.jobs)

    @cached_property
    def hot_jobs(self) -> HotKeys:
        """Job numbers holding more bookings than one task should join."""
        return find_hot_keys(self.stored_bookings, "job_number", self.skew)

    @cached_property
    def hot_workers(self) -> HotKeys:
        """Worker numbers holding more bookings than one task should join."""
        return find_hot_keys(self.stored_bookings, "student_number", self.skew)

    def snapshot(self) -> Inputs:
        """The same inputs, with every staging table read once and stored in the shared work folder.

        All later passes read the stored rows, so they agree even while the source changes.
        """
        folder = fresh_folder(self.spark, "snapshot")
        stored = ParquetStaging(folder)
        for name in STAGING_TABLES:
            self.table(name).write.parquet(stored.path(name))
        kept = replace(self, source=stored)
        kept.paysheet_files = self.paysheet_files
        return kept

    def check(self) -> None:
        """Fail if a pricing column is missing or a label is outside its domain; looked at once."""
        if not self._checked:
            require_columns({*self.stored_bookings.columns, *self.financials.columns}, PRICING_COLUMNS)
            validate_domains(staging_domain_violations(self.stored_bookings, self.financials))
            self._checked = True

    def priced(self) -> DataFrame:
        """Bookings priced against their job's rate card."""
        return self.priced_with(self.clean_financials)

    def priced_with(self, clean_financials: DataFrame) -> DataFrame:
        """Bookings priced against the given cleaned financials.

        Every pass over priced bookings starts here, so none accepts unknown labels.
        """
        self.check()
        return price_bookings(self.clean_bookings, clean_financials, self.hot_jobs)
