"""Sources and sinks: staging tables, paysheet files, Parquet outputs."""

from payrecon.sources.paysheets import (
    EmptyPaysheetFolderError,
    paysheet_files_table,
    read_paysheet_folder,
    read_paysheet_stream,
)
from payrecon.sources.sinks import checkpoint_folder, fresh_folder, write_parquet
from payrecon.sources.staging import (
    BOOKINGS,
    FINANCIALS,
    JOBS,
    PAYSHEET_FILES,
    STAGING_TABLES,
    WORKERS,
    JdbcStaging,
    ParquetStaging,
    StagingReadError,
    StagingSource,
    read_staging_table,
)

__all__ = [
    "BOOKINGS",
    "EmptyPaysheetFolderError",
    "FINANCIALS",
    "JOBS",
    "PAYSHEET_FILES",
    "STAGING_TABLES",
    "WORKERS",
    "JdbcStaging",
    "ParquetStaging",
    "StagingReadError",
    "StagingSource",
    "checkpoint_folder",
    "fresh_folder",
    "paysheet_files_table",
    "read_paysheet_folder",
    "read_paysheet_stream",
    "read_staging_table",
    "write_parquet",
]
