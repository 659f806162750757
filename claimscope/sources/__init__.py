"""Readers and writers: claim tables, CSV files and the job output folders."""

from claimscope.sources.csv import (
    read_claims_csv,
    read_csv_inferred,
    read_headerless_export,
    write_csv,
)
from claimscope.sources.tables import (
    materialize,
    read_table,
    scan_claims,
    shared_dir,
    new_run_dir,
)

__all__ = [
    "read_claims_csv",
    "read_csv_inferred",
    "read_headerless_export",
    "write_csv",
    "materialize",
    "read_table",
    "scan_claims",
    "shared_dir",
    "new_run_dir",
]
