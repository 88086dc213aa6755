"""Ingestion jobs that keep valid data and quarantine the rest with a rejection reason."""

from pyspark.sql import DataFrame

from tillroll.operators.extract_files import (
    is_rejected,
    to_file_ledger,
    parse_files,
    explode_records,
)
from tillroll.operators.validation import split_valid
from tillroll.session import stage
from tillroll.sources.tables import Table


def read_extract_files(files: DataFrame, rejected: Table) -> DataFrame:
    """Return records from accepted files; log unexpected and unreadable files to ``rejected``."""
    parsed = stage(parse_files(files))
    rejected.replace(to_file_ledger(parsed).filter(is_rejected()).drop("record_count"))
    return explode_records(parsed)


def quarantine_invalid_rows(
    transactions: DataFrame, valid: Table, quarantine: Table
) -> None:
    """Write valid rows to ``valid`` and invalid rows, with rejection reasons, to ``quarantine``.

    Every input day is overwritten in both tables, so a corrected day is cleared from quarantine.
    """
    days = valid.partitions_of(transactions)
    valid_rows, invalid_rows = split_valid(transactions)
    valid.replace(valid_rows, days)
    quarantine.replace(invalid_rows, days)
