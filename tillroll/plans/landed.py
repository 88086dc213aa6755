"""Maintenance jobs for the append-only landed table written by the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import with_event_date
from tillroll.operators.versions import ID, latest_messages, latest_rows, merge_by_id
from tillroll.sources.tables import Table


def deduplicate(landed: DataFrame, target: Table, quarantine: Table) -> None:
    """Write the latest row for each id to ``target`` and quarantine rows with a null id."""
    target.replace(latest_rows(landed))
    quarantine.replace(landed.filter(F.col(ID).isNull()))


def upsert_messages(messages: DataFrame, target: Table) -> None:
    """Upsert the latest message for each id into a table with one row per id.

    The table is replaced atomically, so a failed merge is safe to retry.
    """
    target.replace(merge_by_id(target.read(), latest_messages(messages)))


def compact(landed: DataFrame, target: Table) -> None:
    """Compact landed rows into large files by event date. Commit only if the row counts match."""
    dated_rows = with_event_date(landed, target.partition)
    target.replace(dated_rows, expected_rows=landed.count())
