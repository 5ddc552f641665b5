"""Table writers.

Tables are plain Parquet datasets. Append-only tables (match table, ledger, quarantine) are appended
to; a new version of a table goes to a new path; tables that are rewritten by day go through
:mod:`tidemark.sources.days`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Appends ``df`` to the dataset at ``path``; existing files are never touched."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def write_new(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Writes ``df`` to a path that must not exist yet."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
