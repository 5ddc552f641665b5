"""tidemark: Spark jobs for backfilling and repairing date-partitioned customer purchase data.

Daily extract files of customer purchases ("conversions") are loaded into a raw table,
de-duplicated on their extract key, rebuilt into a modelled table, matched to resolved
customers through an effective-dated match table, repaired where no identity covers a
purchase, and recorded in an append-only ledger once finished.

Subpackages:

- ``functions``: Column expressions shared by the jobs (purchase dates, interval tests,
  identifier normalisation, landing-field cleaning).
- ``sources``: validated table scans, the landing-file parser and the table writers.
- ``operators``: DataFrame -> DataFrame operators (coverage, de-duplication, identity
  resolution, match-table checks, ledger logic, data-quality and approximate reports).
- ``plans``: table-level jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of ingestion and the running checks.
"""

__version__ = "0.1.0"
