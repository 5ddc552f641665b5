"""Corrected extract files: a loaded file that is delivered again with new content is replaced.

The table ``replaced_file`` records which delivery's content the raw table holds for a file, if not
its first one. All days that lose or gain rows change in one step, so no reader and no later run ever
finds a file half replaced; a run that stops before that step has changed nothing, and one that stops
after it repeats the step with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.backfill import (
    DROPPED,
    PARTITION,
    RAW_COLUMNS,
    REJECTS,
    REPLACED,
    _all_days,
    as_tables,
    build_conversion_partitions,
    rank_after,
)
from tidemark.plans.reports import landing_lines_sql
from tidemark.sources.days import write_days
from tidemark.sources.landing import classify_joined_lines, landed_rows, rejected_lines
from tidemark.sources.scans import scan_if_present
from tidemark.sources.sinks import append_rows
from tidemark.sources.tables import Tables


def changed_files(t: Tables) -> DataFrame:
    """Files whose latest delivery differs from what the raw table holds of them: that delivery's
    source_file_name, delivery_id, partition_date, arrived_at and content_hash."""
    order = F.struct("delivered_at", "delivery_id")
    latest = F.struct("delivery_id", "partition_date", F.col("delivered_at").alias("arrived_at"), "content_hash")
    files = t.read("file_delivery").groupBy("source_file_name").agg(
        F.max_by(latest, order).alias("_latest"), F.min_by("content_hash", order).alias("_held")
    )
    replaced = scan_if_present(t.spark, t.path(REPLACED), schemas.FILE_CONTENT, REPLACED)
    if replaced is not None:
        newest = replaced.groupBy("source_file_name").agg(F.max_by("content_hash", "delivery_id").alias("_now"))
        files = files.join(newest, "source_file_name", "left").withColumn("_held", F.coalesce("_now", "_held"))
    return files.where(F.col("_latest.content_hash") != F.col("_held")).select("source_file_name", "_latest.*")


def replace_resent_files(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Replaces the raw rows of every file that was delivered again with other content by the rows
    of its latest delivery, and rebuilds the conversions of all days concerned.

    Malformed lines are set aside. Content without well-formed lines leaves a file without rows. Rows
    that de-duplication had dropped in favour of a replaced row come back. Returns the raw table
    afterwards, without ingest_seq.
    """
    t = as_tables(spark, tables_dir)
    raw, files = t.raw_conversion, changed_files(t).checkpoint()
    if files.isEmpty():
        return raw.drop("ingest_seq")
    names = files.select("source_file_name")
    lines = t.read("delivery_line").join(files.select("delivery_id", "source_file_name", PARTITION), "delivery_id")
    classified = classify_joined_lines(lines).checkpoint()
    rejects = rejected_lines(classified).select(*[f.name for f in schemas.REJECTED_LINE.fields])
    seen = scan_if_present(spark, t.path(REJECTS), schemas.REJECTED_LINE, REJECTS)
    append_rows(rejects if seen is None else rejects.join(seen, rejects.columns, "left_anti"), t.path(REJECTS), PARTITION)

    old = raw.join(names, "source_file_name", "left_semi")
    new = rank_after(raw, landed_rows(classified), files).checkpoint()
    back = raw.limit(0)
    dropped = scan_if_present(spark, t.path(DROPPED), schemas.RAW_CONVERSION, DROPPED)
    if dropped is not None:
        freed = old.select("unique_key").distinct()
        absent = dropped.join(raw.select("ingest_seq"), "ingest_seq", "left_anti").join(names, "source_file_name", "left_anti")
        back = absent.join(freed, "unique_key", "left_semi").select(*RAW_COLUMNS).checkpoint()
    days = _all_days(old.select(PARTITION).unionByName(new.select(PARTITION)).unionByName(back.select(PARTITION)))
    keys = old.select("unique_key").unionByName(new.select("unique_key")).distinct()
    rebuilt = sorted({*days, *_all_days(raw.join(keys, "unique_key", "left_semi"))})
    kept = raw.where(F.col(PARTITION).isin(days)).join(names, "source_file_name", "left_anti").select(*RAW_COLUMNS)
    write_days(kept.unionByName(new).unionByName(back).hint("rebalance", PARTITION), t.path("raw_conversion"), days)
    build_conversion_partitions(spark, t, rebuilt)
    append_rows(files.select(*[f.name for f in schemas.FILE_CONTENT.fields]), t.path(REPLACED))
    return t.raw_conversion.drop("ingest_seq")


REPLACE_RESENT_FILES_SQL = f"""
WITH f AS (
  SELECT source_file_name, arg_min(content_hash, (delivered_at, delivery_id)) AS first_hash,
         arg_max(content_hash, (delivered_at, delivery_id)) AS last_hash,
         arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id,
         arg_max(partition_date, (delivered_at, delivery_id)) AS partition_date
  FROM file_delivery GROUP BY 1),
changed AS (SELECT * FROM f WHERE first_hash <> last_hash),
l AS (SELECT source_file_name, line_no, line, partition_date, string_split(line, ',') AS p
      FROM delivery_line JOIN changed USING (delivery_id))
SELECT * EXCLUDE (ingest_seq) FROM raw_conversion
WHERE source_file_name IS NULL OR source_file_name NOT IN (SELECT source_file_name FROM changed)
UNION ALL BY NAME
SELECT conversion_id, customer_id, source_file_name, demand_date_utc, shipped_date_utc, demand_date, shipped_date,
       partition_date, unique_key FROM ({landing_lines_sql("l")}) c WHERE kind = 'data'
"""
