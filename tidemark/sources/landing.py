"""Parsing of landing (extract) files into typed conversion rows.

A landing file is stored as one row per text line in ``landing_line``. Line 1 is the
header and lines that are empty after trimming are skipped. Every other line must split on
commas into exactly seven fields: conversion_id, customer_id, the four purchase timestamps
and unique_key. Each field is trimmed, one pair of surrounding double quotes is removed and
the rest trimmed again; an empty result is NULL. A non-NULL timestamp must be a valid
calendar time written ``yyyy-MM-dd HH:mm:ss``. Lines that break these rules are set aside
with a reason instead of failing the load.

Parsing is a single narrow projection with built-in expressions, so it runs inside
whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_field, strip_white
from tidemark.schemas import LANDING_FIELDS

TIMESTAMP_FIELDS = ("demand_date_utc", "shipped_date_utc", "demand_date", "shipped_date")

# Line kinds and reject reasons.
HEADER, BLANK, DATA, REJECTED = "header", "blank", "data", "rejected"
FIELD_COUNT, BAD_TIMESTAMP = "field_count", "bad_timestamp"

_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def select_landing_files(landing_file: DataFrame, days: Iterable | None = None) -> DataFrame:
    """One (source_file_name, partition_date) per announced file whose day is in ``days``
    (all if None).

    A file announced twice counts once, under the day of its earliest announcement (ties:
    the earlier day), which is also what a stream of announcements in arrival order sees.
    """
    first = F.min_by(F.col("partition_date"), F.struct("arrived_at", "partition_date"))
    files = landing_file.groupBy("source_file_name").agg(first.alias("partition_date"))
    if days is not None:
        files = files.where(F.col("partition_date").isin(list(days)))
    return files


def parse_timestamp(field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL when the text has another shape
    or is not a real calendar time."""
    return F.when(field.rlike(_TIMESTAMP_SHAPE), field.try_cast("timestamp_ntz"))


def classify_landing_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of the listed files with its kind, reject reason and parsed fields.

    ``files`` holds (source_file_name, partition_date). Columns out: source_file_name,
    line_no, partition_date, line, kind, reason, then the seven typed fields.
    """
    return classify_joined_lines(lines.join(files, "source_file_name", "inner"))


def classify_joined_lines(joined: DataFrame) -> DataFrame:
    """Classifies lines already joined to their file's day (source_file_name, line_no,
    partition_date, line). A row without a line (NULL ``line``) gets kind NULL.

    The cleaned fields are produced by a one-row generator (``inline`` of a one-element
    array). A later filter on the line kind cannot be pushed below a generator, so each
    field's cleaning expression runs once per line instead of being inlined again into
    every predicate that reads it.
    """
    parts = F.split(F.col("line"), ",", -1)
    cleaned = [clean_field(F.get(parts, i)).alias(name) for i, name in enumerate(LANDING_FIELDS)]
    staged = joined.select(
        "source_file_name",
        "line_no",
        "partition_date",
        "line",
        F.inline(
            F.array(
                F.struct(
                    (F.size(parts) == len(LANDING_FIELDS)).alias("_seven"),
                    (strip_white(F.col("line")) == "").alias("_blank"),
                    *cleaned,
                )
            )
        ),
    )
    typed = {name: parse_timestamp(F.col(name)) for name in TIMESTAMP_FIELDS}
    bad_ts = F.lit(False)
    for name in TIMESTAMP_FIELDS:
        bad_ts = bad_ts | (F.col(name).isNotNull() & typed[name].isNull())
    no_line = F.col("line").isNull()
    reason = (
        F.when(no_line, F.lit(None))
        .when(F.col("line_no") == 1, F.lit(None))
        .when(F.col("_blank"), F.lit(None))
        .when(~F.col("_seven"), F.lit(FIELD_COUNT))
        .when(bad_ts, F.lit(BAD_TIMESTAMP))
    ).cast("string")
    kind = (
        F.when(no_line, F.lit(None))
        .when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("_blank"), F.lit(BLANK))
        .when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(DATA))
    ).cast("string")
    with_reason = staged.select("*", reason.alias("reason"))
    return with_reason.select(
        "source_file_name",
        "line_no",
        "partition_date",
        "line",
        kind.alias("kind"),
        "reason",
        F.col("conversion_id"),
        F.col("customer_id"),
        *[typed[name].alias(name) for name in TIMESTAMP_FIELDS],
        F.col("unique_key"),
    )


def landed_rows(classified: DataFrame) -> DataFrame:
    """Well-formed data lines as typed rows (the loaded output of ingestion)."""
    return classified.where(F.col("kind") == DATA).select(
        "source_file_name",
        "line_no",
        "conversion_id",
        "customer_id",
        *TIMESTAMP_FIELDS,
        "unique_key",
        "partition_date",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with their file, line number and reason (the quarantine)."""
    return classified.where(F.col("kind") == REJECTED).select(
        "source_file_name", "line_no", "partition_date", "reason", "line"
    )


def parse_landing_lines(
    lines: DataFrame, landing_file: DataFrame, days: Iterable | None = None
) -> tuple[DataFrame, DataFrame]:
    """Loads the landing files of ``days``: returns (typed rows, rejected lines)."""
    classified = classify_landing_lines(lines, select_landing_files(landing_file, days))
    return landed_rows(classified), rejected_lines(classified)


def read_landing_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads extract files as landing lines: (source_file_name, line_no, line), numbered
    from 1 within each file, as the parser expects.

    Files are split on LF or CRLF. A file of any size is read in splits by several tasks: a
    line's number is its place in its split plus the lines of the file's earlier splits, a
    table with one row per split. ``source_file_name`` is the full path of the file.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    earlier = Window.partitionBy("source_file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("source_file_name", "_split")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(splits, ["source_file_name", "_split"]).select("source_file_name", number.alias("line_no"), "line")
