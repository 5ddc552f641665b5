"""Streaming ingestion and running checks of landing files.

The announcement stream (``landing_file`` rows) is de-duplicated on the file name with
per-file checkpointed state, so a file announced twice is processed once, under the day of
its earliest announcement, also across restarts. The lines of each newly announced file come from the ``landing_line``
table through a stream-static join and are parsed exactly as the batch loader parses
them. No watermark is used: backfills deliver old days late by design.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark import schemas
from tidemark.functions.dates import strict_date
from tidemark.functions.predicates import DEFAULT_EXCLUDE_IDS, eligible
from tidemark.operators import coverage
from tidemark.sources.landing import DATA, REJECTED, classify_joined_lines, classify_landing_lines, landed_rows
from tidemark.streaming.epochs import EpochLog


_SEEN_SCHEMA = T.StructType([T.StructField("seen", T.BooleanType())])
# State store for state too large for memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The per-group state functions below run in Python workers; shipping this module by value
# means workers need only pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def announcements(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landing-file announcements from Parquet files dropped into ``folder``,
    picked up in arrival (modification time) order."""
    reader = spark.readStream.schema(schemas.LANDING_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


ANNOUNCED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
    ]
)


def _first_announcement(key, batches: Iterable[pd.DataFrame], state: GroupState):
    seen = state.exists
    best = None
    for pdf in batches:
        if seen or pdf.empty:
            continue
        row = pdf.sort_values(["arrived_at", "partition_date"]).iloc[0]
        if best is None or (row["arrived_at"], row["partition_date"]) < (best["arrived_at"], best["partition_date"]):
            best = row
    if seen or best is None:
        return
    state.update((True,))
    yield pd.DataFrame({"source_file_name": [key[0]], "partition_date": [best["partition_date"]]})


def new_files(announced: DataFrame) -> DataFrame:
    """Each announced file once, (source_file_name, partition_date), under the day of its
    earliest announcement. Files already seen are kept in checkpointed per-file state, so a
    repeated announcement in a later micro-batch or after a restart is ignored."""
    return (
        announced.select("source_file_name", "partition_date", "arrived_at")
        .groupBy("source_file_name")
        .applyInPandasWithState(
            _first_announcement, ANNOUNCED_FILE_SCHEMA, _SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    )


def _run(
    writer,
    checkpoint: str,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> None:
    """Runs a query over everything available now. ``state_partitions`` sets how many
    partitions its shuffles and state stores use, ``state_store`` what keeps the state; a query
    copies the session settings when it starts and keeps both in its checkpoint, so the session is
    restored right after."""
    wanted = {"spark.sql.shuffle.partitions": state_partitions, "spark.sql.streaming.stateStore.providerClass": state_store}
    previous = {k: spark.conf.get(k) for k, v in wanted.items() if spark is not None and v}
    for k in previous:
        spark.conf.set(k, str(wanted[k]))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_ingest(
    spark: SparkSession,
    announced: DataFrame,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parses the lines of every newly announced file into ``output`` (Parquet file sink,
    exactly-once through its commit log), partitioned by line kind. Runs until the
    announcements available now are processed. Returns (loaded rows, quarantined lines)."""
    classified = classify_landing_lines(lines, new_files(announced))
    kept = classified.where(F.col("kind").isin(DATA, REJECTED))
    _run(
        kept.writeStream.format("parquet").option("path", output).partitionBy("kind").outputMode("append"),
        checkpoint, spark, state_partitions,
    )
    done = spark.read.parquet(output)
    rows = landed_rows(done)
    rejects = done.where(F.col("kind") == REJECTED).select(
        "source_file_name", "line_no", "partition_date", "reason", "line"
    )
    return rows, rejects


DAILY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("partition_date", T.DateType()),
        T.StructField("n_files", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
    ]
)

COVERAGE_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("n_eligible", T.LongType()),
        T.StructField("n_strict_gaps", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def stream_daily_counts(
    spark: SparkSession,
    announced: DataFrame,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running per-day counts of files, well-formed rows and rejected lines, kept in
    checkpointed aggregation state; each micro-batch's updated days are appended to a
    change log, and the result is the latest value of every day.

    Every announced file goes into the join twice: once with its name, to meet its lines, and
    once without, as the row that counts the file, with or without lines.
    """
    files = new_files(announced).withColumn("_lines_of", F.explode(F.array("source_file_name", F.lit(None))))
    of_file = F.col("_lines_of") == F.col("_file")
    joined = files.join(lines.withColumnRenamed("source_file_name", "_file"), of_file, "left")
    c = classify_joined_lines(joined.withColumn("line_no", F.when(F.col("_lines_of").isNull(), 0).otherwise(F.col("line_no"))))
    counts = c.groupBy("partition_date").agg(
        F.count_if(F.col("line_no") == 0).alias("n_files"),
        F.count_if(F.col("kind") == DATA).alias("n_rows"),
        F.count_if(F.col("kind") == REJECTED).alias("n_rejected"),
    )
    log = EpochLog(spark, output, schema=DAILY_COUNT_SCHEMA)
    _run(counts.writeStream.outputMode("update").foreachBatch(log.append), checkpoint, spark, state_partitions)
    return log.latest(["partition_date"])


def stream_coverage_check(
    spark: SparkSession,
    announced: DataFrame,
    lines: DataFrame,
    match: DataFrame,
    output: str,
    checkpoint: str,
    exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per newly announced file: eligible rows and strict-date coverage gaps against the
    static match table; ``passed`` when there are none. Each micro-batch is checked with
    the batch coverage operators and appended idempotently by batch id."""
    ids = list(exclude_ids)

    def check(batch: DataFrame) -> DataFrame:
        files = batch.select("source_file_name", "partition_date").distinct()
        rows = landed_rows(classify_landing_lines(lines, files)).select(
            "source_file_name",
            "customer_id",
            eligible(ids).alias("_eligible"),
            strict_date().alias("_strict"),
        )
        pre = rows.groupBy("source_file_name", "customer_id", "_eligible", "_strict").agg(F.count(F.lit(1)).alias("_n"))
        flagged = coverage.add_coverage_flags(pre, match, {"_covered": "_strict"})
        per_file = flagged.groupBy("source_file_name").agg(
            F.sum(F.when(F.col("_eligible"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_eligible"),
            F.sum(F.when(F.col("_eligible") & ~F.col("_covered"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_strict_gaps"),
        )
        out = files.join(per_file, "source_file_name", "left").select(
            "source_file_name",
            "partition_date",
            F.coalesce("n_eligible", F.lit(0)).cast("bigint").alias("n_eligible"),
            F.coalesce("n_strict_gaps", F.lit(0)).cast("bigint").alias("n_strict_gaps"),
        )
        return out.withColumn("passed", F.col("n_strict_gaps") == 0)

    log = EpochLog(spark, output, transform=check, schema=COVERAGE_CHECK_SCHEMA)
    _run(new_files(announced).writeStream.foreachBatch(log.append), checkpoint, spark, state_partitions)
    return log.all_rows()


# ----------------------------------------------------------------------- first keys

FIRST_KEY_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("unique_key", T.StringType()),
        T.StructField("partition_date", T.DateType()),
    ]
)


def first_keys(raw_stream: DataFrame) -> DataFrame:
    """Passes each non-NULL unique_key the first time it is seen: the row with the smallest
    ingest_seq of the first micro-batch holding the key. Seen keys are kept in checkpointed
    aggregation state, with the time of their micro-batch: a key is new when that is the time of
    the running one. Write in update mode. The stream must deliver rows in load (ingest_seq) order."""
    keyed = raw_stream.where(F.col("unique_key").isNotNull()).withColumn("_seen_at", F.current_timestamp())
    first = F.min(F.struct("_seen_at", "ingest_seq", "partition_date")).alias("_first")
    seen = keyed.groupBy("unique_key").agg(first)
    return seen.where(F.col("_first._seen_at") == F.current_timestamp()).select("_first.ingest_seq", "unique_key", "_first.partition_date")


def stream_first_keys(
    spark: SparkSession, raw_stream: DataFrame, output: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Appends what :func:`first_keys` passes to ``output``, once per micro-batch, and returns
    what it holds. The state has a row per key ever seen, so it is kept on disk."""
    log = EpochLog(spark, output, schema=FIRST_KEY_SCHEMA)
    writer = first_keys(raw_stream).writeStream.outputMode("update").foreachBatch(log.append)
    _run(writer, checkpoint, spark, state_partitions, state_store=ON_DISK)
    return log.all_rows()


def raw_row_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw conversion rows from Parquet chunks dropped into ``folder`` in load
    order."""
    reader = spark.readStream.schema(schemas.RAW_CONVERSION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)

