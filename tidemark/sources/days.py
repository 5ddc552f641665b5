"""Tables that jobs add to and rewrite by day, without readers ever seeing half of a change.

The dataset at a table's path is what the table started from. Every later write puts its rows into a
folder of its own and takes effect with one line in the table's log, which names the days that it
replaces and the days that it holds rows of. A reader follows the log: a day is made up of the last
write that replaced it (or the first dataset) and everything added since. So a rewrite costs one
write, a job that stops earlier has changed nothing, and running readers keep their files.

Files of replaced days stay until the owner of the area removes them. One job writes at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.sinks import append_rows, write_new
from tidemark.sources.scans import scan_if_present, scan_table, validate_schema

PARTITION = "partition_date"
DAY_WRITE = T.StructType(
    [
        T.StructField("write_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("replaces", T.ArrayType(T.DateType())),
        T.StructField("holds", T.ArrayType(T.DateType())),
    ]
)


def _writes(spark: SparkSession, path: str) -> list:
    log = scan_if_present(spark, f"{path}.log", DAY_WRITE)
    return [] if log is None else sorted(log.collect(), key=lambda w: w["write_no"])


def write_days(df: DataFrame, path: str, replaces: Iterable[dt.date] = ()) -> None:
    """Adds the rows of ``df`` to the table at ``path``, in place of all rows of the days
    ``replaces``. ``df`` may read the table itself."""
    spark, replaces, name = df.sparkSession, sorted(set(replaces)), f"w{uuid.uuid4().hex}"
    folder = f"{path}.days/write={name}"
    write_new(df, folder, PARTITION)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    holds = sorted({dt.date.fromisoformat(d) for f in files for d in re.findall(f"/{PARTITION}=([^/]+)/", f)})
    if replaces or holds:
        line = (max([0, *[w["write_no"] for w in _writes(spark, path)]]) + 1, name, replaces, holds)
        append_rows(spark.createDataFrame([line], DAY_WRITE).coalesce(1), f"{path}.log")


def read_days(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """The table at ``path`` as its log describes it, validated against ``schema``."""
    writes = _writes(spark, path)
    if not writes:
        return scan_table(spark, path, schema, name)
    replaced, parts = set(), {}
    for w in writes:
        replaced.update(w["replaces"])
        parts.update({day: [] for day in w["replaces"]})
        for day in w["holds"]:
            parts.setdefault(day, []).append(f"{path}.days/write={w['name']}/{PARTITION}={day.isoformat()}")
    first = scan_if_present(spark, path, schema, name)
    if first is None:
        first = spark.createDataFrame([], schema)
    elif replaced:
        first = first.where(~F.col(PARTITION).isin(sorted(replaced)) | F.col(PARTITION).isNull())
    folders = [folder for day in sorted(parts) for folder in parts[day]]
    if not folders:
        return first
    later = spark.read.option("basePath", f"{path}.days").parquet(*folders)
    return first.unionByName(validate_schema(later, schema, name))
