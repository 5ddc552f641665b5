"""Intermediate tables in the shared checkpoint folder, which outlive any executor."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tidemark.session import scratch_path

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back: later steps
    start from the files, and joins are planned from their true size."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that ``staged`` returned and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
