"""Reads of Parquet datasets that check the declared schema first."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    return declared.simpleString() == stored.simpleString()


def validate_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Checks ``df`` against ``declared`` and returns its declared columns in declared order.

    Only the schema is inspected, so nothing is read. Extra stored columns are dropped.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        s = stored.get(f.name.lower())
        if s is None:
            problems.append(f"missing column {f.name}")
        elif not _same_type(f.dataType, s.dataType):
            problems.append(
                f"column {f.name} is {s.dataType.simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def scan_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Reads a Parquet dataset and validates it against ``schema`` before any other step. A
    dataset without files, as an empty partitioned write leaves it, reads as an empty table."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    return validate_schema(df, schema, name)


def scan_if_present(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame | None:
    """Like :func:`scan_table`, but None where nothing was ever written to ``path``."""
    try:
        return scan_table(spark, path, schema, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
