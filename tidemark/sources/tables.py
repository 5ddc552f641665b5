"""Validated reads of the backfill tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``. A
dataset may be a single file or a directory (for example partitioned by
``partition_date``); both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.sources.days import read_days
from tidemark.sources.scans import scan_if_present, scan_table


# Tables that jobs replace by whole new versions; the log tells which one is current.
VERSIONED = ("customer_match",)
# Tables that jobs add to and rewrite by day.
DAILY = ("raw_conversion", "conversion")
TABLE_VERSION = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)


class Tables:
    """The tables of one backfill area (production, a development copy, or test data)."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        """Dataset path of ``name``: the given one, else its current version, else
        ``<root>/<name>.parquet``."""
        if name in self.paths:
            return self.paths[name]
        file_name = self._newest(name)["file_name"] if name in VERSIONED else None
        return f"{self.root}/{file_name or name + '.parquet'}"

    def _newest(self, name: str) -> dict:
        log = scan_if_present(self.spark, f"{self.root}/table_version.parquet", TABLE_VERSION)
        if log is None:
            return {"version": 0, "file_name": None}
        newest = F.max_by("file_name", "version").alias("file_name")
        return log.where(F.col("table_name") == name).agg(F.coalesce(F.max("version"), F.lit(0)).alias("version"), newest).first().asDict()

    def make_current(self, name: str, file_name: str) -> None:
        """Makes the dataset ``<root>/<file_name>``, written before, the one that all jobs read
        as table ``name`` from now on."""
        line = (name, self._newest(name)["version"] + 1, file_name)
        log = self.spark.createDataFrame([line], TABLE_VERSION).coalesce(1)
        log.write.mode("append").parquet(f"{self.root}/table_version.parquet")
        self.paths.pop(name, None)

    def read(self, name: str) -> DataFrame:
        read = read_days if name in DAILY else scan_table
        return read(self.spark, self.path(name), schemas.TABLES[name], name)

    @property
    def raw_conversion(self) -> DataFrame:
        return self.read("raw_conversion")

    @property
    def customer_match(self) -> DataFrame:
        return self.read("customer_match")

    @property
    def customer_identifier(self) -> DataFrame:
        return self.read("customer_identifier")

    @property
    def partition_ledger(self) -> DataFrame:
        return self.read("partition_ledger")

    @property
    def landing_file(self) -> DataFrame:
        return self.read("landing_file")

    @property
    def landing_line(self) -> DataFrame:
        return self.read("landing_line")

    @property
    def conversion(self) -> DataFrame:
        return self.read("conversion")
