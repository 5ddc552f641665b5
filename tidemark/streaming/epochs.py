"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its rows to its own folder ``epoch=<batch id>`` under the output.
A batch replayed after a restart finds its folder committed (``_SUCCESS`` present) and
writes nothing, so replays never duplicate rows and earlier output is never touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class EpochLog:
    """Append-only log of micro-batch outputs, keyed by batch id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.transform = transform
        self.schema = schema

    def _committed(self, path: str) -> bool:
        # Resolving a path fails at once when it does not exist; no job runs.
        try:
            self.spark.read.text(f"{path}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def append(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/epoch={batch_id}"
        if self._committed(path):
            return
        out = self.transform(batch) if self.transform else batch
        # An uncommitted folder can only hold a partial write of this same batch.
        out.write.mode("overwrite").parquet(path)

    def _logged(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.folder)
        except AnalysisException:
            if self.schema is None:
                raise
            # No batch has run yet (nothing announced): an empty log of the known shape.
            return self.spark.createDataFrame([], StructType([*self.schema.fields, StructField("epoch", LongType())]))

    def all_rows(self) -> DataFrame:
        """Every logged row (without the batch id)."""
        return self._logged().drop("epoch")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Per ``keys``, the row logged by the latest batch."""
        logged = self._logged()
        w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
        return logged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")
