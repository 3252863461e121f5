"""The output of a stream as a Parquet table with one partition per micro-batch.

Re-running a batch after a failure rewrites the same files: nothing is lost or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """A Parquet table written one micro-batch partition at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self) -> DataFrame:
        """All rows with the ``batch`` that wrote them."""
        return self.spark.read.option("basePath", self.root).parquet(f"{self.root}/batch=*")
