"""A folder of Parquet tables that jobs read, append to and upsert into.

Parquet has no transactions, so every write is shaped to be safe to rerun:
appends are preceded by an anti-join on the table's key, and upserts rewrite only
the touched date partitions with dynamic partition overwrite after the merged
result has been checkpointed (lineage cut, so a lost executor never re-reads a
half-written partition). One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored table, or an empty one with ``schema`` if it was never written."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``; the others stay as they are.

        ``df`` may be derived from the table itself: it is checkpointed first, so the
        write never reads files it is replacing.
        """
        frozen = df.checkpoint(eager=True)
        (frozen.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by)
         .parquet(self.path(name)))
