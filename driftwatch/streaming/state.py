"""What a streaming job remembers between batches, as a Parquet table next to its output.

State is split into buckets, and each bucket has two copies. A batch merges its rows with the newer
copy and replaces the older one, so it rewrites only the buckets that it changes and old state
never piles up. A batch that was stopped and runs again finds the copy that it started from.

Batch numbers must grow: a store folder belongs to one stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.sources.store import Store


class BatchState:
    """A table of state rows; the column ``bucket`` says which of them are replaced together."""

    def __init__(self, store: Store, name: str, schema: T.StructType, bucket: str):
        self.store, self.name, self.bucket = store, name, bucket
        self.columns = list(schema.names)
        self.stored = T.StructType(list(schema.fields)).add("epoch", "long").add("copy", "integer")

    def _rows(self, epoch: int, buckets: Iterable | None) -> DataFrame:
        rows = self.store.read(self.name, self.stored).filter(F.col("epoch") < epoch)
        return rows if buckets is None else rows.filter(F.col(self.bucket).isin(list(buckets)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.bucket).agg(F.max_by("copy", "epoch").alias("copy"))

    def before(self, epoch: int, buckets: Iterable | None = None) -> DataFrame:
        """The state that batch ``epoch`` starts from, of all buckets or the given ones."""
        rows = self._rows(epoch, buckets)
        return rows.join(self._newest(rows), [self.bucket, "copy"], "left_semi").select(*self.columns)

    def replace(self, rows: DataFrame, epoch: int) -> None:
        """Make ``rows`` the whole state of their buckets as of the end of batch ``epoch``."""
        used = self._newest(self._rows(epoch, None)).withColumnRenamed("copy", "used")
        fresh = rows.select(*self.columns, F.lit(epoch).cast("long").alias("epoch")).join(used, self.bucket, "left")
        fresh = fresh.withColumn("copy", 1 - F.coalesce("used", F.lit(1))).drop("used")
        self.store.overwrite_partitions(fresh, self.name, [self.bucket, "copy"])
