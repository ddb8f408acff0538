"""Relational database tables through Spark's JDBC source.

Reads split the id range into ``partitions`` parallel queries (Spark's
``partitionColumn``/``lowerBound``/``upperBound``), so no row is lost or read twice at
range edges; the bounds come from one min/max query. Writes append or overwrite with a
batch size. The connection URL and driver come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
                properties: dict[str, str] | None = None) -> None:
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, id_column: str = "id", partitions: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` id ranges."""
    base = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        base = base.option(k, v)
    bounds = (base.option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = base.option("dbtable", table)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", id_column).option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1).option("numPartitions", partitions).load())
