"""Deal documents to shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns several points on a ring. A document goes clockwise from the hash of its id to
the next point. A full shard lets its surplus go on clockwise to the next point whose shard has
room. The bound is the even share, so shard sizes differ by one row at most, and a change of
shards moves few rows besides the surplus.

The ring is cut into SLICES equal slices. Spark counts the rows of each slice; from those
counts alone, whose number is fixed, the driver works out which run of rows of each slice goes
to which shard. Rows are then numbered within their slice, each slice on its own.

Null and empty texts count 1 byte. Rows with a null id are placed by their text.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.session import ensure_checkpoint_dir

SLICES = 1 << 14
POINTS = 64
SHARDS = 8


def ring(n_shards: int, points: int = POINTS, slices: int = SLICES) -> list[tuple[int, int]]:
    """(slice, shard) of every virtual node, clockwise."""
    step = 0x9E3779B97F4A7C15

    def place(shard: int, k: int) -> int:
        x = ((shard + 1) * 1_000_003 + k) * step % (1 << 64)
        return (x ^ (x >> 29)) * step % (1 << 64) % slices

    return sorted((place(s, k), s) for s in range(n_shards) for k in range(points))


def deal(counts: dict[int, int], n_shards: int, points: int = POINTS, slices: int = SLICES) -> list[tuple]:
    """Runs of rows as (slice, first row, end row, shard, slot of the first row), from the rows per slice."""
    nodes = ring(n_shards, points, slices)
    places = [p for p, _ in nodes]
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    slots, runs, surplus = [0] * n_shards, [], []

    def give(piece: int, first: int, n: int, shard: int) -> int:
        taken = min(n, room[shard])
        if taken:
            runs.append((piece, first, first + taken, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
        return taken

    for piece in sorted(counts):
        at = bisect_left(places, piece) % len(nodes)
        taken = give(piece, 0, counts[piece], nodes[at][1])
        if taken < counts[piece]:
            surplus.append((piece, taken, at))
    for piece, first, at in surplus:
        while first < counts[piece]:
            at = (at + 1) % len(nodes)
            first += give(piece, first, counts[piece] - first, nodes[at][1])
    return runs


def shard_rows(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Adds shard and slot (numbered from 0 without gaps in each shard). `docs` has doc_id, size and text_crc32."""
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text_crc32", "size"))
    placed = docs.withColumn("place", place).withColumn("piece", F.pmod("place", F.lit(SLICES)).cast("int")).checkpoint()
    counts = {r["piece"]: r["count"] for r in placed.groupBy("piece").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        deal(counts, n_shards), "piece int, first long, until long, shard int, first_slot long"
    )
    order = Window.partitionBy("piece").orderBy("place", "doc_id", "text_crc32", "size")
    numbered = placed.withColumn("row", F.row_number().over(order).cast("long") - 1)
    return (
        numbered.join(F.broadcast(runs), "piece")
        .filter((F.col("row") >= F.col("first")) & (F.col("row") < F.col("until")))
        .withColumn("slot", F.col("first_slot") + F.col("row") - F.col("first"))
        .drop("place", "piece", "first", "until", "first_slot", "row")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
