"""API-shaped views over the layers: compliance results, snapshot listings, KPIs, bands.

Per-device "latest" and "k newest" lookups are run fleet-wide: ``max`` of an ordered
struct (partial aggregation map-side) or a per-device ranking with a window limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compliance_results(staging: DataFrame) -> DataFrame:
    """One result per staged snapshot: rule ids in list order, evaluated at collection time."""
    return staging.select(
        F.col("raw_snapshot_id").alias("id"), "device_id", "score",
        F.transform(F.coalesce("violations", F.array()), lambda v: v["rule_id"]).alias("violations"),
        F.col("collected_at").alias("evaluated_at"))


# Up to this many ids are sent to every task; more are joined by a shuffle.
MAX_SENT_IDS = 2_000_000


def rows_of_ids(rows: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """The rows whose ``id`` is among ``ids`` (or, with ``others``, is not); a null id equals a null id.

    The ids are counted first, so give them checkpointed. Up to ``MAX_SENT_IDS`` of them go to
    the rows, and wide rows stay where they are.
    """
    wanted = ids.select(F.col("id").alias("_id"))
    if ids.count() <= MAX_SENT_IDS:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, F.col("id").eqNullSafe(F.col("_id")), "left_anti" if others else "left_semi")


def once_per_id(rows: DataFrame) -> DataFrame:
    """One row per ``id``, for wide rows of which few repeat an id.

    Repeated ids are found on the id column alone, and only their rows are shuffled.
    """
    repeated = rows.groupBy("id").count().filter("count > 1").select("id").checkpoint(eager=True)
    if repeated.count() > MAX_SENT_IDS:
        return rows.dropDuplicates(["id"])
    copies = rows_of_ids(rows, repeated).dropDuplicates(["id"])
    return rows_of_ids(rows, repeated, others=True).unionByName(copies)


def snapshots(raw: DataFrame) -> DataFrame:
    """One listing row per distinct raw id, triggered by the scheduler."""
    return once_per_id(raw.select("id", "device_id", F.col("raw_config").alias("config"), "collected_at",
                                  F.lit("scheduler").alias("triggered_by")))


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total ``order``, without a single-task window.

    The data is range-sorted across partitions and checkpointed, so the per-partition
    row counts and the rows they number come from the same files. Partition offsets
    (one row per partition) are prefix-summed and broadcast back; rows stay in order.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    frozen = ordered.checkpoint(eager=True)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (frozen.groupBy("_pid")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (frozen.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .select(name, *df.columns))


def compliance_history(results: DataFrame) -> DataFrame:
    """Every result newest first (evaluated_at, then id, descending), with its position."""
    return with_position(results, [F.desc("evaluated_at"), F.desc("id")])


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (partial aggregation map-side)."""
    best = F.max(F.struct(*order, *[c for c in payload if c not in order])).alias("_b")
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_b.{c}").alias(c) for c in payload]))


def latest_compliance(results: DataFrame, device_id: int | None = None) -> DataFrame:
    """Each device's newest result (greatest evaluated_at, then id), or one device's."""
    if device_id is not None:
        results = results.filter(F.col("device_id") == F.lit(device_id))
    return latest_per_key(results, "device_id", ["evaluated_at", "id"],
                          ["id", "score", "violations", "evaluated_at"]).select(
        "device_id", "id", "score", "violations", "evaluated_at")


def recent_snapshots(raw: DataFrame, k: int = 10, device_id: int | None = None) -> DataFrame:
    """Each device's k newest snapshots (collected_at, then id, descending) with their rank.

    Ranking uses narrow columns, and the rank limit is applied inside each task before the
    shuffle, so a device with millions of snapshots ships at most k rows per task. Config
    text is fetched only for the kept ids (a size-checked broadcast of k ids per device).
    """

    if device_id is not None:
        raw = raw.filter(F.col("device_id") == F.lit(device_id))
    keys = (raw.filter(F.col("device_id").isNotNull()).select("id", "device_id", "collected_at")
            .dropDuplicates(["id"]))
    w = Window.partitionBy("device_id").orderBy(F.desc("collected_at"), F.desc("id"))
    ranked = keys.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    text = (raw.select("id", F.col("raw_config").alias("config"))
            .join(ranked.select("id"), "id", "left_semi")
            .dropDuplicates(["id"]))
    return (ranked.join(text, "id")
            .select("device_id", "rank", "id", "config", "collected_at",
                    F.lit("scheduler").alias("triggered_by")))


def band(score: Column) -> Column:
    """Dashboard risk band on the unrounded score: ok >= 80, medium >= 50, else high."""
    return (F.when(score >= 80, F.lit("ok")).when(score >= 50, F.lit("medium")).otherwise(F.lit("high")))


def score_bands(results: DataFrame) -> DataFrame:
    return results.select(
        "id", "device_id", F.round("score", 0).cast("long").alias("score_rounded"),
        band(F.col("score")).alias("band"),
        F.coalesce(F.size("violations"), F.lit(0)).cast("long").alias("violation_count"))


def dashboard_kpis(results: DataFrame) -> DataFrame:
    """Mean score rounded half up, number of results and total violations."""
    n_viol = F.when(F.col("violations").isNull(), F.lit(0)).otherwise(F.size("violations"))
    return results.agg(
        F.round(F.avg("score"), 0).cast("long").alias("avg_score"),
        F.count(F.lit(1)).cast("long").alias("result_count"),
        F.sum(n_viol).cast("long").alias("total_violations"))


def fleet_posture(latest: DataFrame) -> DataFrame:
    """Devices and mean score per (vendor, band) over each device's latest result."""
    return (latest.withColumn("band", band(F.col("score")))
            .groupBy("vendor", "band")
            .agg(F.count(F.lit(1)).cast("long").alias("devices"), F.avg("score").alias("avg_score")))
