"""Daily rollups of staged snapshots, and their upserts into stored daily tables.

Both rollups are single hash-partitioned aggregations with map-side partial
aggregation, so a device holding a large share of all snapshots costs one partial
row per task, not a hot reducer. Date ranges become ``collected_at`` ranges, which
Parquet row-group statistics and date partitions prune.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.timecols import start_of_day, ts_lit, utc_date

FLEET_DAILY = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("min_score", T.DoubleType()),
    T.StructField("max_score", T.DoubleType()),
    T.StructField("device_count", T.LongType()),
    T.StructField("violation_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

DEVICE_DAILY = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("min_score", T.DoubleType()),
    T.StructField("violations", T.LongType()),
])
# What a day's snapshots of a device under one name add up to. Such rows of the same key can be merged.
DAY_SUMS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("least", T.DoubleType()),
    T.StructField("greatest", T.DoubleType()),
    T.StructField("violations", T.LongType()),
    T.StructField("latest", T.DecimalType(38, 0)),
])
DEVICE_DAILY_COLUMNS = [f.name for f in DEVICE_DAILY.fields]
FLEET_DAILY_COLUMNS = [f.name for f in FLEET_DAILY.fields]


def restrict_dates(staging: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                   before: dt.datetime | None = None) -> DataFrame:
    """Keep staged rows collected on ``start..end`` (inclusive UTC dates) and before ``before``."""
    cond: Column | None = None

    def _and(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    if start is not None:
        _and(F.col("collected_at") >= ts_lit(start_of_day(start)))
    if end is not None:
        _and(F.col("collected_at") < ts_lit(start_of_day(end + dt.timedelta(days=1))))
    if before is not None:
        _and(F.col("collected_at") < ts_lit(before))
    return staging if cond is None else staging.filter(cond)


def day_sums(staging: DataFrame) -> DataFrame:
    """Score and violation sums of each UTC date, device and name, with the place of the latest snapshot."""
    # Time, then id, as one number: a hash aggregate can keep the greatest of numbers, not of structs.
    # Ids span less than 2 * 10^19.
    order = F.unix_micros("collected_at").cast("decimal(17,0)") * F.lit(Decimal(2 * 10**19)) + F.col("raw_snapshot_id")
    return (staging.groupBy(utc_date("collected_at").alias("report_date"), "device_id", "hostname", "vendor")
            .agg(F.sum("score").alias("total"), F.count("score").alias("n"), F.min("score").alias("least"),
                 F.max("score").alias("greatest"), F.sum("violation_count").alias("violations"),
                 F.max(order).alias("latest")))


def merge_day_sums(sums: DataFrame) -> DataFrame:
    """One row per date, device and name from several."""
    return sums.groupBy("report_date", "device_id", "hostname", "vendor").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.sum("violations").alias("violations"), F.max("latest").alias("latest"))


def device_daily_of(sums: DataFrame) -> DataFrame:
    """Device daily rows from day sums; a device with several names on a day gets its latest."""
    # A device rarely has two names on one day, so few rows are left to choose from.
    named = F.array_max(F.collect_list(F.struct("latest", "hostname", "vendor"))).alias("named")
    agg = sums.filter(F.col("device_id").isNotNull()).groupBy("report_date", "device_id").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_score"), F.min("least").alias("min_score"),
        F.sum("violations").cast("long").alias("violations"), named)
    return agg.select("report_date", "device_id", "named.hostname", "named.vendor", "avg_score", "min_score", "violations")


def fleet_daily_of(sums: DataFrame) -> DataFrame:
    """Fleet daily rows from day sums. Snapshots without a device count toward the scores, not toward devices."""
    per_device = sums.groupBy("report_date", "vendor", "device_id").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.sum("violations").alias("violations"))
    return per_device.groupBy("report_date", "vendor").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_score"), F.min("least").alias("min_score"),
        F.max("greatest").alias("max_score"), F.count("device_id").alias("device_count"),
        F.sum("violations").alias("violation_count")).withColumn("created_at", F.current_timestamp())


def device_daily(staging: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                 before: dt.datetime | None = None) -> DataFrame:
    """One row per UTC date and device: avg and min score, total violations, latest names."""
    rows = restrict_dates(staging, start, end, before).filter(F.col("device_id").isNotNull())
    return device_daily_of(day_sums(rows))


def fleet_daily(staging: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                before: dt.datetime | None = None, created_at: dt.datetime | None = None) -> DataFrame:
    """One row per UTC date and vendor: score statistics, distinct devices, total violations."""
    rows = restrict_dates(staging, start, end, before)
    created = F.current_timestamp() if created_at is None else ts_lit(created_at)
    return (rows.groupBy(utc_date("collected_at").alias("report_date"), "vendor")
            .agg(F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"),
                 F.count_distinct("device_id").cast("long").alias("device_count"),
                 F.sum("violation_count").cast("long").alias("violation_count"))
            .withColumn("created_at", created))


def _upsert(target: DataFrame, fresh: DataFrame, keys: list[str], replaced: list[str],
            kept: list[str], columns: list[str]) -> DataFrame:
    """Full outer merge on ``keys``: matched rows take ``replaced`` from fresh and keep ``kept``
    from the target; unmatched rows on either side pass through unchanged."""
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in replaced + kept],
                      F.lit(True).alias("_in_t"))
    f = fresh.select(*keys, *[F.col(c).alias(f"_f_{c}") for c in replaced + kept],
                     F.lit(True).alias("_in_f"))
    joined = t.join(f, keys, "full_outer")
    in_f = F.col("_in_f").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    out = [F.col(k) for k in keys]
    for c in replaced:
        out.append(F.when(in_f, F.col(f"_f_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    for c in kept:
        out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_f_{c}")).alias(c))
    return joined.select(*out).select(*columns)


def upsert_fleet_daily(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge on (report_date, vendor): metrics from fresh, created_at kept from the target."""
    return _upsert(target, fresh, ["report_date", "vendor"],
                   ["avg_score", "min_score", "max_score", "device_count", "violation_count"],
                   ["created_at"], FLEET_DAILY_COLUMNS)


def upsert_device_daily(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge on (report_date, device_id): metrics from fresh, stored hostname and vendor kept."""
    return _upsert(target, fresh, ["report_date", "device_id"],
                   ["avg_score", "min_score", "violations"], ["hostname", "vendor"],
                   DEVICE_DAILY_COLUMNS)
