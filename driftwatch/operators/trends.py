"""Trend and report queries over the daily tables.

The daily tables are small (devices x days, vendors x days); windows here partition
by vendor only after the rollup, never over snapshot rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.timecols import as_of_date


def recent_days(daily: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Daily rows with ``date(as_of) - days <= report_date <= date(as_of)``."""
    d = as_of_date(as_of)
    return daily.filter((F.col("report_date") >= F.lit(d - dt.timedelta(days=days)))
                        & (F.col("report_date") <= F.lit(d)))


def compliance_trend(fleet_daily: DataFrame, as_of: dt.datetime, days: int = 30, frame_rows: int = 7) -> DataFrame:
    """Vendor daily averages over the last ``days`` with a rolling average over 7 rows (not days)."""
    w = Window.partitionBy("vendor").orderBy("report_date").rowsBetween(-(frame_rows - 1), 0)
    return (recent_days(fleet_daily, as_of, days)
            .select("report_date", "vendor", "avg_score",
                    F.avg("avg_score").over(w).alias("rolling_7day_avg"), "violation_count")
            .orderBy("vendor", "report_date"))


def drift_velocity(device_daily: DataFrame, as_of: dt.datetime, days: int = 7, min_rows: int = 3) -> DataFrame:
    """Least-squares slope of daily score per day, per (hostname, vendor), steepest fall first."""
    rows = recent_days(device_daily, as_of, days)
    day_no = F.unix_date("report_date").cast("double")
    return (rows.groupBy("hostname", "vendor")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.regr_slope("avg_score", day_no).alias("_slope"),
                 F.min("avg_score").alias("min_score_7d"), F.max("avg_score").alias("max_score_7d"),
                 F.avg("avg_score").alias("avg_score_7d"))
            .filter(F.col("_n") >= min_rows)
            .select("hostname", "vendor", F.round("_slope", 4).alias("score_change_per_day"),
                    "min_score_7d", "max_score_7d", "avg_score_7d")
            .orderBy("score_change_per_day", "hostname", "vendor"))


def weekly_fleet_summary(fleet_daily: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per vendor over the week: mean of daily means, worst score, violations, peak device count."""
    return (recent_days(fleet_daily, as_of, days).groupBy("vendor")
            .agg(F.avg("avg_score").alias("week_avg"), F.min("min_score").alias("week_min"),
                 F.sum("violation_count").cast("long").alias("total_violations"),
                 F.max("device_count").cast("long").alias("devices"))
            .orderBy("vendor"))


def weekly_daily_trend(fleet_daily: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per day over the week: unweighted mean of vendor averages and total violations."""
    return (recent_days(fleet_daily, as_of, days).groupBy("report_date")
            .agg(F.avg("avg_score").alias("fleet_avg"),
                 F.sum("violation_count").cast("long").alias("violations"))
            .orderBy("report_date"))


def worst_devices(device_daily: DataFrame, as_of: dt.datetime, days: int = 7, k: int = 10) -> DataFrame:
    """The k (hostname, vendor) groups with the lowest mean daily score over the week."""
    return (recent_days(device_daily, as_of, days).groupBy("hostname", "vendor")
            .agg(F.avg("avg_score").alias("week_avg"),
                 F.sum("violations").cast("long").alias("total_violations"))
            .orderBy("week_avg", "hostname", "vendor")
            .limit(k))
