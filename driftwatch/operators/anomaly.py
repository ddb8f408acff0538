"""Per-device anomaly detection on the daily table: z-scores, score drops, violation spikes.

For each device the latest daily point is compared with the mean and population
standard deviation of its last week, the latest point included. Everything is one
``groupBy(device_id)`` over the small daily table. Replaying many ``as_of`` dates
(backfill) copies each daily row into the windows that contain it and groups by
(device, as_of) once, instead of looping over dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.rounding import round_half_even_exact
from driftwatch.functions.timecols import as_of_date, start_of_day, ts_lit

ALERTS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("latest_score", T.DoubleType()),
    T.StructField("latest_violations", T.LongType()),
    T.StructField("avg_7day", T.DoubleType()),
    T.StructField("detected_at", T.TimestampType()),
    T.StructField("acknowledged", T.BooleanType()),
])
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
ALERT_KEY = ["device_id", "alert_type", "report_date"]

SCORE_DROP = "score_drop"
VIOLATION_SPIKE = "violation_spike"
NEW_VIOLATION = "new_violation"


def recent_days(device_daily: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Daily rows with ``report_date >= date(as_of) - days``.

    ``device_daily`` must already be limited to snapshots collected before ``as_of``.
    """
    lo = as_of_date(as_of) - dt.timedelta(days=days)
    return device_daily.filter(F.col("report_date") >= F.lit(lo))


def device_history(device_daily: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """The recent days, ordered by device and date."""
    return recent_days(device_daily, as_of, days).orderBy("device_id", "report_date")


def _z(latest: Column, mean: Column, std: Column) -> Column:
    z = F.round((latest - mean) / std, 9)
    return F.when(std < F.lit(1e-9), F.lit(0.0)).otherwise(z)


def _zscores(daily: DataFrame, group: list[str], min_days: int) -> DataFrame:
    latest = F.max(F.struct("report_date", "hostname", "vendor", "avg_score", "violations")).alias("_l")
    v = F.col("violations").cast("double")
    agg = (daily.groupBy(*group)
           .agg(F.count(F.lit(1)).alias("n_days"), latest,
                F.avg("avg_score").alias("_mean_s"), F.stddev_pop("avg_score").alias("_std_s"),
                F.sum("avg_score").alias("_sum_s"),
                F.avg(v).alias("_mean_v"), F.stddev_pop(v).alias("_std_v"), F.sum(v).alias("_sum_v"))
           .filter(F.col("n_days") >= min_days))
    return agg.select(
        *group, F.col("_l.hostname").alias("hostname"), F.col("_l.vendor").alias("vendor"),
        F.col("n_days").cast("long").alias("n_days"),
        F.col("_l.report_date").alias("latest_date"),
        F.col("_l.avg_score").alias("latest_score"),
        F.col("_l.violations").cast("long").alias("latest_violations"),
        _z(F.col("_l.avg_score"), F.col("_mean_s"), F.col("_std_s")).alias("z_score"),
        _z(F.col("_l.violations").cast("double"), F.col("_mean_v"), F.col("_std_v")).alias("z_violations"),
        # Baselines exclude the latest point.
        ((F.col("_sum_s") - F.col("_l.avg_score")) / (F.col("n_days") - 1)).alias("_base_s"),
        ((F.col("_sum_v") - F.col("_l.violations")) / (F.col("n_days") - 1)).alias("_base_v"),
    )


def device_zscores(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Per device: latest point and its z-scores of score and violations over the window."""
    return _zscores(history, ["device_id"], min_days).drop("_base_s", "_base_v")


def _alerts_from_z(z: DataFrame, threshold: float, detected_at: Column) -> DataFrame:
    drop = F.struct(
        F.lit(SCORE_DROP).alias("alert_type"),
        round_half_even_exact(F.col("z_score"), 2).alias("z_score"),
        round_half_even_exact(F.col("latest_score"), 1).alias("latest_score"),
        F.lit(None).cast("long").alias("latest_violations"),
        round_half_even_exact(F.col("_base_s"), 1).alias("avg_7day"))
    spike = F.struct(
        F.lit(VIOLATION_SPIKE).alias("alert_type"),
        round_half_even_exact(F.col("z_violations"), 2).alias("z_score"),
        F.lit(None).cast("double").alias("latest_score"),
        F.col("latest_violations").alias("latest_violations"),
        round_half_even_exact(F.col("_base_v"), 1).alias("avg_7day"))
    fired = F.array_compact(F.array(
        F.when(F.col("z_score") < -threshold, drop),
        F.when(F.col("z_violations") > threshold, spike)))
    return (z.filter((F.col("z_score") < -threshold) | (F.col("z_violations") > threshold))
            .select("*", detected_at.alias("detected_at"), F.explode(fired).alias("_a"))
            .select("device_id", "hostname", "vendor", "_a.alert_type",
                    F.col("latest_date").alias("report_date"), "_a.z_score", "_a.latest_score",
                    "_a.latest_violations", "_a.avg_7day", "detected_at",
                    F.lit(False).alias("acknowledged")))


def detect_alerts(history: DataFrame, as_of: dt.datetime, threshold: float = 2.0,
                  min_days: int = 3) -> DataFrame:
    """Score-drop and violation-spike alerts for one ``as_of``; one device may raise both."""
    z = _zscores(history, ["device_id"], min_days)
    return _alerts_from_z(z, threshold, ts_lit(as_of))


def score_drop_alerts(history: DataFrame, threshold: float = 2.0, min_days: int = 3) -> DataFrame:
    z = _zscores(history, ["device_id"], min_days).filter(F.col("z_score") < -threshold)
    return z.select("device_id", "hostname", "vendor",
                    round_half_even_exact(F.col("z_score"), 2).alias("z_score"),
                    round_half_even_exact(F.col("latest_score"), 1).alias("latest_score"),
                    round_half_even_exact(F.col("_base_s"), 1).alias("avg_7day"))


def violation_spike_alerts(history: DataFrame, threshold: float = 2.0, min_days: int = 3) -> DataFrame:
    z = _zscores(history, ["device_id"], min_days).filter(F.col("z_violations") > threshold)
    return z.select("device_id", "hostname", "vendor",
                    round_half_even_exact(F.col("z_violations"), 2).alias("z_score"),
                    "latest_violations",
                    round_half_even_exact(F.col("_base_v"), 1).alias("avg_7day"))


def alerts_by_run(device_daily: DataFrame, runs: list[dt.date], days: int = 7,
                  threshold: float = 2.0, min_days: int = 3) -> DataFrame:
    """Alerts of the daily runs at ``runs`` (each 00:00 UTC), with a ``run_date`` column.

    A run at ``D 00:00`` sees daily rows dated ``D - days .. D - 1``, so each daily row is
    copied into the (at most ``days``) listed runs whose window holds it, and all runs are
    scored in one aggregation grouped by (device, run).
    """
    if not runs:
        return device_daily.sparkSession.createDataFrame(
            [], T.StructType(ALERTS.fields + [T.StructField("run_date", T.DateType())]))
    first, last = min(runs), max(runs)
    window = F.sequence(F.date_add("report_date", 1), F.date_add("report_date", days))
    copies = (device_daily
              .filter((F.col("report_date") >= F.lit(first - dt.timedelta(days=days)))
                      & (F.col("report_date") < F.lit(last)))
              .withColumn("run_date", F.explode(window))
              .filter(F.col("run_date").isin(sorted(set(runs)))))
    z = _zscores(copies, ["device_id", "run_date"], min_days)
    detected = F.timestamp_seconds(F.unix_date("run_date").cast("long") * F.lit(86400))
    return _alerts_from_z(z, threshold, detected).withColumn("run_date", F.to_date("detected_at"))


def replay_alerts(device_daily: DataFrame, first: dt.date, last: dt.date, days: int = 7,
                  threshold: float = 2.0, min_days: int = 3) -> DataFrame:
    """Alerts of every daily run with ``as_of`` = first..last at 00:00 UTC, each identity once.

    When several runs raise the same (device, type, report date), the earliest run's row is
    kept, ``detected_at`` included.
    """
    runs = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return first_alert_per_identity(alerts_by_run(device_daily, runs, days, threshold, min_days).drop("run_date"))


def first_alert_per_identity(alerts: DataFrame) -> DataFrame:
    """One row per (device, type, report date): the earliest detection."""
    payload = [c for c in ALERT_COLUMNS if c not in ALERT_KEY and c != "detected_at"]
    first = F.min(F.struct("detected_at", *payload)).alias("_f")
    return (alerts.groupBy(*ALERT_KEY).agg(first)
            .select(*[F.col(c) if c in ALERT_KEY else F.col(f"_f.{c}").alias(c) for c in ALERT_COLUMNS]))


def run_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    return [start_of_day(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
