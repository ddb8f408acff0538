"""How collection went: outages per device and a report per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.timecols import hours_between
from driftwatch.operators.sequence import totals_before
from driftwatch.sources.landing import match_devices

MICROS_PER_MINUTE = 60_000_000.0


def collection_outages(failures: DataFrame, raw: DataFrame) -> DataFrame:
    """Every series of a device's failures without a success in between, and when it ended.

    Failures of one outage, and the success that ends it, have the same number of earlier
    successes. That number is the key they are grouped by.
    """
    successes = raw.filter(F.col("device_id").isNotNull() & F.col("collected_at").isNotNull()).select(
        "device_id", F.col("collected_at").alias("at")).distinct()
    failed = failures.dropDuplicates(["failure_id"]).select(
        "device_id", F.col("failed_at").alias("at"), "failure_id", "error")
    both = failed.unionByName(successes, allowMissingColumns=True).withColumn("tie", F.lit(0))
    counted = totals_before(both, successes.select("*", F.lit(1).alias("tie"), F.lit(1).alias("one")),
                            ["device_id"], "at", "tie", {"earlier": ("one", "sum")})
    failure = F.col("failure_id").isNotNull()
    return (counted.groupBy("device_id", "earlier")
            .agg(F.min(F.when(failure, F.col("at"))).alias("first_failed_at"),
                 F.max(F.when(failure, F.struct("at", "failure_id", "error"))).alias("last"),
                 F.count("failure_id").alias("failures"),
                 F.min(F.when(~failure, F.col("at"))).alias("recovered_at"))
            .filter("failures > 0")
            .select("device_id", "first_failed_at", F.col("last.at").alias("last_failed_at"), "failures",
                    F.col("last.error").alias("last_error"), "recovered_at",
                    hours_between(F.col("recovered_at"), F.col("first_failed_at")).alias("outage_hours")))


def run_report(runs: DataFrame, landed: DataFrame, failures: DataFrame, devices: DataFrame) -> DataFrame:
    """Per collection run: files and how long they took to land, devices collected and devices that failed.

    A device that failed and was then collected in the same run counts as collected.
    """
    folders = F.filter(F.split(F.regexp_replace("file_path", "[^/]*$", ""), "/"), lambda f: f.startswith("run-"))
    files = match_devices(landed.select("file_path", "landed_at"), devices).select(
        "landed_at", F.when(F.col("status") == "ingested", F.col("_dev_id")).alias("device_id"),
        F.explode(F.array_distinct(F.transform(folders, lambda f: F.substring(f, 5, 1 << 30)))).alias("pipeline_run"))
    lag = (F.unix_micros("landed_at") - F.unix_micros("started_at")) / F.lit(MICROS_PER_MINUTE)
    landing = files.join(runs, "pipeline_run").groupBy("pipeline_run").agg(
        F.count("*").alias("files"), F.avg(lag).alias("mean_lag_minutes"), F.max(lag).alias("max_lag_minutes"))
    tried = (files.filter(F.col("device_id").isNotNull()).select("pipeline_run", "device_id", F.lit(True).alias("ok"))
             .unionByName(failures.select("pipeline_run", "device_id", F.lit(False).alias("ok"))))
    outcome = (tried.groupBy("pipeline_run", "device_id").agg(F.bool_or("ok").alias("ok"))
               .groupBy("pipeline_run").agg(F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed")))
    return (runs.join(landing, "pipeline_run", "left").join(outcome, "pipeline_run", "left")
            .select("pipeline_run", "started_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                    for c in ("files", "succeeded", "failed")),
                    "mean_lag_minutes", "max_lag_minutes"))
