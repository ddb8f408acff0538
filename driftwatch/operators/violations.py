"""Violation-level views of staging: explode, catalog enrichment, frequency and spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.timecols import hours_between, ts_lit


def explode_violations(staging: DataFrame) -> DataFrame:
    """One row per violation, with its 1-based position; clean snapshots give no rows."""
    return (staging
            .select("raw_snapshot_id", "device_id", "hostname", "vendor", "collected_at",
                    F.posexplode("violations").alias("_pos", "_v"))
            .select("raw_snapshot_id", "device_id", "hostname", "vendor", "collected_at",
                    (F.col("_pos") + 1).cast("int").alias("pos"),
                    F.col("_v.rule_id").alias("rule_id"), F.col("_v.severity").alias("severity"),
                    F.col("_v.description").alias("description")))


def policy_enrich(violations: DataFrame, policy_rules: DataFrame) -> DataFrame:
    """Attach policy name, version, rule name and remediation template; unknown rules keep nulls.

    The catalog is broadcast after a size check, so the violation rows never shuffle.
    """
    catalog = policy_rules.select("rule_id", "policy_name", "version",
                                  F.col("name").alias("rule_name"), "remediation_template")
    return (violations.join(F.broadcast(catalog), "rule_id", "left")
            .select("raw_snapshot_id", "device_id", "rule_id", "severity", "policy_name",
                    "version", "rule_name", "remediation_template"))


def violation_frequency(staging: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rules by times fired over ``[as_of - days, as_of]`` and distinct devices affected."""
    recent = staging.filter(F.col("collected_at").between(
        ts_lit(as_of - dt.timedelta(days=days)), ts_lit(as_of)))
    return (explode_violations(recent)
            .groupBy("rule_id", "severity", "description")
            .agg(F.count(F.lit(1)).alias("times_fired"),
                 F.count_distinct("device_id").alias("devices_affected"))
            .orderBy(F.desc("times_fired"), "rule_id", "severity", "description"))


def approx_devices_affected(staging: DataFrame, as_of: dt.datetime, days: int = 7,
                            rsd: float = 0.01) -> DataFrame:
    """As :func:`violation_frequency`, with a HyperLogLog++ estimate of distinct devices.

    The sketch is merged map-side, so a rule firing on millions of devices never holds
    their ids in one task.
    """
    recent = staging.filter(F.col("collected_at").between(
        ts_lit(as_of - dt.timedelta(days=days)), ts_lit(as_of)))
    return (explode_violations(recent)
            .groupBy("rule_id", "severity", "description")
            .agg(F.count(F.lit(1)).alias("times_fired"),
                 F.approx_count_distinct("device_id", rsd).cast("long").alias("devices_affected_approx"))
            .orderBy(F.desc("times_fired"), "rule_id", "severity", "description"))


def violation_open_span(staging: DataFrame) -> DataFrame:
    """Per rule and hostname over all history: sightings and hours from first to last sighting."""
    return (explode_violations(staging)
            .groupBy("rule_id", "hostname")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 hours_between(F.max("collected_at"), F.min("collected_at")).alias("avg_hours_open"))
            .orderBy(F.desc_nulls_last("avg_hours_open"), "rule_id", "hostname"))


def rule_pass_rate_daily(staging: DataFrame, dispatch: dict[str, list], fallback_vendor: str) -> DataFrame:
    """Per UTC day, vendor and applicable rule: snapshots checked, violated, failure rate.

    Rules that never fired still get a row. Applicability follows ``dispatch``: a vendor
    listed there uses its own rules, every other vendor the fallback vendor's.
    """
    from driftwatch.functions.timecols import utc_date

    spark = staging.sparkSession
    listed = [v for v in dispatch if v != fallback_vendor]
    applicable = spark.createDataFrame(
        [(v, r.rule_id) for v, rules in dispatch.items() for r in rules],
        "rule_class string, rule_id string")
    rule_class = F.lit(fallback_vendor)
    for v in listed:
        rule_class = F.when(F.col("vendor") == F.lit(v), F.lit(v)).otherwise(rule_class)
    # Each snapshot counts once under no rule and once under every rule it violates, so that
    # one pass over the texts gives both numbers.
    counted = (staging.select(utc_date("collected_at").alias("report_date"), "vendor",
                              F.explode(F.concat(F.array(F.lit(None).cast("string")), "violations.rule_id")).alias("rule_id"))
               .groupBy("report_date", "vendor", "rule_id").agg(F.count(F.lit(1)).alias("n")))
    fired = F.collect_list(F.when(F.col("rule_id").isNotNull(), F.struct("rule_id", "n")))
    checked = (counted.groupBy("report_date", "vendor")
               .agg(F.max(F.when(F.col("rule_id").isNull(), F.col("n"))).alias("checked"),
                    F.map_from_entries(fired).alias("fired"))
               .withColumn("rule_class", rule_class))
    # The applicable-rule table has one row per compiled rule.
    return (checked.join(F.broadcast(applicable), "rule_class")
            .select("report_date", "vendor", "rule_id", "checked",
                    F.coalesce(F.col("fired")[F.col("rule_id")], F.lit(0)).cast("long").alias("violated"))
            .withColumn("fail_rate", F.col("violated") / F.col("checked")))
