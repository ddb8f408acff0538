"""Violation sequences per device: sighting timelines, new-violation alerts, episodes, backlog.

An episode of rule r on a device is a maximal run of consecutive snapshots of that
device that all list r; it resolves at the device's next snapshot (which lacks r), or
is still open. Episode boundaries come from each snapshot's previous and next snapshot
(:func:`with_neighbors`), so no task ever holds a device's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.timecols import MICROS_PER_HOUR, hours_between, ts_lit
from driftwatch.operators.sequence import with_neighbors, with_ordinal
from driftwatch.operators.violations import explode_violations

ORDER = ["collected_at", "raw_snapshot_id"]


def violation_timeline(staging: DataFrame) -> DataFrame:
    """Per sighting of a rule on a device: previous and next sighting times of that rule."""
    sightings = (explode_violations(staging.filter(F.col("device_id").isNotNull()))
                 .select("device_id", "rule_id", "raw_snapshot_id", "collected_at"))
    n = with_neighbors(sightings, ["device_id", "rule_id"], ORDER, ["collected_at"])
    return n.select("device_id", "rule_id", "raw_snapshot_id", "collected_at",
                    F.col("prev_collected_at").alias("prev_violation"),
                    F.col("next_collected_at").alias("next_violation"))


def _with_rule_ids(staging: DataFrame) -> DataFrame:
    return (staging.filter(F.col("device_id").isNotNull())
            .select("device_id", "raw_snapshot_id", "collected_at", "violations",
                    F.transform("violations", lambda v: v["rule_id"]).alias("rule_ids")))


def changes_from_previous(sequence: DataFrame) -> DataFrame:
    """Per snapshot: the violations that its device's previous snapshot lacks, and the rules that only that one lists.

    ``sequence`` has violations and rule_ids of each snapshot, and the previous one's id and rule_ids under
    ``prev_``. All violations of a device's first snapshot are new.
    """
    before = F.coalesce("prev_rule_ids", F.array().cast("array<string>"))
    return sequence.select(
        "device_id", "raw_snapshot_id", "collected_at", F.col("prev_raw_snapshot_id").alias("previous_snapshot_id"),
        F.filter("violations", lambda v: ~F.array_contains(before, v["rule_id"])).alias("opened"),
        F.array_except(before, "rule_ids").alias("resolved"))


def violation_changes(staging: DataFrame) -> DataFrame:
    """:func:`changes_from_previous` over the whole history."""
    return changes_from_previous(with_neighbors(
        _with_rule_ids(staging), ["device_id"], ORDER, ["raw_snapshot_id", "rule_ids"], next_prefix=None))


def alerts_of_changes(changes: DataFrame) -> DataFrame:
    """A row per new violation of every snapshot that has a previous one."""
    return (changes.filter(F.col("previous_snapshot_id").isNotNull())
            .select("device_id", "raw_snapshot_id", "collected_at", "previous_snapshot_id", F.explode("opened").alias("_v"))
            .select("device_id", "raw_snapshot_id", "_v.rule_id", "_v.severity", "collected_at", "previous_snapshot_id"))


def new_violation_alerts(staging: DataFrame) -> DataFrame:
    """A row per rule in a snapshot that the device's previous snapshot did not list."""
    return alerts_of_changes(violation_changes(staging))


def episodes(staging: DataFrame, lengths: bool = False) -> DataFrame:
    """One row per violation episode: device, rule, severity, opened_at, last_seen,
    resolved_at (null while open); with ``lengths``, also ``snapshots``, the number of
    consecutive snapshots in the episode."""
    snaps = _with_rule_ids(staging)
    if lengths:
        snaps = with_ordinal(snaps, ["device_id"], ORDER)
    else:
        snaps = snaps.withColumn("seq", F.lit(0).cast("long"))
    snaps = with_neighbors(snaps, ["device_id"], ORDER, ["rule_ids", "collected_at"])
    sight = snaps.select(
        "device_id", "raw_snapshot_id", "collected_at", "next_collected_at", "seq",
        F.coalesce(F.col("prev_rule_ids"), F.array()).alias("_prev_ids"),
        F.col("next_rule_ids").alias("_next_ids"),
        F.explode("violations").alias("_v"))
    rule = F.col("_v.rule_id")
    starts = ~F.array_contains("_prev_ids", rule)
    ends = F.col("_next_ids").isNull() | ~F.array_contains(F.coalesce("_next_ids", F.array()), rule)
    bounds = (sight.withColumn("_start", starts).withColumn("_end", ends)
              .filter(F.col("_start") | F.col("_end"))
              .select("device_id", rule.alias("rule_id"), F.col("_v.severity").alias("severity"),
                      "raw_snapshot_id", "collected_at", "next_collected_at", "seq", "_start", "_end"))
    # Boundaries alternate start .. end within (device, rule): an end that is not itself a
    # start belongs to the episode opened by the boundary just before it.
    paired = with_neighbors(bounds, ["device_id", "rule_id"], ORDER, ["collected_at", "seq"],
                            next_prefix=None)
    out = (paired.filter("_end")
           .select("device_id", "rule_id", "severity",
                   F.when(F.col("_start"), F.col("collected_at"))
                   .otherwise(F.col("prev_collected_at")).alias("opened_at"),
                   F.col("collected_at").alias("last_seen"),
                   F.col("next_collected_at").alias("resolved_at"),
                   (F.col("seq") - F.when(F.col("_start"), F.col("seq")).otherwise(F.col("prev_seq")) + 1)
                   .alias("snapshots")))
    return out if lengths else out.drop("snapshots")


def repair_times(changes: DataFrame) -> DataFrame:
    """Per rule: episodes, resolved and open counts, mean hours to resolution.

    On a device, openings and resolutions of a rule take turns. So the hours of its resolved episodes add
    up to the sum of all resolution times less that of all openings but one that is still open: no
    opening needs to be matched with its resolution.
    """
    events = F.concat(F.transform("opened", lambda v: F.struct(v["rule_id"].alias("rule_id"), F.lit(True).alias("opens"))),
                      F.transform("resolved", lambda r: F.struct(r.alias("rule_id"), F.lit(False).alias("opens"))))
    time = F.unix_micros("collected_at").cast("decimal(17,0)").alias("time")
    # A rule that one snapshot lists twice opens once.
    event = changes.select("device_id", time, F.explode(F.array_distinct(events)).alias("e")).select("device_id", "time", "e.*")
    per_device = event.groupBy("device_id", "rule_id").agg(
        F.count_if("opens").alias("episodes"), F.count_if(~F.col("opens")).alias("resolved"),
        F.sum(F.when(F.col("opens"), -F.col("time")).otherwise(F.col("time"))).alias("span"),
        F.max(F.when(F.col("opens"), F.col("time"))).alias("last_opened"))
    is_open = F.col("episodes") > F.col("resolved")
    span = F.col("span") + F.when(is_open, F.col("last_opened")).otherwise(0)
    return per_device.groupBy("rule_id").agg(
        F.sum("episodes").alias("episodes"), F.sum("resolved").alias("resolved"),
        F.count_if(is_open).alias("open_episodes"),
        F.try_divide(F.sum(span).cast("double") / MICROS_PER_HOUR, F.sum("resolved")).alias("mean_hours"))


def mttr_episodes(staging: DataFrame) -> DataFrame:
    """:func:`repair_times` over the whole history."""
    return repair_times(violation_changes(staging))


def open_violation_backlog(staging: DataFrame, policy_rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Episodes open at ``as_of`` (built from snapshots before it), their age and fix template."""
    before = staging.filter(F.col("collected_at") < ts_lit(as_of))
    open_ep = episodes(before).filter(F.col("resolved_at").isNull())
    templates = policy_rules.select("rule_id", "remediation_template")
    return (open_ep.join(F.broadcast(templates), "rule_id", "left")
            .select("device_id", "rule_id", "severity", "opened_at", "last_seen",
                    hours_between(ts_lit(as_of), F.col("opened_at")).alias("hours_open"),
                    "remediation_template"))


def chronic_violations(staging: DataFrame) -> DataFrame:
    """Per device and rule over all history: how often a violation came back and for how long.

    episodes and resolved count violation episodes; total_hours_open and longest_hours_open
    sum and take the maximum of resolved episodes' durations (first sighting to the first
    clean snapshot); currently_open tells whether the device's latest snapshot lists the
    rule; first_opened is when the rule was first seen on the device. Most recurrent first.
    """
    ep = episodes(staging)
    resolved = F.col("resolved_at").isNotNull()
    hours = F.when(resolved, hours_between(F.col("resolved_at"), F.col("opened_at")))
    return (ep.groupBy("device_id", "rule_id")
            .agg(F.first("severity").alias("severity"),
                 F.count(F.lit(1)).alias("episodes"),
                 F.count_if(resolved).cast("long").alias("resolved"),
                 F.sum(hours).alias("total_hours_open"),
                 F.max(hours).alias("longest_hours_open"),
                 F.bool_or(~resolved).alias("currently_open"),
                 F.min("opened_at").alias("first_opened"))
            .orderBy(F.desc("episodes"), "device_id", "rule_id"))


def rule_fire_streaks(staging: DataFrame) -> DataFrame:
    """Per device and rule: the longest run of consecutive snapshots listing the rule, the
    run still open at the device's latest snapshot (0 if none), and the number of runs.
    Longest first."""
    ep = episodes(staging, lengths=True)
    open_run = F.when(F.col("resolved_at").isNull(), F.col("snapshots")).otherwise(F.lit(0))
    return (ep.groupBy("device_id", "rule_id")
            .agg(F.max("snapshots").cast("long").alias("longest_streak"),
                 F.max(open_run).cast("long").alias("current_streak"),
                 F.count(F.lit(1)).alias("streaks"))
            .orderBy(F.desc("longest_streak"), "device_id", "rule_id"))
