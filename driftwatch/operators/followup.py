"""What became of pushed fixes: whether they resolved their violation, and what to restore if not.

A push counts as applied when its status says it reached the device. Snapshots before or
after a push are found by running maxima over each device's events (:func:`totals_before`),
so no task holds a device's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.commands import REACHABLE_MARKERS
from driftwatch.operators.remediation import render_plan
from driftwatch.operators.sequence import totals_before

APPLIED = ("pushed", "committed")
# Sorts before every id, so that a query sees only events at earlier times.
BEFORE_ALL_IDS = -(1 << 63)


def applied_pushes(pushes: DataFrame) -> DataFrame:
    """Pushes that reached their device, each once."""
    return pushes.filter(F.col("status").isin(*APPLIED)).dropDuplicates(["push_id"])


def _mirrored(at: Column | str) -> Column:
    """The instant as far before 1970 as the given one is after: later becomes earlier."""
    return F.timestamp_micros(-F.unix_micros(at))


def verify_fixes(pushes: DataFrame, staging: DataFrame) -> DataFrame:
    """Per applied push: the device's next staged snapshot, and whether it no longer lists the rule.

    The next snapshot is the first one later than the push; id, time and answer are null
    while there is none.
    """
    asked = applied_pushes(pushes).select(
        "device_id", _mirrored("pushed_at").alias("at"), F.lit(BEFORE_ALL_IDS).alias("tie"),
        "push_id", "rule_id", "pushed_at")
    seen = staging.filter(F.col("device_id").isNotNull()).select(
        "device_id", _mirrored("collected_at").alias("at"), (-F.col("raw_snapshot_id")).alias("tie"),
        F.transform("violations", lambda v: v["rule_id"]).alias("rule_ids"))
    seen = seen.withColumn("snapshot", F.struct("at", "tie", "rule_ids"))
    found = totals_before(asked, seen, ["device_id"], "at", "tie", {"next": ("snapshot", "max")})
    return found.select(
        "push_id", "device_id", "rule_id", "pushed_at", (-F.col("next.tie")).alias("next_snapshot_id"),
        _mirrored("next.at").alias("checked_at"),
        (~F.array_contains("next.rule_ids", F.col("rule_id"))).alias("resolved"))


def rollbacks(pushes: DataFrame, raw: DataFrame) -> DataFrame:
    """Per applied push whose check found the device unreachable: the last configuration before it.

    A push without check output was not checked. Snapshots without text can't be restored
    and are passed over; the configuration is null where none is left.
    """
    reached = F.lit(False)
    for marker in REACHABLE_MARKERS:
        reached = reached | F.col("check_output").contains(marker)
    asked = applied_pushes(pushes).filter(~reached).select(
        "device_id", F.col("pushed_at").alias("at"), F.lit(BEFORE_ALL_IDS).alias("tie"), "push_id", "rule_id")
    usable = raw.filter(F.col("device_id").isNotNull() & (F.col("raw_config") != ""))
    seen = usable.select("device_id", F.col("collected_at").alias("at"), F.col("id").alias("tie"))
    seen = seen.withColumn("snapshot", F.struct("at", "tie"))
    found = totals_before(asked, seen, ["device_id"], "at", "tie", {"last": ("snapshot", "max")})
    wanted = found.select("push_id", "device_id", "rule_id", F.col("at").alias("pushed_at"),
                          F.col("last.tie").alias("rollback_snapshot_id")).checkpoint(eager=True)
    # Few snapshots are wanted: their ids pick them before any text is sent.
    text = usable.select(F.col("id").alias("rollback_snapshot_id"), F.col("raw_config").alias("rollback_config")).join(
        wanted.select("rollback_snapshot_id").distinct(), "rollback_snapshot_id", "left_semi")
    return (wanted.join(text, "rollback_snapshot_id", "left").dropDuplicates(["push_id"])
            .select("push_id", "device_id", "rule_id", "pushed_at", "rollback_snapshot_id", "rollback_config"))


def change_sets(staging: DataFrame, devices: DataFrame, policy_rules: DataFrame, fix_templates: DataFrame,
                pushes: DataFrame) -> DataFrame:
    """Per device, the commands of all safe fixes for its latest snapshot's violations.

    A fix pushed after that snapshot was taken is left out: the snapshot can't show it yet.
    """
    ready = render_plan(staging, devices, policy_rules, fix_templates).filter(F.col("status") == "ready")
    taken = staging.select("raw_snapshot_id", "collected_at")
    pushed = applied_pushes(pushes).groupBy("device_id", "rule_id").agg(F.max("pushed_at").alias("pushed_at"))
    waiting = (ready.join(taken, "raw_snapshot_id").join(pushed, ["device_id", "rule_id"], "left")
               .filter(F.col("pushed_at").isNull() | (F.col("pushed_at") <= F.col("collected_at"))))
    lines = F.sort_array(F.collect_list(F.struct("rule_id", "line_no", "command")))
    return (waiting.groupBy("device_id", "hostname", "raw_snapshot_id")
            .agg(F.sort_array(F.collect_set("rule_id")).alias("rule_ids"), lines.alias("_lines"))
            .select("device_id", "hostname", "raw_snapshot_id", "rule_ids", F.col("_lines.command").alias("commands")))
