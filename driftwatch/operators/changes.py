"""Configuration change and collection tracking over raw snapshots.

* config diffs between consecutive snapshots of a device, and daily churn;
* gaps in collection, hostnames a device was seen under, stale devices;
* snapshots whose identity disagrees with the inventory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import packed_line_diff, packer, text_sample
from driftwatch.functions.timecols import hours_between, ts_lit, utc_date
from driftwatch.operators.sequence import with_neighbors
from driftwatch.operators.views import latest_per_key, recent_snapshots

# A device with more snapshots than this in a bucket has them cut into time slices: a task sorts whole texts.
HOT_TEXTS = 100_000


def diff_snapshots(raw: DataFrame) -> DataFrame:
    """The snapshots that config diffs compare: raw rows with device and text (repeated ids
    are removed where the diff windows them, see :func:`config_diff`)."""
    return (raw.filter(F.col("device_id").isNotNull() & F.col("raw_config").isNotNull())
            .select("id", "device_id", "collected_at", "raw_config"))


def config_diff(raw: DataFrame, with_first: bool = False) -> DataFrame:
    """Lines added and removed against the device's previous snapshot (by time, then id).

    A device's first snapshot gives no row or, ``with_first``, one that has only its own columns.
    Lines are compared as sets, so reordering, repeats and moves between blocks are not
    seen. Each snapshot's text crosses one shuffle, bucketed by device and four weeks. It is packed
    before: a scan of well-compressed files reads far more text than a task can hold, and would
    write it to disk twice.
    """
    snaps = diff_snapshots(raw)
    sample = text_sample(snaps, "raw_config")
    packed = snaps.select("id", "device_id", "collected_at", packer(sample)(F.col("raw_config")).alias("packed"))
    n = with_neighbors(packed, ["device_id"], ["collected_at", "id"], ["id", "packed"], next_prefix=None,
                       drop_repeats_of="id", materialize=False, hot_rows=HOT_TEXTS, bucket_days=28)
    return ((n if with_first else n.filter(F.col("prev_id").isNotNull()))
            .select("device_id", F.col("id").alias("raw_snapshot_id"), F.col("prev_id").alias("previous_snapshot_id"),
                    "collected_at", packed_line_diff(sample)(F.col("packed"), F.col("prev_packed")).alias("diff"))
            .select("device_id", "raw_snapshot_id", "previous_snapshot_id", "collected_at", "diff.added", "diff.removed")
            .withColumn("changed", (F.size("added") > 0) | (F.size("removed") > 0)))


def config_change_log(raw: DataFrame) -> DataFrame:
    """Per device and UTC day: snapshots, snapshots that changed, lines added and removed."""
    # A snapshot without a time counts for its device, but no change can be dated by it.
    compared = F.col("previous_snapshot_id").isNotNull() & F.col("collected_at").isNotNull()

    def total(lines: str) -> Column:
        return F.coalesce(F.sum(F.when(compared, F.size(lines))), F.lit(0)).cast("long").alias(f"lines_{lines}")

    return (config_diff(raw, with_first=True).groupBy("device_id", utc_date("collected_at").alias("report_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("snapshots"),
                 F.count_if(compared & F.col("changed")).cast("long").alias("changes"),
                 total("added"), total("removed")))


def diff_report(raw: DataFrame) -> DataFrame:
    """Per device, its two latest configurations' different lines as text: removed lines, then added ones.

    Repeats count: of a line that occurs n times more often in one configuration, the last n
    there differ. Moved lines are no difference. Devices with one snapshot give no row.
    """
    usable = raw.filter(F.col("device_id").isNotNull() & F.col("raw_config").isNotNull())
    two = recent_snapshots(usable, 2)
    lines = F.transform(F.split("config", "\n", -1), lambda l: F.regexp_replace(l, r"\r\z", ""))
    placed = two.select("device_id", "rank", F.posexplode(lines).alias("at", "line")).filter("line != ''")

    def places(rank: int) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("rank") == rank, F.col("at"))))

    more = F.size("new") - F.size("old")
    surplus = F.when(more > 0, F.slice("new", -more, more)).otherwise(F.slice("old", more, -more))
    sides = (placed.groupBy("device_id", "line").agg(places(1).alias("new"), places(2).alias("old")).filter(more != 0)
             .select("device_id", "line", (more > 0).alias("is_new"), F.explode(surplus).alias("at"))
             .groupBy("device_id").agg(
                 F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new")).alias("removed"),
                 F.sort_array(F.collect_list(F.struct("is_new", "at", "line"))).alias("changes")))
    text = F.array_join(F.transform("changes", lambda c: F.concat(
        F.when(c["is_new"], F.lit("+ ")).otherwise(F.lit("- ")), c["line"])), "\n")
    pairs = (two.groupBy("device_id").agg(F.max(F.when(F.col("rank") == 1, F.col("id"))).alias("raw_snapshot_id"),
                                          F.max(F.when(F.col("rank") == 2, F.col("id"))).alias("previous_snapshot_id"))
             .filter(F.col("previous_snapshot_id").isNotNull()))
    names = latest_per_key(usable, "device_id", ["collected_at", "id"], ["hostname"])
    return (pairs.join(names, "device_id").join(sides, "device_id", "left")
            .select("device_id", "hostname", "raw_snapshot_id", "previous_snapshot_id",
                    F.coalesce("added", F.lit(0)).cast("long").alias("lines_added"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("lines_removed"),
                    F.coalesce(text, F.lit("No differences")).alias("diff")))


def collection_gaps(raw: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Consecutive collections of a device further apart than the threshold."""
    pairs = (raw.filter(F.col("device_id").isNotNull() & F.col("collected_at").isNotNull())
             .select("device_id", "collected_at").dropDuplicates())
    n = with_neighbors(pairs, ["device_id"], ["collected_at"], ["collected_at"], prev_prefix=None)
    gap = hours_between(F.col("next_collected_at"), F.col("collected_at"))
    return (n.filter(F.col("next_collected_at").isNotNull())
            .select("device_id", F.col("collected_at").alias("gap_start"),
                    F.col("next_collected_at").alias("gap_end"), gap.alias("gap_hours"))
            .filter(F.col("gap_hours") > F.lit(float(threshold_hours))))


def hostname_history(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Every (device, hostname) seen in snapshots, first and last sighting, and whether current."""
    seen = (raw.filter(F.col("device_id").isNotNull()).select("id", "device_id", "hostname", "collected_at")
            .dropDuplicates(["id"])
            .groupBy("device_id", "hostname")
            .agg(F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
                 F.count(F.lit(1)).cast("long").alias("snapshots")))
    current = devices.select(F.col("id").alias("device_id"), F.col("hostname").alias("_current"))
    return (seen.join(current, "device_id", "left")
            .select("device_id", "hostname", "first_seen", "last_seen", "snapshots",
                    F.coalesce(F.col("hostname") == F.col("_current"), F.lit(False)).alias("is_current")))


def stale_devices(devices: DataFrame, raw: DataFrame, as_of: dt.datetime, max_age_hours: float = 24.0) -> DataFrame:
    """Devices whose last collection up to ``as_of`` is older than ``max_age`` or missing."""
    last = (raw.filter(F.col("device_id").isNotNull() & (F.col("collected_at") <= ts_lit(as_of)))
            .groupBy("device_id").agg(F.max("collected_at").alias("last_collected")))
    cutoff = ts_lit(as_of - dt.timedelta(hours=max_age_hours))
    return (devices.select("id", "hostname", "vendor")
            .join(last, devices["id"] == last["device_id"], "left")
            .filter(F.col("last_collected").isNull() | (F.col("last_collected") < cutoff))
            .select("id", "hostname", "vendor", "last_collected",
                    hours_between(ts_lit(as_of), F.col("last_collected")).alias("hours_since")))


def snapshot_device_mismatch(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Raw snapshots whose device identity disagrees with the inventory, one row per issue."""
    snaps = raw.select("id", "device_id", "hostname", "vendor").dropDuplicates(["id"])
    inv = devices.select(F.col("id").alias("_dev_id"), F.col("hostname").alias("_dev_host"),
                         F.col("vendor").alias("_dev_vendor"))
    j = snaps.join(inv, snaps["device_id"] == inv["_dev_id"], "left")
    known = F.col("_dev_id").isNotNull()
    issues = F.array_compact(F.array(
        F.when(F.col("device_id").isNull(), F.lit("no_device_id")),
        F.when(F.col("device_id").isNotNull() & ~known, F.lit("unknown_device")),
        F.when(known & ~F.col("hostname").eqNullSafe(F.col("_dev_host")), F.lit("hostname_differs")),
        F.when(known & ~F.col("vendor").eqNullSafe(F.col("_dev_vendor")), F.lit("vendor_differs"))))
    return j.select("id", "device_id", F.explode(issues).alias("issue"))
