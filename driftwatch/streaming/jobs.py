"""Streaming jobs: file-source streams with checkpointed progress and idempotent sinks.

Each job reads files as they land (``readStream`` with an explicit schema) and writes
through ``foreachBatch``. Every batch write is keyed (anti-joins, batch numbers, or a
rewrite of exactly the date partitions it touches), so a batch replayed after a crash
or restart stores nothing twice, and the tables always equal the batch answer over
the rows that have arrived.

* :func:`ingest_stream`: landed files to raw snapshots.
* :func:`scoring_stream`: raw snapshots to staging, null configurations to rejects.
* :func:`rollup_stream`: staging to the device and fleet daily tables as days close
  behind a one-day event-time watermark; late rows are added to their day's sums; per
  closed day, anomaly detection runs and its alerts are stored once.
* :func:`live_compliance_stream`: each device's latest state (stateful aggregation).
* :func:`new_violation_stream`: violations that open and resolve, for alerts and repair times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from driftwatch.functions import rules as R
from driftwatch.functions.timecols import MICROS_PER_DAY, utc_date
from driftwatch.operators import anomaly as AN
from driftwatch.operators import episodes as EP
from driftwatch.operators import rollups as RU
from driftwatch.operators import staging as ST
from driftwatch.operators import views as V
from driftwatch.operators.sequence import with_neighbors
from driftwatch.plans import jobs as J
from driftwatch.sources import tables as TB
from driftwatch.sources.store import Store
from driftwatch.streaming.state import BatchState

ARRIVED = "stream_staged"
WATERMARK = "stream_watermark"
ALERT_RUNS = "stream_alert_runs"
LIVE = "live_compliance"
KPIS = "live_kpis"
DAY_SUMS = "stream_day_sums"
SUMMED_IDS = "stream_summed_ids"
CHANGES = "violation_changes"
POSITIONS = "device_positions"
DEVICE_DAYS = "device_days"

# The greatest collected_at so far, in microseconds.
WATERMARK_SCHEMA = T.StructType().add("latest", "long").add("part", "integer")
SUMMED_IDS_SCHEMA = T.StructType().add("raw_snapshot_id", "long").add("epoch", "long").add("collected_date", "date")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, processing_time: str | None = None,
           output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------------------- ingest

def ingest_stream(landed: DataFrame, devices: DataFrame, store: Store, checkpoint: str,
                  **trigger) -> StreamingQuery:
    """Landed files to raw snapshots; a file seen again (same path) adds nothing."""

    def batch(df: DataFrame, epoch: int) -> None:
        J.ingest_job(df, devices, store)

    return _start(landed, batch, checkpoint, **trigger)


# ---------------------------------------------------------------------- scoring

def scoring_stream(raw: DataFrame, dispatch: dict[str, list[R.Rule]], store: Store, checkpoint: str,
                   **trigger) -> StreamingQuery:
    """Raw snapshots to staging (first row per id wins) and null configurations to rejects.

    Each use of a batch reads its files again, with all columns. So a batch is read once, to test its texts.
    """

    def batch(df: DataFrame, epoch: int) -> None:
        rows = ST.rows_with_fired_rules(df, dispatch).checkpoint(eager=True)
        dates = [r[0] for r in rows.select(utc_date("collected_at")).distinct().collect()]
        existing = store.read(J.STAGING, ST.STAGING_STORED)
        if dates:
            existing = existing.filter(F.col("collected_date").isin(dates))
        fresh = ST.insert_new(existing, ST.stage(rows, dispatch))
        store.append(ST.with_collected_date(fresh), J.STAGING, ["collected_date"])
        old = store.read(J.REJECTS, ST.REJECTS).select("raw_snapshot_id")
        store.append(ST.rejects(rows).join(old, "raw_snapshot_id", "left_anti"), J.REJECTS)

    return _start(raw, batch, checkpoint, **trigger)


# ---------------------------------------------------------------------- rollups

def rollup_stream(staging: DataFrame, store: Store, checkpoint: str, lateness_days: int = 1,
                  detect: bool = True, days: int = 7, threshold: float = 2.0, **trigger) -> StreamingQuery:
    """Daily tables for closed days, repaired for late rows, plus per-day anomaly runs.

    Each batch adds its snapshots to the sums of their day and device. The event-time watermark is
    the greatest ``collected_at`` seen minus ``lateness_days``; a day is closed once the watermark
    passes its end. Daily rows are then made from the sums, for the days that just closed and for
    closed days with late rows, without reading their snapshots again. Rows without a time are left out.
    """
    sums = BatchState(store, DAY_SUMS, RU.DAY_SUMS, "report_date")
    marks = BatchState(store, WATERMARK, WATERMARK_SCHEMA, "part")

    def closed(latest: int) -> dt.date:
        return dt.date(1970, 1, 1) + dt.timedelta(days=latest // MICROS_PER_DAY - lateness_days - 1)

    def batch(df: DataFrame, epoch: int) -> None:
        fresh = _first_seen(store, df.drop("violations"), epoch)
        seen = fresh.agg(F.max(F.unix_micros("collected_at")).alias("latest"),
                         F.collect_set("collected_date").alias("dates")).first()
        if not seen["dates"]:
            return
        sums.replace(RU.merge_day_sums(sums.before(epoch, seen["dates"]).unionByName(RU.day_sums(fresh))), epoch)
        old = marks.before(epoch).first()
        latest = max(seen["latest"], old["latest"]) if old else seen["latest"]
        day = closed(old["latest"]) + dt.timedelta(days=1) if old else min(seen["dates"])
        dates = {d for d in seen["dates"] if d <= closed(latest)}
        while day <= closed(latest):
            dates.add(day)
            day += dt.timedelta(days=1)
        if dates:
            daily = sums.before(epoch + 1, dates)
            store.overwrite_partitions(RU.device_daily_of(daily), J.DEVICE_DAILY, ["report_date"])
            store.overwrite_partitions(RU.fleet_daily_of(daily).select(*RU.FLEET_DAILY_COLUMNS), J.FLEET_DAILY, ["report_date"])
            if detect:
                _recompute_alert_runs(store, sorted(dates), closed(latest), days, threshold)
        marks.replace(store.spark.createDataFrame([(latest, 0)], WATERMARK_SCHEMA), epoch)

    return _start(staging, batch, checkpoint, **trigger)


def _first_seen(store: Store, rows: DataFrame, epoch: int) -> DataFrame:
    """The batch's snapshots that no earlier batch had, each once, with their date.

    Only the ids stored for the same dates are looked at.
    """
    rows = (ST.with_collected_date(rows.filter(F.col("collected_at").isNotNull()))
            .dropDuplicates(["raw_snapshot_id"]).checkpoint(eager=True))
    dates = [r[0] for r in rows.select("collected_date").distinct().collect()]
    ids = store.read(SUMMED_IDS, SUMMED_IDS_SCHEMA).filter(F.col("collected_date").isin(dates) & (F.col("epoch") < epoch))
    fresh = rows.join(ids.select("raw_snapshot_id"), "raw_snapshot_id", "left_anti").checkpoint(eager=True)
    store.append(fresh.select("raw_snapshot_id", F.lit(epoch).cast("long").alias("epoch"), "collected_date"),
                 SUMMED_IDS, ["collected_date"])
    return fresh


def _recompute_alert_runs(store: Store, dates: list[dt.date], closed: dt.date, days: int, threshold: float) -> None:
    """Re-run detection for every daily run whose window holds a recomputed day.

    A run for closed day D happens at D + 1 00:00 and sees days D - days + 1 .. D.
    """
    runs = sorted({d + dt.timedelta(days=k) for d in dates for k in range(1, days + 1)
                   if d + dt.timedelta(days=k) <= closed + dt.timedelta(days=1)})
    if not runs:
        return
    daily = J.device_daily_table(store)
    z = AN.alerts_by_run(daily, runs, days, threshold)
    # A row without a device keeps each run's partition, so runs left without alerts lose the old ones.
    empty = store.spark.createDataFrame([(r,) for r in runs], "run_date date")
    store.overwrite_partitions(z.unionByName(empty, allowMissingColumns=True), ALERT_RUNS, ["run_date"])


def stream_alerts(store: Store) -> DataFrame:
    """Alerts of all closed-day runs so far, each identity from its earliest run."""
    runs = store.read(ALERT_RUNS, T.StructType(AN.ALERTS.fields + [T.StructField("run_date", T.DateType())]))
    return AN.first_alert_per_identity(runs.filter(F.col("device_id").isNotNull()).drop("run_date"))


def stream_device_daily(store: Store) -> DataFrame:
    return J.device_daily_table(store)


# -------------------------------------------------------------- live compliance

LIVE_BUCKETS = 64


def live_compliance_stream(staging: DataFrame, store: Store, checkpoint: str, **trigger) -> StreamingQuery:
    """Each device's latest staged snapshot; a late row never replaces a newer one.

    A streaming aggregation keeps one ordered struct per device in the state store and
    emits the devices that changed in each batch. The live table is split into hash
    buckets of device id; a batch rewrites only the buckets of its changed devices,
    keeping the greater struct per device (so replays are harmless), then refreshes the
    fleet KPIs from the live table.
    """
    latest = (staging.filter(F.col("device_id").isNotNull())
              .groupBy("device_id")
              .agg(F.max(F.struct("collected_at", "raw_snapshot_id", "hostname", "vendor", "score",
                                  F.transform("violations", lambda v: v["rule_id"]).alias("rule_ids")))
                   .alias("_l")))
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(LIVE_BUCKETS)).cast("int")

    def batch(df: DataFrame, epoch: int) -> None:
        changed = df.select("device_id", "_l").withColumn("bucket", bucket).checkpoint(eager=True)
        touched = [r[0] for r in changed.select("bucket").distinct().collect()]
        if not touched:
            return
        current = (store.read(LIVE, LIVE_STORED).filter(F.col("bucket").isin(touched))
                   .select("device_id", F.struct("collected_at", "raw_snapshot_id", "hostname", "vendor",
                                                 "score", "rule_ids").alias("_l"), "bucket"))
        merged = (current.unionByName(changed)
                  .groupBy("device_id", "bucket").agg(F.max("_l").alias("_l")))
        out = merged.select("device_id", "_l.raw_snapshot_id", "_l.hostname", "_l.vendor", "_l.score",
                            "_l.rule_ids", V.band(F.col("_l.score")).alias("band"), "_l.collected_at", "bucket")
        store.overwrite_partitions(out, LIVE, ["bucket"])
        store.overwrite(V.fleet_posture(live_table(store)), KPIS)

    return _start(latest, batch, checkpoint, output_mode="update", **trigger)


LIVE_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("raw_snapshot_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rule_ids", T.ArrayType(T.StringType())),
    T.StructField("band", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])
LIVE_STORED = T.StructType(LIVE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


# ------------------------------------------------------------ new violations

# Each device's last snapshot.
POSITION_SCHEMA = (T.StructType().add("device_id", "long").add("collected_at", "timestamp").add("raw_snapshot_id", "long")
                   .add("rule_ids", T.ArrayType(T.StringType())).add("bucket", "integer"))
POSITION_BUCKETS = 64
DEVICE_DAYS_SCHEMA = T.StructType().add("device_id", "long").add("collected_date", "date")
CHANGES_SCHEMA = (T.StructType().add("device_id", "long").add("raw_snapshot_id", "long").add("collected_at", "timestamp")
                  .add("previous_snapshot_id", "long").add("opened", TB.VIOLATIONS)
                  .add("resolved", T.ArrayType(T.StringType())).add("epoch", "long").add("collected_date", "date"))


def _append_arrived(store: Store, rows: DataFrame) -> None:
    """Store those of the batch's staged rows (one per snapshot) that are not stored yet."""
    dates = [r[0] for r in rows.select(utc_date("collected_at")).distinct().collect()]
    existing = store.read(ARRIVED, ST.STAGING_STORED).filter(F.col("collected_date").isin(dates))
    fresh = rows.select(*ST.STAGING_COLUMNS).join(existing.select("raw_snapshot_id"), "raw_snapshot_id", "left_anti")
    # The files to compare with are listed before the new ones are written.
    store.append(ST.with_collected_date(fresh).select(*ST.STAGING_STORED.names), ARRIVED, ["collected_date"])


def new_violation_stream(staging: DataFrame, store: Store, checkpoint: str, **trigger) -> StreamingQuery:
    """Violations that open and resolve from snapshot to snapshot, exact under late rows.

    Each device's last snapshot is kept as state. A device whose batch rows all come after it (the
    usual case) needs that row and the batch alone. For a device with a late row, its stored snapshots
    of the same day and of the nearest days before and after are read, and the changes of the late rows and of
    the snapshots right after them are decided again. Changes are only ever appended; the last
    decision on a snapshot counts (:func:`violation_changes_table`). Rows without a device or time are left out.
    """
    positions = BatchState(store, POSITIONS, POSITION_SCHEMA, "bucket")
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(POSITION_BUCKETS)).cast("int")

    def batch(df: DataFrame, epoch: int) -> None:
        rows = (df.filter(F.col("device_id").isNotNull() & F.col("collected_at").isNotNull())
                .select(*ST.STAGING_COLUMNS).dropDuplicates(["raw_snapshot_id"])
                .withColumns({"rule_ids": F.transform("violations", lambda v: v["rule_id"]), "bucket": bucket})
                .checkpoint(eager=True))
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:
            return
        _append_arrived(store, rows)
        last = positions.before(epoch, buckets)
        known = last.select("device_id", F.struct("collected_at", "raw_snapshot_id").alias("known"))
        placed = rows.select("device_id", "collected_at", "raw_snapshot_id").join(known, "device_id", "left")
        late = (placed.filter(F.struct("collected_at", "raw_snapshot_id") <= F.col("known"))
                .select("device_id").distinct().checkpoint(eager=True))
        day = utc_date("collected_at")
        new_days = placed.filter(~day.eqNullSafe(utc_date("known.collected_at")))
        store.append(new_days.select("device_id", day.alias("collected_date")).distinct(), DEVICE_DAYS)

        on_time = rows.join(late, "device_id", "left_anti")
        before = last.join(on_time, "device_id", "left_semi").drop("bucket")
        # The batch's rows are stored already, so the sequence is not stored again on its way to the changes.
        sequence = with_neighbors(
            on_time.select(*before.columns, "violations").unionByName(before, allowMissingColumns=True),
            ["device_id"], EP.ORDER, ["raw_snapshot_id", "rule_ids"], next_prefix=None, materialize=False, bucket_days=7)
        # The state rows themselves have no violations and were decided before.
        changes = EP.changes_from_previous(sequence.filter(F.col("violations").isNotNull()))
        changes = changes.filter((F.size("opened") > 0) | (F.size("resolved") > 0))
        if not late.isEmpty():
            changes = changes.unionByName(_changes_around(store, rows.join(late, "device_id", "left_semi")))
        changes = changes.withColumns({"epoch": F.lit(epoch).cast("long"), "collected_date": day})
        store.append(changes.select(*CHANGES_SCHEMA.names), CHANGES, ["collected_date"])

        newest = F.max(F.struct("collected_at", "raw_snapshot_id", "rule_ids")).alias("newest")
        merged = last.unionByName(rows.select(*last.columns)).groupBy("device_id", "bucket").agg(newest)
        positions.replace(merged.select("device_id", "newest.*", "bucket"), epoch)

    return _start(staging, batch, checkpoint, **trigger)


def _changes_around(store: Store, late_rows: DataFrame) -> DataFrame:
    """Changes of the late rows and of the snapshots right after them, from the days around them."""
    touched = late_rows.select("device_id", utc_date("collected_at").alias("collected_date")).distinct()
    in_order = Window.partitionBy("device_id").orderBy("collected_date")
    days = store.read(DEVICE_DAYS, DEVICE_DAYS_SCHEMA).join(touched, "device_id", "left_semi").distinct()
    around = days.withColumn("near", F.array(F.lag("collected_date").over(in_order), "collected_date",
                                             F.lead("collected_date").over(in_order)))
    around = (around.join(touched, ["device_id", "collected_date"], "left_semi")
              .select("device_id", F.explode("near").alias("collected_date"))
              .filter(F.col("collected_date").isNotNull()).distinct().checkpoint(eager=True))
    dates = [r[0] for r in around.select("collected_date").distinct().collect()]
    snapshots = (store.read(ARRIVED, ST.STAGING_STORED).filter(F.col("collected_date").isin(dates))
                 .join(around, ["device_id", "collected_date"], "left_semi")
                 .join(late_rows.select("raw_snapshot_id", F.lit(True).alias("late")), "raw_snapshot_id", "left")
                 .select("device_id", "raw_snapshot_id", "collected_at", "violations", "late",
                         F.transform("violations", lambda v: v["rule_id"]).alias("rule_ids")))
    sequence = with_neighbors(snapshots, ["device_id"], EP.ORDER, ["raw_snapshot_id", "rule_ids", "late"], next_prefix=None)
    return EP.changes_from_previous(sequence.filter("late or prev_late"))


def violation_changes_table(store: Store) -> DataFrame:
    """Per snapshot with a change: what opened and what resolved, by the last decision on it."""
    rows = store.read(CHANGES, CHANGES_SCHEMA)
    kept = F.struct(*[c for c in CHANGES_SCHEMA.names if c not in ("epoch", "collected_date")])
    return rows.groupBy("raw_snapshot_id").agg(F.max_by(kept, "epoch").alias("kept")).select("kept.*")


def new_violation_table(store: Store) -> DataFrame:
    return EP.alerts_of_changes(violation_changes_table(store))


def repair_time_table(store: Store) -> DataFrame:
    """Mean time to repair per rule, from the stored changes alone."""
    return EP.repair_times(violation_changes_table(store))


def raw_rows(store: Store) -> DataFrame:
    return J.raw_table(store)


def live_table(store: Store) -> DataFrame:
    return store.read(LIVE, LIVE_STORED).select(*[f.name for f in LIVE_SCHEMA.fields])


__all__ = [
    "file_stream", "ingest_stream", "scoring_stream", "rollup_stream", "live_compliance_stream",
    "new_violation_stream", "stream_alerts", "stream_device_daily", "violation_changes_table",
    "new_violation_table", "repair_time_table", "raw_rows", "live_table",
]
