"""Jobs: the writing side of the pipeline, each safe to rerun.

* :func:`transform_job` stages raw snapshots not yet staged (anti-join, score, append).
* :func:`rollup_backfill` rebuilds both daily tables for a date range and upserts them.
* :func:`anomaly_job` detects alerts for one ``as_of`` and appends unseen ones.
* :func:`alert_history_backfill` replays detection over a range of days in one plan.
* :func:`deliver_alerts` stores numbered digests of pending alerts, then acknowledges them.
* :func:`quality_gate` reports the four staging checks and fails on any failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions import rules as R
from driftwatch.functions.timecols import as_of_date, ts_lit, utc_date
from driftwatch.operators import alerts as AL
from driftwatch.operators import anomaly as AN
from driftwatch.operators import episodes as EP
from driftwatch.operators import followup as FU
from driftwatch.operators import quality as Q
from driftwatch.operators import rollups as RU
from driftwatch.operators import staging as ST
from driftwatch.operators.sequence import with_position
from driftwatch.sources import landing as LD
from driftwatch.sources import tables as TB
from driftwatch.sources.store import Store

STAGING = "stg_compliance"
REJECTS = "stg_rejects"
FLEET_DAILY = "analytics_fleet_daily"
DEVICE_DAILY = "analytics_device_daily"
ALERTS = "anomaly_alerts"
OUTBOX = "notification_outbox"
RAW = "raw_snapshots"
LANDED_FILES = "landed_files"
SNAPSHOT_IDS = "snapshot_ids"
AUDIT = "audit_logs"
DEVICES = "devices"
QUALITY = "quality_checks"
CHANGE_SETS = "change_sets"

AUDIT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
RAW_STORED = T.StructType(TB.RAW_SNAPSHOTS.fields + [T.StructField("collected_date", T.DateType())])
# The ledger of landed files: what was decided about each, and the id of its snapshot.
LANDED_FILES_SCHEMA = (T.StructType().add("file_path", "string").add("status", "string").add("device_id", "long")
                       .add("hostname", "string").add("vendor", "string").add("collected_at", "timestamp")
                       .add("pipeline_run", "string").add("landed_at", "timestamp").add("id", "long")
                       .add("folder_date", "string"))

ALERTS_STORED = T.StructType(AN.ALERTS.fields)
for _name, _type in AL.VIOLATION_COLUMNS.items():
    ALERTS_STORED = ALERTS_STORED.add(_name, _type)
# One row per digest, in a partition for each delivery run.
OUTBOX_SCHEMA = (T.StructType().add("digest_no", "long").add("alert_count", "long").add("payload", "string")
                 .add("alerts", T.ArrayType(T.StructType([T.StructField("rank", T.IntegerType())] + [
                     ALERTS_STORED[c] for c in AL.SENT_COLUMNS[1:]])))
                 .add("created_at", "timestamp").add("run", "long"))

CHANGE_SET_SCHEMA = (T.StructType().add("device_id", "long").add("hostname", "string").add("raw_snapshot_id", "long")
                     .add("rule_ids", T.ArrayType(T.StringType())).add("commands", T.ArrayType(T.StringType())))
QUALITY_SCHEMA = (T.StructType().add("check", "string").add("observed", "long")
                  .add("threshold", "double").add("passed", "boolean"))


# Up to this many ids of unstaged snapshots are broadcast, 8 bytes each.
BROADCAST_IDS = 1_000_000


def transform_job(raw: DataFrame, dispatch: dict[str, list[R.Rule]], store: Store) -> None:
    """Stage every raw snapshot that has no staging row yet; reject null configurations.

    What is left to do is found by ids and times alone. Only the collection dates with
    snapshots left are then read with their text, and of these only the snapshots left, if they are few enough
    for their ids to be sent to every task. A rerun with nothing left reads no text at all.
    Scoring is deterministic, so a retried task writes the same rows.
    """
    existing = store.read(STAGING, ST.STAGING_STORED)
    old_rejects = store.read(REJECTS, ST.REJECTS).select("raw_snapshot_id")
    done = existing.select("raw_snapshot_id").unionByName(old_rejects).select(F.col("raw_snapshot_id").alias("id"))
    left = raw.select("id", utc_date("collected_at").alias("day")).distinct().join(done, "id", "left_anti").checkpoint(eager=True)
    days = [r["day"] for r in left.select("day").distinct().collect()]
    if not days:
        return
    dated, day = [d for d in days if d is not None], utc_date("collected_at")
    wanted = F.lit(False)
    if dated:
        # The range of times is a filter that the Parquet scan can use.
        until = max(dated) + dt.timedelta(days=1)
        wanted = (F.col("collected_at") >= ts_lit(min(dated))) & (F.col("collected_at") < ts_lit(until)) & day.isin(dated)
    raw = raw.filter(wanted | day.isNull() if None in days else wanted)
    if left.count() <= BROADCAST_IDS:
        raw = raw.join(F.broadcast(left.select("id")), "id", "left_semi")
    fresh = ST.with_collected_date(ST.insert_new(existing, ST.stage(raw, dispatch)))
    # Sorted within each task by date, device and time, so Parquet row-group statistics
    # let later scans skip by device and time.
    store.append(fresh.sortWithinPartitions("collected_date", "device_id", "collected_at"),
                 STAGING, ["collected_date"])
    store.append(ST.rejects(raw).join(old_rejects, "raw_snapshot_id", "left_anti"), REJECTS)


def _reserve_ids(store: Store, n: int) -> int:
    """Reserve ``n`` snapshot ids for good and return the last one before them.

    The table's greatest number is the high-water mark; ids reserved by a run that stopped stay unused.
    """
    marks = store.read(SNAPSHOT_IDS, T.StructType().add("last_id", "long"))
    last = marks.agg(F.max("last_id")).first()[0] or LD.FIRST_ID - 1
    store.append(store.spark.range(1).select(F.lit(last + n).cast("long").alias("last_id")), SNAPSHOT_IDS)
    return last


def ingest_job(landed: DataFrame, devices: DataFrame, store: Store) -> int:
    """Append raw snapshots for landed files that match a supported device; return their number.

    A ledger keeps every file's path with what was decided and the id of its snapshot, by date
    folder, so a run looks at the folders it was given only. Ids are handed out before any text
    is written. A run that stopped after that left snapshots with an id but no row; the next run
    over the same files writes them under those ids. Texts are written once and go through a
    shuffle only where a path is repeated or the files are too many for a broadcast.
    """
    files = LD.file_decisions(landed, devices).checkpoint(eager=True)
    folders = [r[0] for r in files.select("folder_date").distinct().collect()]
    ledger = store.read(LANDED_FILES, LANDED_FILES_SCHEMA).filter(F.col("folder_date").isin(folders))
    fresh = files.join(ledger.select("file_path"), "file_path", "left_anti")
    numbered = with_position(fresh, [(F.col("status") != "ingested").asc(), F.col("file_path").asc()], "n")
    count = numbered.filter(F.col("status") == "ingested").count()
    if not numbered.isEmpty():
        last = _reserve_ids(store, count)
        ids = F.when(F.col("status") == "ingested", F.col("n") + last)
        store.append(numbered.withColumn("id", ids).select(*LANDED_FILES_SCHEMA.names), LANDED_FILES, ["folder_date"])
        ledger = store.read(LANDED_FILES, LANDED_FILES_SCHEMA).filter(F.col("folder_date").isin(folders))
    chosen = ledger.filter(F.col("status") == "ingested").join(files.select("file_path"), "file_path", "left_semi")
    dates = [r[0] for r in chosen.select(utc_date("collected_at")).distinct().collect()]
    stored = store.read(RAW, RAW_STORED).filter(F.col("collected_date").isin(dates)).select("id")
    times = landed.groupBy("file_path").agg(F.count("*").alias("times"))
    missing = chosen.join(stored, "id", "left_anti").join(times, "file_path").checkpoint(eager=True)
    if missing.isEmpty():
        return 0
    texts = landed.select("file_path", F.col("content").alias("raw_config"))
    once = texts.join(missing.filter("times = 1"), "file_path")
    repeated = texts.join(missing.filter("times > 1"), "file_path").dropDuplicates(["id"])
    new = once.unionByName(repeated).withColumn("collected_date", utc_date("collected_at")).select(*RAW_STORED.names)
    store.append(new.sortWithinPartitions("collected_date", "device_id", "collected_at"), RAW, ["collected_date"])
    return missing.count()


def rejected_files(store: Store) -> DataFrame:
    """Landed files that were not ingested, with the reason."""
    files = store.read(LANDED_FILES, LANDED_FILES_SCHEMA).filter(F.col("status") != "ingested")
    return files.select("file_path", F.col("status").alias("reason"), "landed_at")


def inventory_apply_job(devices: DataFrame, requests: DataFrame, referenced: DataFrame,
                        store: Store, version: str) -> DataFrame:
    """Apply change requests; write the inventory as a new version, the audit rows and the
    rejected requests. Returns the decided requests."""
    from driftwatch.operators import inventory as INV

    decided = INV.apply_requests(devices, requests, referenced)
    inventory = INV.final_inventory(devices, decided).withColumn("version", F.lit(version))
    store.overwrite_partitions(inventory, DEVICES, ["version"])
    existing = store.read(AUDIT, AUDIT_SCHEMA).select("request_id")
    store.append(INV.audit_rows(decided).join(existing, "request_id", "left_anti"), AUDIT)
    store.overwrite(decided.filter(~F.col("outcome").isin(*INV.ACCEPTED))
                    .select("request_id", "action", "device_id", "hostname", "outcome", "requested_at"),
                    f"request_rejects/version={version}")
    return decided


def inventory_version(store: Store, version: str) -> DataFrame:
    return (store.spark.read.parquet(store.path(DEVICES)).filter(F.col("version") == version)
            .select("id", "hostname", "ip", "vendor", "platform", "port"))


def audit_table(store: Store) -> DataFrame:
    return store.read(AUDIT, AUDIT_SCHEMA)


def raw_table(store: Store) -> DataFrame:
    return store.read(RAW, RAW_STORED).select(*[f.name for f in TB.RAW_SNAPSHOTS.fields])


def staged_table(store: Store) -> DataFrame:
    return store.read(STAGING, ST.STAGING_STORED).select(*ST.STAGING_COLUMNS)


def rollup_backfill(staging: DataFrame, store: Store, start: dt.date, end: dt.date,
                    run_at: dt.datetime | None = None) -> None:
    """Recompute both daily tables for ``start..end`` and upsert them; other dates stay.

    The merge reads only the touched date partitions of each stored table and rewrites
    exactly those partitions.
    """
    in_range = (F.col("report_date") >= F.lit(start)) & (F.col("report_date") <= F.lit(end))
    fresh_dev = RU.device_daily(staging, start, end)
    target_dev = store.read(DEVICE_DAILY, RU.DEVICE_DAILY).filter(in_range)
    merged_dev = RU.upsert_device_daily(target_dev, fresh_dev)
    store.overwrite_partitions(merged_dev, DEVICE_DAILY, ["report_date"])

    fresh_fleet = RU.fleet_daily(staging, start, end, created_at=run_at)
    target_fleet = store.read(FLEET_DAILY, RU.FLEET_DAILY).filter(in_range)
    merged_fleet = RU.upsert_fleet_daily(target_fleet, fresh_fleet)
    store.overwrite_partitions(merged_fleet, FLEET_DAILY, ["report_date"])


def device_daily_table(store: Store) -> DataFrame:
    return store.read(DEVICE_DAILY, RU.DEVICE_DAILY).select(*RU.DEVICE_DAILY_COLUMNS)


def fleet_daily_table(store: Store) -> DataFrame:
    return store.read(FLEET_DAILY, RU.FLEET_DAILY).select(*RU.FLEET_DAILY_COLUMNS)


def store_alerts(store: Store, fresh: DataFrame) -> int:
    """Append alerts whose identity is not stored yet."""
    new = AL.new_alerts(store.read(ALERTS, ALERTS_STORED), fresh).checkpoint(eager=True)
    store.append(new, ALERTS, ["report_date"])
    return new.count()


def alerts_table(store: Store) -> DataFrame:
    return store.read(ALERTS, ALERTS_STORED).select(*AN.ALERT_COLUMNS)


def anomaly_job(staging: DataFrame, store: Store, as_of: dt.datetime, days: int = 7,
                threshold: float = 2.0) -> int:
    """Detect alerts at ``as_of`` from the last ``days`` of daily rows and store new ones."""
    lo = as_of_date(as_of) - dt.timedelta(days=days)
    daily = RU.device_daily(staging, start=lo, before=as_of)
    return store_alerts(store, AN.detect_alerts(AN.device_history(daily, as_of, days), as_of, threshold))


def alert_history_backfill(staging: DataFrame, store: Store, first: dt.date, last: dt.date,
                           days: int = 7, threshold: float = 2.0) -> int:
    """Replay daily detection for runs at first..last 00:00 UTC; store each alert once."""
    daily = RU.device_daily(staging, start=first - dt.timedelta(days=days), end=last - dt.timedelta(days=1))
    return store_alerts(store, AN.replay_alerts(daily, first, last, days, threshold))


def violation_alert_job(staging: DataFrame, store: Store) -> int:
    """Put an alert into the queue for every rule that a device's snapshot newly violates."""
    staging = staging.checkpoint(eager=True)
    return store_alerts(store, AL.violation_alerts(EP.new_violation_alerts(staging), staging))


def deliver_alerts(store: Store, k: int = 20, only_newest: bool = False, now: dt.datetime | None = None) -> DataFrame:
    """Store digests of k pending alerts each, newest first, until none is pending; return the digests.

    An alert is sent once its digest stands in the outbox, and acknowledged after that. A run that
    was stopped in between left alerts that were sent but are still pending. They can only be in
    the outbox's latest run, so each run first acknowledges what that one holds: nothing is
    sent twice, and what was not stored is sent now. Digests are numbered on from those stored.
    With ``only_newest``, one digest is sent and the other alerts stay pending.
    """
    last = store.read(OUTBOX, OUTBOX_SCHEMA).agg(F.max("run").alias("run")).first()["run"]
    first_no = 0
    if last is not None:
        stored = _delivered(store, last)
        first_no = stored.agg(F.max("digest_no")).first()[0]
        left = store.read(ALERTS, ALERTS_STORED).filter(~F.col("acknowledged")).select("report_date")
        acknowledge_alerts(store, sent_alerts(stored).join(left, "report_date", "left_semi"))
    alerts = store.read(ALERTS, ALERTS_STORED)
    ranked = (AL.pending_alerts(alerts, k).withColumn("digest_no", F.lit(1).cast("long")) if only_newest
              else AL.queued_alerts(alerts, k))
    run = (last or 0) + 1
    created = F.current_timestamp() if now is None else ts_lit(now)
    fresh = AL.digests(ranked).withColumns({
        "digest_no": F.col("digest_no") + first_no, "created_at": created, "run": F.lit(run).cast("long")})
    store.append(fresh.select(*OUTBOX_SCHEMA.names), OUTBOX, ["run"])
    delivered = _delivered(store, run)
    acknowledge_alerts(store, sent_alerts(delivered))
    return delivered


def _delivered(store: Store, run: int) -> DataFrame:
    return store.read(OUTBOX, OUTBOX_SCHEMA).filter(F.col("run") == run)


def sent_alerts(digests: DataFrame) -> DataFrame:
    """The alerts of stored digests, one row each, with digest_no and rank."""
    return digests.select("digest_no", F.explode("alerts").alias("a")).select("digest_no", "a.*")


def notification_run(store: Store, k: int = 20, now: dt.datetime | None = None) -> DataFrame | None:
    """Send one digest of the k newest pending alerts. Returns them ranked, or None when nothing is pending."""
    sent = sent_alerts(deliver_alerts(store, k, only_newest=True, now=now))
    if sent.isEmpty():
        return None
    return sent.select("rank", "device_id", "alert_type", "report_date", "hostname", "vendor")


def acknowledge_alerts(store: Store, identities: DataFrame) -> None:
    """Mark the listed alert identities acknowledged, rewriting only their report dates."""
    alerts = store.read(ALERTS, ALERTS_STORED)
    touched = identities.select("report_date").distinct()
    part = alerts.join(touched, "report_date", "left_semi")
    updated = AL.acknowledge(part, identities).select(*[f.name for f in ALERTS_STORED.fields])
    store.overwrite_partitions(updated, ALERTS, ["report_date"])


def quality_gate(raw: DataFrame, staging: DataFrame, store: Store) -> None:
    """Store the four checks as rows, then raise if any failed."""
    store.overwrite(Q.gate_report(raw, staging), QUALITY)
    Q.enforce(quality_report(store))


def quality_report(store: Store) -> DataFrame:
    return store.read(QUALITY, QUALITY_SCHEMA)


def dispatch_fixes(staging: DataFrame, devices: DataFrame, policy_rules: DataFrame, fix_templates: DataFrame,
                   pushes: DataFrame, store: Store) -> None:
    """Store one change set per device with a fix left, then an audit row for each set that has none.

    A device gets one set per snapshot, so a rerun issues nothing. Audit rows come from the
    stored sets, so a stop between the two writes loses none.
    """
    staging = staging.checkpoint(eager=True)
    fresh = FU.change_sets(staging, devices, policy_rules, fix_templates, pushes)
    issued = issued_change_sets(store).select("device_id", "raw_snapshot_id")
    store.append(fresh.join(issued, ["device_id", "raw_snapshot_id"], "left_anti"), CHANGE_SETS)
    written = audit_table(store).filter(F.col("action") == "remediate").select("device_id", "detail")
    audit = issued_change_sets(store).select(
        F.lit(None).cast("long").alias("request_id"), "device_id", F.lit("remediate").alias("action"),
        F.lit("scheduler").alias("actor"), F.to_json(F.struct("raw_snapshot_id", "rule_ids")).alias("detail"),
        F.current_timestamp().alias("created_at"))
    store.append(audit.join(written, ["device_id", "detail"], "left_anti").select(*AUDIT_SCHEMA.names), AUDIT)


def issued_change_sets(store: Store) -> DataFrame:
    return store.read(CHANGE_SETS, CHANGE_SET_SCHEMA)


def rescore_history(raw: DataFrame, dispatch: dict[str, list[R.Rule]], store: Store,
                    start: dt.date | None = None, end: dt.date | None = None) -> None:
    """Re-evaluate staged history with a changed catalog, replacing the staged rows.

    Only the collection dates in range are rewritten (dynamic partition overwrite).
    """
    if start is not None:
        raw = raw.filter(F.col("collected_at") >= ts_lit(start))
    if end is not None:
        raw = raw.filter(F.col("collected_at") < ts_lit(end + dt.timedelta(days=1)))
    fresh = ST.with_collected_date(ST.stage(raw, dispatch))
    store.overwrite_partitions(fresh, STAGING, ["collected_date"])


__all__ = [
    "transform_job", "ingest_job", "rejected_files", "inventory_apply_job", "rollup_backfill", "anomaly_job",
    "alert_history_backfill", "store_alerts", "violation_alert_job", "deliver_alerts", "sent_alerts", "notification_run", "acknowledge_alerts", "quality_gate",
    "rescore_history", "staged_table", "raw_table", "device_daily_table", "fleet_daily_table",
    "alerts_table", "audit_table", "inventory_version",
]
