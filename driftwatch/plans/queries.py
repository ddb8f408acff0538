"""The named queries: each takes a session and a folder of input tables and returns a DataFrame.

Inputs are read from ``<folder>/<table>.parquet``. Queries that write (jobs) use a new
folder under the session's checkpoint directory for their tables and return what they
stored, read back. Time parameters are UTC instants; ``as_of`` replaces the wall clock so
results never depend on when a query runs.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions import rules as R
from driftwatch.functions.rounding import round_half_up
from driftwatch.functions.timecols import as_of_date, utc_date, utc_ts
from driftwatch.operators import alerts as AL
from driftwatch.operators import changes as CH
from driftwatch.operators import collection as CO
from driftwatch.operators import commands as CM
from driftwatch.operators import episodes as EP
from driftwatch.operators import followup as FU
from driftwatch.operators import inventory as INV
from driftwatch.operators import remediation as RM
from driftwatch.operators import report as REP
from driftwatch.operators import similarity as SIM
from driftwatch.operators import anomaly as AN
from driftwatch.operators import quality as Q
from driftwatch.operators import rollups as RU
from driftwatch.operators import staging as ST
from driftwatch.operators import trends as TR
from driftwatch.operators import views as V
from driftwatch.operators import violations as VI
from driftwatch.plans import jobs as J
from driftwatch.session import fresh_work_dir
from driftwatch.sources import landing as LD
from driftwatch.sources import tables as TB
from driftwatch.sources.store import Store

# Default reporting instant and the span of the fleet's snapshot history.
DEFAULT_AS_OF = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
BACKFILL_FIRST = dt.date(2025, 2, 8)
BACKFILL_LAST = dt.date(2025, 3, 3)
# Collection run up to which staging is assumed complete in the incremental examples.
STAGED_THROUGH_RUN = 11400002400
ROLLUP_TARGET_RUN = 11400002000


# ---------------------------------------------------------------------------- inputs

def catalog(spark: SparkSession, folder: str) -> list[R.Rule]:
    return R.load_catalog(TB.policy_rules(spark, folder))


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging computed in-plan from raw snapshots with the built-in rules (not stored)."""
    return ST.stage(TB.raw_snapshots(spark, folder), ST.builtin_dispatch(catalog(spark, folder)))


def staging_through_run(spark: SparkSession, folder: str, run: int) -> DataFrame:
    """Staging as it stood once collection runs up to ``run`` were transformed."""
    raw = TB.raw_snapshots(spark, folder)
    raw = raw.filter(F.col("pipeline_run").cast("decimal(38,0)") <= F.lit(run))
    return ST.stage(raw, ST.builtin_dispatch(catalog(spark, folder)))


def staging_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A staging load without de-duplication: one row per raw row with a configuration."""
    raw = TB.raw_snapshots(spark, folder)
    scored = ST.score_rows(raw.drop("pipeline_run"), ST.builtin_dispatch(catalog(spark, folder)))
    return scored.select(F.col("id").alias("raw_snapshot_id"), "device_id", "hostname", "vendor",
                         "score", "violations", "violation_count", "collected_at")


def _device_daily_before(spark, folder, as_of, days) -> DataFrame:
    lo = as_of_date(as_of) - dt.timedelta(days=days)
    return RU.device_daily(staging(spark, folder), start=lo, before=as_of)


def _fleet_daily_before(spark, folder, as_of, days) -> DataFrame:
    lo = as_of_date(as_of) - dt.timedelta(days=days)
    return RU.fleet_daily(staging(spark, folder), start=lo, before=as_of)


def _alert_history(spark, folder, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    daily = RU.device_daily(staging(spark, folder), start=first - dt.timedelta(days=7),
                            end=last - dt.timedelta(days=1))
    return AN.replay_alerts(daily, first, last)


# ---------------------------------------------------------------- staging and rules

def staging_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental transform into a new store and return the staged table."""
    store = Store(spark, fresh_work_dir(spark, "staging"))
    J.transform_job(TB.raw_snapshots(spark, folder), ST.builtin_dispatch(catalog(spark, folder)), store)
    return J.staged_table(store)


def evaluate_policies(spark: SparkSession, folder: str) -> DataFrame:
    return staging(spark, folder).select("raw_snapshot_id", "vendor", "violations")


def compliance_score(spark: SparkSession, folder: str) -> DataFrame:
    return staging(spark, folder).select("raw_snapshot_id", "score", "violation_count")


def rule_hit_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each built-in rule predicate on every snapshot, whatever its vendor."""
    raw = TB.spread_for_cpu(TB.raw_snapshots(spark, folder).filter(F.col("raw_config").isNotNull())
                            .select("id", "raw_config"))
    hits = raw.select(F.col("id").alias("raw_snapshot_id"),
                      *R.hit_columns(R.builtin_rules(catalog(spark, folder))))
    return hits.dropDuplicates(["raw_snapshot_id"])


def custom_rule_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Stage with the built-in rules, then rescore that history with every enabled rule of the catalog.

    Both jobs need the same texts, which are read once and tested for the rules of both.
    """
    store = Store(spark, fresh_work_dir(spark, "rescored"))
    raw, rules = TB.raw_snapshots(spark, folder), catalog(spark, folder)
    builtin, enabled = ST.builtin_dispatch(rules), ST.enabled_dispatch(rules)
    tested = ST.rows_with_fired_rules(raw, builtin, enabled).checkpoint(eager=True)
    J.transform_job(tested, builtin, store)
    J.rescore_history(tested, enabled, store)
    return J.staged_table(store).select("raw_snapshot_id", "vendor",
                         F.transform("violations", lambda v: v["rule_id"]).alias("rule_ids"), "score")


def unprocessed_snapshots(spark: SparkSession, folder: str, through_run: int = STAGED_THROUGH_RUN,
                          limit: int | None = None) -> DataFrame:
    return ST.unprocessed(TB.raw_snapshots(spark, folder),
                          staging_through_run(spark, folder, through_run), limit)


def staging_insert_new(spark: SparkSession, folder: str, through_run: int = STAGED_THROUGH_RUN) -> DataFrame:
    target = staging_through_run(spark, folder, through_run)
    fresh = ST.stage(TB.raw_snapshots(spark, folder), ST.enabled_dispatch(catalog(spark, folder)))
    added = ST.insert_new(target, fresh)
    cols = ["raw_snapshot_id", "score", "violation_count"]
    return (target.select(*cols, F.lit("target").alias("source"))
            .unionByName(added.select(*cols, F.lit("fresh").alias("source"))))


def explode_violations(spark: SparkSession, folder: str) -> DataFrame:
    return VI.explode_violations(staging(spark, folder))


def policy_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return VI.policy_enrich(VI.explode_violations(staging(spark, folder)), TB.policy_rules(spark, folder))


def violations_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    js = F.to_json("violations")
    back = F.from_json(js, TB.VIOLATIONS)
    return st.select("raw_snapshot_id", js.alias("violations_json"),
                     F.coalesce(back == F.col("violations"), F.lit(False)).alias("roundtrip_equal"))


# ---------------------------------------------------------------------- rollups

def fleet_daily(spark: SparkSession, folder: str, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    return RU.fleet_daily(staging(spark, folder), start, end)


def device_daily(spark: SparkSession, folder: str, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    return RU.device_daily(staging(spark, folder), start, end)


def fleet_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    target = RU.fleet_daily(staging_through_run(spark, folder, ROLLUP_TARGET_RUN),
                            dt.date(2025, 2, 1), dt.date(2025, 2, 20),
                            created_at=dt.datetime(2025, 2, 21, tzinfo=dt.timezone.utc))
    fresh = RU.fleet_daily(staging(spark, folder), dt.date(2025, 2, 15), dt.date(2025, 3, 2),
                           created_at=DEFAULT_AS_OF)
    return RU.upsert_fleet_daily(target, fresh)


def device_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    target = RU.device_daily(staging_through_run(spark, folder, ROLLUP_TARGET_RUN),
                             dt.date(2025, 2, 1), dt.date(2025, 2, 20))
    fresh = RU.device_daily(staging(spark, folder), dt.date(2025, 2, 15), dt.date(2025, 3, 2))
    return RU.upsert_device_daily(target, fresh)


def daily_rollup_backfill(spark: SparkSession, folder: str, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Backfill both daily tables into a new store; return the device daily table.

    Staging is scored once and checkpointed (narrow rows), then read by the span lookup
    and both rollups.
    """
    st = staging(spark, folder).checkpoint(eager=True)
    if start is None or end is None:
        span = st.agg(F.min(utc_date("collected_at")).alias("lo"), F.max(utc_date("collected_at")).alias("hi")).first()
        start = start or span["lo"]
        end = end or span["hi"]
    store = Store(spark, fresh_work_dir(spark, "rollups"))
    if start is not None and end is not None:
        J.rollup_backfill(st, store, start, end)
    return J.device_daily_table(store)


# ---------------------------------------------------------------- trends and reports

def compliance_trend(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    return TR.compliance_trend(_fleet_daily_before(spark, folder, as_of, days), as_of, days)


def violation_frequency(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return VI.violation_frequency(staging(spark, folder), utc_ts(as_of))


def approx_devices_affected(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return VI.approx_devices_affected(staging(spark, folder), utc_ts(as_of))


def drift_velocity(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return TR.drift_velocity(_device_daily_before(spark, folder, as_of, 7), as_of)


def violation_open_span(spark: SparkSession, folder: str) -> DataFrame:
    return VI.violation_open_span(staging(spark, folder))


def weekly_fleet_summary(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return TR.weekly_fleet_summary(_fleet_daily_before(spark, folder, as_of, 7), as_of)


def weekly_daily_trend(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return TR.weekly_daily_trend(_fleet_daily_before(spark, folder, as_of, 7), as_of)


def worst_devices(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return TR.worst_devices(_device_daily_before(spark, folder, as_of, 7), as_of, k=k)


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per day and vendor: exact snapshot count and approximate 10th/50th/90th percentiles."""
    st = staging(spark, folder)
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (st.groupBy(utc_date("collected_at").alias("report_date"), "vendor")
            .agg(F.count(F.lit(1)).alias("snapshots"), q.alias("_q"))
            .select("report_date", "vendor", "snapshots", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# ---------------------------------------------------------------------- anomalies

def device_history(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return AN.device_history(_device_daily_before(spark, folder, as_of, days), as_of, days)


def device_zscores(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return AN.device_zscores(AN.recent_days(_device_daily_before(spark, folder, as_of, 7), as_of))


def score_drop_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      threshold: float = 2.0) -> DataFrame:
    return AN.score_drop_alerts(_device_daily_before(spark, folder, as_of, 7), threshold)


def violation_spike_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           threshold: float = 2.0) -> DataFrame:
    return AN.violation_spike_alerts(_device_daily_before(spark, folder, as_of, 7), threshold)


def anomaly_detection_run(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Detect and store alerts at ``as_of`` in a new store; return the stored alerts."""
    store = Store(spark, fresh_work_dir(spark, "alerts"))
    J.anomaly_job(staging(spark, folder), store, utc_ts(as_of))
    return J.alerts_table(store)


def alert_history_backfill(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST,
                           last: dt.date = BACKFILL_LAST) -> DataFrame:
    store = Store(spark, fresh_work_dir(spark, "alert-history"))
    J.alert_history_backfill(staging(spark, folder), store, first, last)
    return J.alerts_table(store)


def pending_alerts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return (AL.pending_alerts(_alert_history(spark, folder), k)
            .select("rank", "device_id", "alert_type", "report_date", "hostname", "vendor", "detected_at"))


def alert_digest(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return AL.digest(AL.pending_alerts(_alert_history(spark, folder), k))


def alert_notification_run(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Backfill the alert history into a new store, then send and acknowledge one digest."""
    store = Store(spark, fresh_work_dir(spark, "notify"))
    J.alert_history_backfill(staging(spark, folder), store, BACKFILL_FIRST, BACKFILL_LAST)
    sent = J.notification_run(store, k)
    if sent is None:
        return spark.createDataFrame([], "rank int, device_id bigint, alert_type string, report_date date, "
                                         "hostname string, vendor string")
    return sent


def alert_queue_delivery(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Queue score drops, violation spikes and new violations of the whole history, and send them all.

    Returns every alert with the number of its digest and its rank there.
    """
    store = Store(spark, fresh_work_dir(spark, "alert-queue"))
    scored = staging(spark, folder).checkpoint(eager=True)
    J.alert_history_backfill(scored, store, BACKFILL_FIRST, BACKFILL_LAST)
    J.violation_alert_job(scored, store)
    return J.sent_alerts(J.deliver_alerts(store, k)).select(
        "digest_no", "rank", "device_id", "alert_type", "raw_snapshot_id", "rule_id", "hostname", "vendor", "detected_at")


def weekly_anomaly_count(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         days: int = 7) -> DataFrame:
    as_of = utc_ts(as_of)
    alerts = _alert_history(spark, folder)
    lo = as_of - dt.timedelta(days=days)
    return alerts.agg(F.count_if(F.col("detected_at").between(F.lit(lo), F.lit(as_of)))
                      .cast("long").alias("anomalies"))


# -------------------------------------------------------------------- data quality

def quality_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_nulls(staging_all_rows(spark, folder))


def quality_score_range(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_score_range(staging_all_rows(spark, folder))


def quality_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_duplicates(staging_all_rows(spark, folder))


def quality_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_row_counts(TB.raw_snapshots(spark, folder), staging_all_rows(spark, folder))


def staging_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gate over staging and return the four rows it stored, whether it passed or failed."""
    store = Store(spark, fresh_work_dir(spark, "quality"))
    with suppress(Q.QualityGateError):
        J.quality_gate(TB.raw_snapshots(spark, folder), staging(spark, folder), store)
    return J.quality_report(store)


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each layer and the mean staged score; staging is scored once and
    checkpointed for the four aggregates that read it."""
    st = staging(spark, folder).checkpoint(eager=True)
    raw_rows = TB.raw_snapshots(spark, folder).agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))
    staged = st.agg(F.count(F.lit(1)).cast("long").alias("staged_rows"),
                    round_half_up(F.avg("score"), 1).alias("avg_score"))
    fleet = RU.fleet_daily(st).agg(F.count(F.lit(1)).cast("long").alias("fleet_daily_rows"))
    dev = RU.device_daily(st).agg(F.count(F.lit(1)).cast("long").alias("device_daily_rows"))
    daily = RU.device_daily(st, start=BACKFILL_FIRST - dt.timedelta(days=7), end=BACKFILL_LAST - dt.timedelta(days=1))
    alerts = (AN.replay_alerts(daily, BACKFILL_FIRST, BACKFILL_LAST)
              .agg(F.count(F.lit(1)).cast("long").alias("alert_rows")))
    # Five single-row aggregates side by side.
    return (raw_rows.crossJoin(staged).crossJoin(fleet).crossJoin(dev).crossJoin(alerts)
            .select("raw_rows", "staged_rows", "fleet_daily_rows", "device_daily_rows", "alert_rows", "avg_score"))


# --------------------------------------------------------------- API-shaped views

def compliance_results_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.compliance_results(staging(spark, folder))


def snapshots_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.snapshots(TB.raw_snapshots(spark, folder))


def compliance_history(spark: SparkSession, folder: str) -> DataFrame:
    return V.compliance_history(V.compliance_results(staging(spark, folder)))


def latest_compliance(spark: SparkSession, folder: str, device_id: int | None = None) -> DataFrame:
    return V.latest_compliance(V.compliance_results(staging(spark, folder)), device_id)


def recent_snapshots(spark: SparkSession, folder: str, k: int = 10, device_id: int | None = None) -> DataFrame:
    return V.recent_snapshots(TB.raw_snapshots(spark, folder), k, device_id)


def dashboard_kpis(spark: SparkSession, folder: str, latest_only: bool = False) -> DataFrame:
    results = V.compliance_results(staging(spark, folder))
    if latest_only:
        results = V.latest_compliance(results)
    return V.dashboard_kpis(results)


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    return V.score_bands(V.compliance_results(staging(spark, folder)))


def fleet_posture_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    latest = V.latest_per_key(staging(spark, folder), "device_id", ["collected_at", "raw_snapshot_id"],
                              ["vendor", "score"])
    return V.fleet_posture(latest)


# ------------------------------------------------------------- ingest and inventory

def snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files into a new raw store; return the rows it appended."""
    store = Store(spark, fresh_work_dir(spark, "ingest"))
    J.ingest_job(TB.landed_configs(spark, folder), TB.devices(spark, folder), store)
    return J.raw_table(store)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    devices = TB.devices(spark, folder)
    ingested = LD.file_decisions(TB.landed_configs(spark, folder), devices).filter(F.col("status") == "ingested")
    return LD.ingest_summary(ingested, devices)


def device_scan(spark: SparkSession, folder: str) -> DataFrame:
    return TB.devices(spark, folder).select("id", "hostname", "ip", "vendor", "platform")


def device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Devices named by id or by exact hostname anywhere in the change requests."""
    devices = TB.devices(spark, folder).select("id", "hostname", "ip", "vendor", "platform", "port")
    req = TB.device_requests(spark, folder)
    ids = req.select(F.col("device_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    hosts = req.select("hostname").filter(F.col("hostname").isNotNull()).distinct()
    by_id = devices.join(ids, "id", "left_semi")
    by_host = devices.join(hosts, "hostname", "left_semi")
    return by_id.unionByName(by_host).dropDuplicates(["id"])


# ------------------------------------------------------------ command output

def command_output_extract(spark: SparkSession, folder: str) -> DataFrame:
    return CM.extract_fields(TB.command_outputs(spark, folder))


def reachability_check(spark: SparkSession, folder: str) -> DataFrame:
    return CM.reachability(TB.command_outputs(spark, folder))


# ----------------------------------------------------------------- remediation

def remediation_plan(spark: SparkSession, folder: str) -> DataFrame:
    return RM.remediation_plan(staging(spark, folder), TB.devices(spark, folder),
                               TB.policy_rules(spark, folder), TB.fix_templates(spark, folder))


def remediation_plan_render(spark: SparkSession, folder: str) -> DataFrame:
    return RM.render_plan(staging(spark, folder), TB.devices(spark, folder),
                          TB.policy_rules(spark, folder), TB.fix_templates(spark, folder))


def policy_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    return RM.catalog_check(TB.policy_rules(spark, folder), TB.fix_templates(spark, folder))


def remediation_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Per pushed fix: whether the device's next snapshot no longer lists the violated rule."""
    return FU.verify_fixes(TB.remediation_pushes(spark, folder), staging(spark, folder))


def unsafe_push_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Per pushed fix that left its device unreachable: the configuration to restore."""
    return FU.rollbacks(TB.remediation_pushes(spark, folder), TB.raw_snapshots(spark, folder))


def remediation_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Issue one change set per device into a new store; return the issued sets."""
    store = Store(spark, fresh_work_dir(spark, "dispatch"))
    J.dispatch_fixes(staging(spark, folder), TB.devices(spark, folder), TB.policy_rules(spark, folder),
                     TB.fix_templates(spark, folder), TB.remediation_pushes(spark, folder), store)
    return J.issued_change_sets(store)


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a device's collection kept failing."""
    return CO.collection_outages(TB.collection_failures(spark, folder), TB.raw_snapshots(spark, folder))


def collection_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection run: devices collected and failed, and the time files took to land."""
    return CO.run_report(TB.collection_runs(spark, folder), TB.landed_configs(spark, folder),
                         TB.collection_failures(spark, folder), TB.devices(spark, folder))


def config_diff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the text of the lines that differ between its two latest configurations."""
    return CH.diff_report(TB.raw_snapshots(spark, folder))


def open_violation_backlog(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return EP.open_violation_backlog(staging(spark, folder), TB.policy_rules(spark, folder), utc_ts(as_of))


# ------------------------------------------------------------ sequences and changes

def violation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return EP.violation_timeline(staging(spark, folder))


def mttr_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return EP.mttr_episodes(staging(spark, folder))


def new_violation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return EP.new_violation_alerts(staging(spark, folder))


def config_diff(spark: SparkSession, folder: str) -> DataFrame:
    return CH.config_diff(TB.raw_snapshots(spark, folder)).select(
        "device_id", "raw_snapshot_id", "previous_snapshot_id", "added", "removed", "changed")


def config_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return CH.config_change_log(TB.raw_snapshots(spark, folder))


def collection_gaps(spark: SparkSession, folder: str, threshold_hours: float = 24.0) -> DataFrame:
    return CH.collection_gaps(TB.raw_snapshots(spark, folder), threshold_hours)


def hostname_history(spark: SparkSession, folder: str) -> DataFrame:
    return CH.hostname_history(TB.raw_snapshots(spark, folder), TB.devices(spark, folder))


def stale_devices(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  max_age_hours: float = 24.0) -> DataFrame:
    return CH.stale_devices(TB.devices(spark, folder), TB.raw_snapshots(spark, folder), utc_ts(as_of), max_age_hours)


def snapshot_device_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return CH.snapshot_device_mismatch(TB.raw_snapshots(spark, folder), TB.devices(spark, folder))


def rule_pass_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    return VI.rule_pass_rate_daily(staging(spark, folder), ST.builtin_dispatch(catalog(spark, folder)),
                                   R.FALLBACK_VENDOR)


# ------------------------------------------------------------- inventory changes

def _requests(spark: SparkSession, folder: str, action: str | None = None) -> DataFrame:
    req = TB.device_requests(spark, folder)
    return req if action is None else req.filter(F.col("action") == F.lit(action))


def _referenced(spark: SparkSession, folder: str) -> DataFrame:
    return INV.referenced_devices(TB.raw_snapshots(spark, folder), TB.command_outputs(spark, folder))


def device_insert(spark: SparkSession, folder: str) -> DataFrame:
    devices = TB.devices(spark, folder)
    decided = INV.apply_requests(devices, _requests(spark, folder, "create"),
                                 spark.createDataFrame([], "device_id long"))  # only deletes ask for references
    ok = F.col("outcome") == "inserted"
    return decided.select("request_id", "hostname", "outcome",
                          F.when(ok, F.coalesce("port", F.lit(INV.DEFAULT_PORT))).cast("int").alias("port"))


def device_update(spark: SparkSession, folder: str) -> DataFrame:
    devices = TB.devices(spark, folder)
    decided = INV.apply_requests(devices, _requests(spark, folder, "update"),
                                 spark.createDataFrame([], "device_id long"))  # only deletes ask for references
    after = (F.when((F.col("outcome") == "updated") & F.col("_renames"), F.col("hostname"))
             .otherwise(F.col("_host_before")))
    return decided.select("request_id", "device_id", "outcome", after.alias("hostname_after"))


def device_delete(spark: SparkSession, folder: str) -> DataFrame:
    devices = TB.devices(spark, folder)
    decided = INV.apply_requests(devices, _requests(spark, folder, "delete"), _referenced(spark, folder))
    return decided.select("request_id", "device_id", "outcome")


def device_inventory_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every request in order into a new store; return the new inventory version."""
    store = Store(spark, fresh_work_dir(spark, "inventory"))
    J.inventory_apply_job(TB.devices(spark, folder), _requests(spark, folder), _referenced(spark, folder),
                          store, version="1")
    return J.inventory_version(store, "1")


def audit_log_append(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, fresh_work_dir(spark, "audit"))
    J.inventory_apply_job(TB.devices(spark, folder), _requests(spark, folder), _referenced(spark, folder),
                          store, version="1")
    return J.audit_table(store)


# ------------------------------------------------------------- similarity and report

def similar_config_pairs(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    return SIM.similar_pairs(TB.raw_snapshots(spark, folder), threshold)


def weekly_compliance_report(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The weekly report's four display tables as (section, row_no, cells).

    Staging is scored once and checkpointed; the four sections read it.
    """
    as_of = utc_ts(as_of)
    st = staging(spark, folder).checkpoint(eager=True)
    lo = as_of_date(as_of) - dt.timedelta(days=7)
    fleet = RU.fleet_daily(st, start=lo, before=as_of)
    dev = RU.device_daily(st, start=lo, before=as_of)
    history = AN.replay_alerts(RU.device_daily(st, start=BACKFILL_FIRST - dt.timedelta(days=7),
                                               end=BACKFILL_LAST - dt.timedelta(days=1)),
                               BACKFILL_FIRST, BACKFILL_LAST)
    recent = F.col("detected_at").between(F.lit(as_of - dt.timedelta(days=7)), F.lit(as_of))
    anomalies = history.agg(F.count_if(recent).cast("long").alias("anomalies"))
    return REP.weekly_tables(TR.weekly_fleet_summary(fleet, as_of), TR.weekly_daily_trend(fleet, as_of),
                             anomalies, TR.worst_devices(dev, as_of))


def chronic_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and rule: recurring violation episodes and how long they stayed open."""
    return EP.chronic_violations(staging(spark, folder))


def rule_fire_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and rule: longest and current runs of consecutive violating snapshots."""
    return EP.rule_fire_streaks(staging(spark, folder))
