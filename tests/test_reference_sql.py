"""Named queries against independent DuckDB SQL over the same tables."""

import pytest

from driftwatch.plans import queries as q
from driftwatch.plans import reference_sql as S

from .helpers import assert_same, duck

CASES = [
    ("compliance_score", q.compliance_score, S.COMPLIANCE_SCORE_SQL, None),
    ("evaluate_policies", q.evaluate_policies, S.EVALUATE_POLICIES_SQL, None),
    ("explode_violations", q.explode_violations, S.EXPLODE_VIOLATIONS_SQL, None),
    ("fleet_daily", q.fleet_daily, S.FLEET_DAILY_SQL, ["created_at"]),
    ("device_daily", q.device_daily, S.DEVICE_DAILY_SQL, None),
    ("compliance_trend", q.compliance_trend, S.COMPLIANCE_TREND_SQL, None),
    ("violation_frequency", q.violation_frequency, S.VIOLATION_FREQUENCY_SQL, None),
    ("drift_velocity", q.drift_velocity, S.DRIFT_VELOCITY_SQL, None),
    ("violation_open_span", q.violation_open_span, S.VIOLATION_OPEN_SPAN_SQL, None),
    ("weekly_fleet_summary", q.weekly_fleet_summary, S.WEEKLY_FLEET_SUMMARY_SQL, None),
    ("weekly_daily_trend", q.weekly_daily_trend, S.WEEKLY_DAILY_TREND_SQL, None),
    ("worst_devices", q.worst_devices, S.WORST_DEVICES_SQL, None),
    ("device_history", q.device_history, S.DEVICE_HISTORY_SQL, None),
    ("device_zscores", q.device_zscores, S.DEVICE_ZSCORES_SQL, None),
    ("score_drop_alerts", q.score_drop_alerts, S.SCORE_DROP_ALERTS_SQL, None),
    ("violation_spike_alerts", q.violation_spike_alerts, S.VIOLATION_SPIKE_ALERTS_SQL, None),
    ("alert_history_backfill", q.alert_history_backfill, S.ALERT_HISTORY_BACKFILL_SQL, None),
    ("quality_nulls", q.quality_nulls, S.QUALITY_NULLS_SQL, None),
    ("quality_duplicates", q.quality_duplicates, S.QUALITY_DUPLICATES_SQL, None),
    ("quality_row_counts", q.quality_row_counts, S.QUALITY_ROW_COUNTS_SQL, None),
    ("compliance_results_view", q.compliance_results_view, S.COMPLIANCE_RESULTS_VIEW_SQL, None),
    ("snapshots_view", q.snapshots_view, S.SNAPSHOTS_VIEW_SQL, None),
    ("latest_compliance", q.latest_compliance, S.LATEST_COMPLIANCE_SQL, None),
    ("score_bands", q.score_bands, S.SCORE_BANDS_SQL, None),
    ("dashboard_kpis", q.dashboard_kpis, S.DASHBOARD_KPIS_SQL, None),
    ("fleet_posture_snapshot", q.fleet_posture_snapshot, S.FLEET_POSTURE_SNAPSHOT_SQL, None),
    ("unprocessed_snapshots", q.unprocessed_snapshots, S.UNPROCESSED_SNAPSHOTS_SQL, None),
]


@pytest.mark.parametrize("name,fn,sql,drop", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_query_matches_reference_sql(spark, request, which, name, fn, sql, drop):
    folder = request.getfixturevalue(which)
    df = fn(spark, folder)
    if drop:
        df = df.drop(*drop)
    assert_same(df, duck(folder), sql)


def test_staging_transform_job_matches_reference(spark, sf_small):
    df = q.staging_transform(spark, sf_small).drop("processed_at")
    assert_same(df, duck(sf_small), S.STAGING_TRANSFORM_SQL)


MORE = [
    ("violation_timeline", q.violation_timeline, S.VIOLATION_TIMELINE_SQL),
    ("new_violation_alerts", q.new_violation_alerts, S.NEW_VIOLATION_ALERTS_SQL),
    ("mttr_episodes", q.mttr_episodes, S.MTTR_EPISODES_SQL),
    ("config_diff", q.config_diff, S.CONFIG_DIFF_SQL),
    ("collection_gaps", q.collection_gaps, S.COLLECTION_GAPS_SQL),
    ("hostname_history", q.hostname_history, S.HOSTNAME_HISTORY_SQL),
    ("stale_devices", q.stale_devices, S.STALE_DEVICES_SQL),
    ("snapshot_device_mismatch", q.snapshot_device_mismatch, S.SNAPSHOT_DEVICE_MISMATCH_SQL),
    ("reachability_check", q.reachability_check, S.REACHABILITY_CHECK_SQL),
    ("device_lookup", q.device_lookup, S.DEVICE_LOOKUP_SQL),
    ("rule_pass_rate_daily", q.rule_pass_rate_daily, S.RULE_PASS_RATE_DAILY_SQL),
    ("open_violation_backlog", q.open_violation_backlog, S.OPEN_VIOLATION_BACKLOG_SQL),
    ("remediation_plan", q.remediation_plan, S.REMEDIATION_PLAN_SQL),
    ("ingest_summary", q.ingest_summary, S.INGEST_SUMMARY_SQL),
    ("chronic_violations", q.chronic_violations, S.CHRONIC_VIOLATIONS_SQL),
    ("rule_fire_streaks", q.rule_fire_streaks, S.RULE_FIRE_STREAKS_SQL),
    ("pending_alerts", q.pending_alerts, S.PENDING_ALERTS_SQL),
    ("weekly_anomaly_count", q.weekly_anomaly_count, S.WEEKLY_ANOMALY_COUNT_SQL),
    ("layer_summary", q.layer_summary, S.LAYER_SUMMARY_SQL),
    ("recent_snapshots", q.recent_snapshots, S.RECENT_SNAPSHOTS_SQL),
    ("device_scan", q.device_scan, S.DEVICE_SCAN_SQL),
    ("quality_score_range", q.quality_score_range, S.QUALITY_SCORE_RANGE_SQL),
    ("compliance_history", q.compliance_history, S.COMPLIANCE_HISTORY_SQL),
    ("rule_hit_matrix", q.rule_hit_matrix, S.RULE_HIT_MATRIX_SQL),
    ("custom_rule_evaluation", q.custom_rule_evaluation, S.CUSTOM_RULE_EVALUATION_SQL),
    ("policy_enrich", q.policy_enrich, S.POLICY_ENRICH_SQL),
    ("device_daily_upsert", q.device_daily_upsert, S.DEVICE_DAILY_UPSERT_SQL),
    ("staging_insert_new", q.staging_insert_new, S.STAGING_INSERT_NEW_SQL),
]


@pytest.mark.parametrize("name,fn,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_sequence_queries_match_reference_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)
