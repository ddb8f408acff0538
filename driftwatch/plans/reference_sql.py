"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each constant is one statement over the input tables registered as views under their
own names (``raw_snapshots``, ``policy_rules``, ``devices``, ...). They are written
for clarity, not speed, and serve as independent checks of the Spark queries: rules
are evaluated by joining snapshots to the catalog, where the Spark side compiles
them to expressions.
"""

# Staged snapshots: built-in rules, Cisco rules for 'cisco', Juniper rules for any other vendor.
STAGED_SQL = """
WITH raw AS (
  SELECT id, any_value(device_id) AS device_id, any_value(hostname) AS hostname,
         any_value(vendor) AS vendor, any_value(raw_config) AS raw_config,
         any_value(collected_at) AS collected_at
  FROM raw_snapshots WHERE raw_config IS NOT NULL GROUP BY id
), builtin AS (
  SELECT rule_id, severity, description, check_kind, patterns,
         CASE WHEN rule_id LIKE 'CISCO-%' THEN 'cisco' ELSE '*' END AS scope
  FROM policy_rules
  WHERE rule_id IN ('CISCO-001', 'CISCO-002', 'CISCO-003', 'CISCO-004', 'CISCO-005',
                    'JNR-001', 'JNR-002', 'JNR-003', 'JNR-004')
), fired AS (
  SELECT r.id, b.rule_id, b.severity, b.description
  FROM raw r JOIN builtin b ON b.scope = CASE WHEN r.vendor = 'cisco' THEN 'cisco' ELSE '*' END
  WHERE (b.check_kind = 'require_all' AND len(b.patterns) > 0
         AND NOT list_bool_and(list_transform(b.patterns, lambda p: contains(r.raw_config, p))))
     OR (b.check_kind = 'forbid_any' AND len(b.patterns) > 0
         AND list_bool_or(list_transform(b.patterns, lambda p: contains(r.raw_config, p))))
), staging AS (
  SELECT r.id AS raw_snapshot_id, r.device_id, r.hostname, r.vendor,
         CAST(greatest(0, 100 - coalesce(sum(CASE f.severity WHEN 'high' THEN 20 WHEN 'medium' THEN 10
                                                 WHEN 'low' THEN 5 ELSE 0 END), 0)) AS DOUBLE) AS score,
         coalesce(list({'rule_id': f.rule_id, 'severity': f.severity, 'description': f.description}
                       ORDER BY f.rule_id) FILTER (WHERE f.rule_id IS NOT NULL), []) AS violations,
         CAST(count(f.rule_id) AS BIGINT) AS violation_count, r.collected_at
  FROM raw r LEFT JOIN fired f ON f.id = r.id
  GROUP BY r.id, r.device_id, r.hostname, r.vendor, r.collected_at
), exploded AS (
  SELECT s.raw_snapshot_id, s.device_id, s.hostname, s.vendor, s.collected_at,
         CAST(u.pos AS INTEGER) AS pos, u.v.rule_id AS rule_id, u.v.severity AS severity,
         u.v.description AS description
  FROM staging s, LATERAL (SELECT unnest(s.violations) AS v, unnest(range(1, len(s.violations) + 1)) AS pos) u
), device_daily_all AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS report_date, device_id,
         arg_max(hostname, (collected_at, raw_snapshot_id)) AS hostname,
         arg_max(vendor, (collected_at, raw_snapshot_id)) AS vendor,
         avg(score) AS avg_score, min(score) AS min_score, CAST(sum(violation_count) AS BIGINT) AS violations
  FROM staging WHERE device_id IS NOT NULL GROUP BY 1, 2
), fleet_daily_all AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS report_date, vendor,
         avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score,
         CAST(count(DISTINCT device_id) AS BIGINT) AS device_count,
         CAST(sum(violation_count) AS BIGINT) AS violation_count
  FROM staging GROUP BY 1, 2
)
"""

STAGING_TRANSFORM_SQL = STAGED_SQL + """
SELECT raw_snapshot_id, device_id, hostname, vendor, score, violations, violation_count, collected_at
FROM staging
"""

COMPLIANCE_SCORE_SQL = STAGED_SQL + "SELECT raw_snapshot_id, score, violation_count FROM staging"

EVALUATE_POLICIES_SQL = STAGED_SQL + "SELECT raw_snapshot_id, vendor, violations FROM staging"

EXPLODE_VIOLATIONS_SQL = STAGED_SQL + """
SELECT raw_snapshot_id, device_id, hostname, vendor, collected_at, pos, rule_id, severity, description
FROM exploded
"""

FLEET_DAILY_SQL = STAGED_SQL + """
SELECT report_date, vendor, avg_score, min_score, max_score, device_count, violation_count
FROM fleet_daily_all
"""

DEVICE_DAILY_SQL = STAGED_SQL + "SELECT * FROM device_daily_all"

# Daily rows seen by a run at 2025-03-03 00:00 UTC looking back 7 days.
_WEEK = """
, dev_week AS (
  SELECT * FROM device_daily_all
  WHERE report_date >= DATE '2025-02-24' AND report_date < DATE '2025-03-03'
), fleet_week AS (
  SELECT * FROM fleet_daily_all
  WHERE report_date >= DATE '2025-02-24' AND report_date < DATE '2025-03-03'
)
"""

COMPLIANCE_TREND_SQL = STAGED_SQL + """
SELECT report_date, vendor, avg_score,
       avg(avg_score) OVER (PARTITION BY vendor ORDER BY report_date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg,
       violation_count
FROM fleet_daily_all
WHERE report_date >= DATE '2025-01-31' AND report_date < DATE '2025-03-03'
"""

VIOLATION_FREQUENCY_SQL = STAGED_SQL + """
SELECT rule_id, severity, description, CAST(count(*) AS BIGINT) AS times_fired,
       CAST(count(DISTINCT device_id) AS BIGINT) AS devices_affected
FROM exploded
WHERE collected_at BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
GROUP BY 1, 2, 3
"""

DRIFT_VELOCITY_SQL = STAGED_SQL + _WEEK + """
SELECT hostname, vendor,
       round(regr_slope(avg_score, CAST(date_diff('day', DATE '1970-01-01', report_date) AS DOUBLE)), 4)
         AS score_change_per_day,
       min(avg_score) AS min_score_7d, max(avg_score) AS max_score_7d, avg(avg_score) AS avg_score_7d
FROM dev_week GROUP BY hostname, vendor HAVING count(*) >= 3
"""

VIOLATION_OPEN_SPAN_SQL = STAGED_SQL + """
SELECT rule_id, hostname, CAST(count(*) AS BIGINT) AS occurrences,
       (epoch_us(max(collected_at)) - epoch_us(min(collected_at))) / 3600000000.0 AS avg_hours_open
FROM exploded GROUP BY rule_id, hostname
"""

WEEKLY_FLEET_SUMMARY_SQL = STAGED_SQL + _WEEK + """
SELECT vendor, avg(avg_score) AS week_avg, min(min_score) AS week_min,
       CAST(sum(violation_count) AS BIGINT) AS total_violations, CAST(max(device_count) AS BIGINT) AS devices
FROM fleet_week GROUP BY vendor
"""

WEEKLY_DAILY_TREND_SQL = STAGED_SQL + _WEEK + """
SELECT report_date, avg(avg_score) AS fleet_avg, CAST(sum(violation_count) AS BIGINT) AS violations
FROM fleet_week GROUP BY report_date
"""

WORST_DEVICES_SQL = STAGED_SQL + _WEEK + """
SELECT hostname, vendor, avg(avg_score) AS week_avg, CAST(sum(violations) AS BIGINT) AS total_violations
FROM dev_week GROUP BY hostname, vendor
ORDER BY week_avg, hostname, vendor LIMIT 10
"""

DEVICE_HISTORY_SQL = STAGED_SQL + _WEEK + "SELECT * FROM dev_week"

# z-scores per device over the week; population deviation, latest point included.
_ZSCORES = _WEEK + """
, z AS (
  SELECT device_id, count(*) AS n_days,
         arg_max(hostname, report_date) AS hostname, arg_max(vendor, report_date) AS vendor,
         max(report_date) AS latest_date,
         arg_max(avg_score, report_date) AS latest_score,
         arg_max(violations, report_date) AS latest_violations,
         avg(avg_score) AS mean_s, stddev_pop(avg_score) AS std_s, sum(avg_score) AS sum_s,
         avg(violations) AS mean_v, stddev_pop(violations) AS std_v, sum(violations) AS sum_v
  FROM dev_week GROUP BY device_id HAVING count(*) >= 3
), zz AS (
  SELECT *, CASE WHEN std_s < 1e-9 THEN 0.0 ELSE round((latest_score - mean_s) / std_s, 9) END AS z_score,
            CASE WHEN std_v < 1e-9 THEN 0.0 ELSE round((latest_violations - mean_v) / std_v, 9) END AS z_violations
  FROM z
)
"""

DEVICE_ZSCORES_SQL = STAGED_SQL + _ZSCORES + """
SELECT device_id, hostname, vendor, CAST(n_days AS BIGINT) AS n_days, latest_date, latest_score,
       CAST(latest_violations AS BIGINT) AS latest_violations, z_score, z_violations
FROM zz
"""

SCORE_DROP_ALERTS_SQL = STAGED_SQL + _ZSCORES + """
SELECT device_id, hostname, vendor, CAST(printf('%.2f', z_score) AS DOUBLE) AS z_score,
       CAST(printf('%.1f', latest_score) AS DOUBLE) AS latest_score,
       CAST(printf('%.1f', (sum_s - latest_score) / (n_days - 1)) AS DOUBLE) AS avg_7day
FROM zz WHERE z_score < -2
"""

VIOLATION_SPIKE_ALERTS_SQL = STAGED_SQL + _ZSCORES + """
SELECT device_id, hostname, vendor, CAST(printf('%.2f', z_violations) AS DOUBLE) AS z_score,
       CAST(latest_violations AS BIGINT) AS latest_violations,
       CAST(printf('%.1f', (sum_v - latest_violations) / (n_days - 1)) AS DOUBLE) AS avg_7day
FROM zz WHERE z_violations > 2
"""

# Alerts of daily runs at 2025-02-08 .. 2025-03-03 00:00 UTC, each identity from its first run.
_ALERT_HISTORY = """
, runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2025-02-08', DATE '2025-03-03', INTERVAL 1 DAY) t(d)
), w AS (
  SELECT r.run_date, d.* FROM runs r JOIN device_daily_all d
    ON d.report_date >= r.run_date - 7 AND d.report_date < r.run_date
), z AS (
  SELECT run_date, device_id, count(*) AS n_days,
         arg_max(hostname, report_date) AS hostname, arg_max(vendor, report_date) AS vendor,
         max(report_date) AS latest_date,
         arg_max(avg_score, report_date) AS latest_score,
         arg_max(violations, report_date) AS latest_violations,
         avg(avg_score) AS mean_s, stddev_pop(avg_score) AS std_s, sum(avg_score) AS sum_s,
         avg(violations) AS mean_v, stddev_pop(violations) AS std_v, sum(violations) AS sum_v
  FROM w GROUP BY run_date, device_id HAVING count(*) >= 3
), zz AS (
  SELECT *, CASE WHEN std_s < 1e-9 THEN 0.0 ELSE round((latest_score - mean_s) / std_s, 9) END AS zs,
            CASE WHEN std_v < 1e-9 THEN 0.0 ELSE round((latest_violations - mean_v) / std_v, 9) END AS zv
  FROM z
), alerts AS (
  SELECT device_id, hostname, vendor, 'score_drop' AS alert_type, latest_date AS report_date,
         CAST(printf('%.2f', zs) AS DOUBLE) AS z_score, CAST(printf('%.1f', latest_score) AS DOUBLE) AS latest_score,
         CAST(NULL AS BIGINT) AS latest_violations,
         CAST(printf('%.1f', (sum_s - latest_score) / (n_days - 1)) AS DOUBLE) AS avg_7day,
         CAST(run_date AS TIMESTAMPTZ) AS detected_at
  FROM zz WHERE zs < -2
  UNION ALL
  SELECT device_id, hostname, vendor, 'violation_spike', latest_date,
         CAST(printf('%.2f', zv) AS DOUBLE), CAST(NULL AS DOUBLE), CAST(latest_violations AS BIGINT),
         CAST(printf('%.1f', (sum_v - latest_violations) / (n_days - 1)) AS DOUBLE),
         CAST(run_date AS TIMESTAMPTZ)
  FROM zz WHERE zv > 2
), history AS (
  SELECT device_id, hostname, vendor, alert_type, report_date, z_score, latest_score, latest_violations,
         avg_7day, detected_at, false AS acknowledged
  FROM alerts
  QUALIFY row_number() OVER (PARTITION BY device_id, alert_type, report_date ORDER BY detected_at) = 1
)
"""

ALERT_HISTORY_BACKFILL_SQL = STAGED_SQL + _ALERT_HISTORY + "SELECT * FROM history"

PENDING_ALERTS_SQL = STAGED_SQL + _ALERT_HISTORY + """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, device_id, alert_type, report_date) AS INTEGER) AS rank,
       device_id, alert_type, report_date, hostname, vendor, detected_at
FROM history WHERE NOT acknowledged
ORDER BY detected_at DESC, device_id, alert_type, report_date LIMIT 20
"""

WEEKLY_ANOMALY_COUNT_SQL = STAGED_SQL + _ALERT_HISTORY + """
SELECT CAST(count(*) FILTER (WHERE detected_at BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00'
                                                   AND TIMESTAMPTZ '2025-03-03 00:00:00+00') AS BIGINT) AS anomalies
FROM history
"""

LAYER_SUMMARY_SQL = STAGED_SQL + _ALERT_HISTORY + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_snapshots) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM staging) AS staged_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fleet_daily_all) AS fleet_daily_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM device_daily_all) AS device_daily_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM history) AS alert_rows,
       (SELECT round(avg(score), 1) FROM staging) AS avg_score
"""

RECENT_SNAPSHOTS_SQL = """
WITH r AS (SELECT id, any_value(device_id) AS device_id, any_value(raw_config) AS config,
                  any_value(collected_at) AS collected_at FROM raw_snapshots GROUP BY id)
SELECT device_id, CAST(row_number() OVER w AS INTEGER) AS rank, id, config, collected_at, 'scheduler' AS triggered_by
FROM r WHERE device_id IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY collected_at DESC, id DESC)
QUALIFY row_number() OVER w <= 10
"""

DEVICE_SCAN_SQL = "SELECT id, hostname, ip, vendor, platform FROM devices"

# One row per raw row with a configuration (repeats kept), scored as its staged snapshot.
QUALITY_SCORE_RANGE_SQL = STAGED_SQL + """
, every_row AS (
  SELECT s.score FROM raw_snapshots r JOIN staging s ON s.raw_snapshot_id = r.id WHERE r.raw_config IS NOT NULL
)
SELECT CAST(count(*) FILTER (WHERE score < 0 OR score > 100) AS BIGINT) AS observed,
       count(*) FILTER (WHERE score < 0 OR score > 100) = 0 AS passed
FROM every_row
"""

QUALITY_NULLS_SQL = """
WITH s AS (SELECT * FROM raw_snapshots WHERE raw_config IS NOT NULL)
SELECT CAST(count(*) FILTER (WHERE device_id IS NULL OR collected_at IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE device_id IS NULL OR collected_at IS NULL) = 0 AS passed
FROM s
"""

QUALITY_DUPLICATES_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM raw_snapshots WHERE raw_config IS NOT NULL GROUP BY id)
SELECT CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM c
"""

QUALITY_ROW_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE raw_config IS NOT NULL) AS BIGINT) AS staged_rows,
       count(*) FILTER (WHERE raw_config IS NOT NULL) >= 0.95 * count(*) AS passed
FROM raw_snapshots
"""

COMPLIANCE_RESULTS_VIEW_SQL = STAGED_SQL + """
SELECT raw_snapshot_id AS id, device_id, score, list_transform(violations, lambda v: v.rule_id) AS violations,
       collected_at AS evaluated_at
FROM staging
"""

SNAPSHOTS_VIEW_SQL = """
SELECT id, any_value(device_id) AS device_id, any_value(raw_config) AS config,
       any_value(collected_at) AS collected_at, 'scheduler' AS triggered_by
FROM raw_snapshots GROUP BY id
"""

LATEST_COMPLIANCE_SQL = STAGED_SQL + """
SELECT device_id, raw_snapshot_id AS id, score, list_transform(violations, lambda v: v.rule_id) AS violations,
       collected_at AS evaluated_at
FROM staging WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY collected_at DESC, raw_snapshot_id DESC) = 1
"""

SCORE_BANDS_SQL = STAGED_SQL + """
SELECT raw_snapshot_id AS id, device_id, CAST(round(score) AS BIGINT) AS score_rounded,
       CASE WHEN score >= 80 THEN 'ok' WHEN score >= 50 THEN 'medium' ELSE 'high' END AS band,
       CAST(violation_count AS BIGINT) AS violation_count
FROM staging
"""

DASHBOARD_KPIS_SQL = STAGED_SQL + """
SELECT CAST(round(avg(score)) AS BIGINT) AS avg_score, CAST(count(*) AS BIGINT) AS result_count,
       CAST(sum(violation_count) AS BIGINT) AS total_violations
FROM staging
"""

FLEET_POSTURE_SNAPSHOT_SQL = STAGED_SQL + """
, latest AS (
  SELECT * FROM staging WHERE device_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY collected_at DESC, raw_snapshot_id DESC) = 1
)
SELECT vendor, CASE WHEN score >= 80 THEN 'ok' WHEN score >= 50 THEN 'medium' ELSE 'high' END AS band,
       CAST(count(*) AS BIGINT) AS devices, avg(score) AS avg_score
FROM latest GROUP BY 1, 2
"""

UNPROCESSED_SNAPSHOTS_SQL = STAGED_SQL + """
, staged_then AS (
  SELECT s.raw_snapshot_id FROM staging s JOIN (
    SELECT id, any_value(pipeline_run) AS pipeline_run FROM raw_snapshots GROUP BY id) r
    ON r.id = s.raw_snapshot_id
  WHERE CAST(r.pipeline_run AS DECIMAL(38, 0)) <= 11400002400
)
SELECT id, any_value(device_id) AS device_id, any_value(hostname) AS hostname, any_value(vendor) AS vendor,
       any_value(raw_config) AS raw_config, any_value(collected_at) AS collected_at,
       any_value(pipeline_run) AS pipeline_run
FROM raw_snapshots WHERE id NOT IN (SELECT raw_snapshot_id FROM staged_then)
GROUP BY id
"""

# Sequences over each device's staged snapshots, ordered by collection time, then id.
_DEVICE_SEQ = """
, seq AS (
  SELECT s.*, list_transform(violations, lambda v: v.rule_id) AS rule_ids,
         lag(raw_snapshot_id) OVER w AS prev_id, lag(list_transform(violations, lambda v: v.rule_id)) OVER w AS prev_ids,
         lead(list_transform(violations, lambda v: v.rule_id)) OVER w AS next_ids,
         lead(collected_at) OVER w AS next_at,
         row_number() OVER w AS rn
  FROM staging s WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY collected_at, raw_snapshot_id)
)
"""

VIOLATION_TIMELINE_SQL = STAGED_SQL + """
SELECT device_id, rule_id, raw_snapshot_id, collected_at,
       lag(collected_at) OVER w AS prev_violation, lead(collected_at) OVER w AS next_violation
FROM exploded WHERE device_id IS NOT NULL
WINDOW w AS (PARTITION BY device_id, rule_id ORDER BY collected_at, raw_snapshot_id)
"""

NEW_VIOLATION_ALERTS_SQL = STAGED_SQL + _DEVICE_SEQ + """
SELECT s.device_id, s.raw_snapshot_id, v.rule_id, v.severity, s.collected_at, s.prev_id AS previous_snapshot_id
FROM seq s, LATERAL (SELECT unnest(s.violations) AS v) u(v)
WHERE s.prev_id IS NOT NULL AND NOT list_contains(s.prev_ids, v.rule_id)
"""

# Gaps and islands: an episode is a constant (snapshot number - sighting number) per device and rule.
_EPISODES = _DEVICE_SEQ + """
, sight AS (
  SELECT s.device_id, s.rn, s.collected_at, s.next_at, v.rule_id, v.severity,
         s.rn - row_number() OVER (PARTITION BY s.device_id, v.rule_id ORDER BY s.rn) AS island
  FROM seq s, LATERAL (SELECT unnest(s.violations) AS v) u(v)
), episodes AS (
  SELECT device_id, rule_id, any_value(severity) AS severity, min(collected_at) AS opened_at,
         max(collected_at) AS last_seen,
         CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS resolved_at
  FROM sight GROUP BY device_id, rule_id, island
)
"""

MTTR_EPISODES_SQL = STAGED_SQL + _EPISODES + """
SELECT rule_id, CAST(count(*) AS BIGINT) AS episodes,
       CAST(count(resolved_at) AS BIGINT) AS resolved,
       CAST(count(*) - count(resolved_at) AS BIGINT) AS open_episodes,
       avg((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS mean_hours
FROM episodes GROUP BY rule_id
"""

CONFIG_DIFF_SQL = """
WITH snaps AS (
  SELECT id, any_value(device_id) AS device_id, any_value(collected_at) AS collected_at,
         list_distinct(list_filter(list_transform(string_split(any_value(raw_config), chr(10)),
                                                  lambda l: regexp_replace(l, chr(13) || '$', '')),
                                   lambda l: l <> '')) AS lines
  FROM raw_snapshots WHERE device_id IS NOT NULL AND raw_config IS NOT NULL GROUP BY id
), seq AS (
  SELECT *, lag(id) OVER w AS prev_id, lag(lines) OVER w AS prev_lines
  FROM snaps WINDOW w AS (PARTITION BY device_id ORDER BY collected_at, id)
)
SELECT device_id, id AS raw_snapshot_id, prev_id AS previous_snapshot_id,
       list_sort(list_filter(lines, lambda l: NOT list_contains(prev_lines, l))) AS added,
       list_sort(list_filter(prev_lines, lambda l: NOT list_contains(lines, l))) AS removed,
       len(list_filter(lines, lambda l: NOT list_contains(prev_lines, l))) > 0
         OR len(list_filter(prev_lines, lambda l: NOT list_contains(lines, l))) > 0 AS changed
FROM seq WHERE prev_id IS NOT NULL
"""

COLLECTION_GAPS_SQL = """
WITH c AS (SELECT DISTINCT device_id, collected_at FROM raw_snapshots WHERE device_id IS NOT NULL),
n AS (SELECT device_id, collected_at, lead(collected_at) OVER (PARTITION BY device_id ORDER BY collected_at) AS nxt FROM c)
SELECT device_id, collected_at AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(collected_at)) / 3600000000.0 AS gap_hours
FROM n WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(collected_at)) > 24 * 3600000000
"""

HOSTNAME_HISTORY_SQL = """
WITH r AS (SELECT id, any_value(device_id) AS device_id, any_value(hostname) AS hostname,
                  any_value(collected_at) AS collected_at
           FROM raw_snapshots WHERE device_id IS NOT NULL GROUP BY id)
SELECT r.device_id, r.hostname, min(r.collected_at) AS first_seen, max(r.collected_at) AS last_seen,
       CAST(count(*) AS BIGINT) AS snapshots, coalesce(any_value(d.hostname) = r.hostname, false) AS is_current
FROM r LEFT JOIN devices d ON d.id = r.device_id
GROUP BY r.device_id, r.hostname
"""

STALE_DEVICES_SQL = """
WITH last AS (SELECT device_id, max(collected_at) AS last_collected FROM raw_snapshots
              WHERE device_id IS NOT NULL AND collected_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' GROUP BY device_id)
SELECT d.id, d.hostname, d.vendor, l.last_collected,
       (epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') - epoch_us(l.last_collected)) / 3600000000.0 AS hours_since
FROM devices d LEFT JOIN last l ON l.device_id = d.id
WHERE l.last_collected IS NULL OR l.last_collected < TIMESTAMPTZ '2025-03-02 00:00:00+00'
"""

SNAPSHOT_DEVICE_MISMATCH_SQL = """
WITH r AS (SELECT id, any_value(device_id) AS device_id, any_value(hostname) AS hostname, any_value(vendor) AS vendor
           FROM raw_snapshots GROUP BY id),
j AS (SELECT r.*, d.id AS dev_id, d.hostname AS dev_host, d.vendor AS dev_vendor FROM r LEFT JOIN devices d ON d.id = r.device_id)
SELECT id, device_id, 'no_device_id' AS issue FROM j WHERE device_id IS NULL
UNION ALL SELECT id, device_id, 'unknown_device' FROM j WHERE device_id IS NOT NULL AND dev_id IS NULL
UNION ALL SELECT id, device_id, 'hostname_differs' FROM j WHERE dev_id IS NOT NULL AND hostname IS DISTINCT FROM dev_host
UNION ALL SELECT id, device_id, 'vendor_differs' FROM j WHERE dev_id IS NOT NULL AND vendor IS DISTINCT FROM dev_vendor
"""

REACHABILITY_CHECK_SQL = """
WITH p AS (SELECT id, any_value(device_id) AS device_id,
                  coalesce(contains(any_value(output), '!!!') OR contains(any_value(output), 'Success rate is 100'), false) AS ok
           FROM command_outputs WHERE starts_with(command, 'ping ') GROUP BY id)
SELECT device_id, CAST(count(*) AS BIGINT) AS pings, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS reachable_pings,
       bool_and(ok) AS reachable
FROM p GROUP BY device_id
"""

DEVICE_LOOKUP_SQL = """
SELECT id, hostname, ip, vendor, platform, port FROM devices
WHERE id IN (SELECT device_id FROM device_requests WHERE device_id IS NOT NULL)
   OR hostname IN (SELECT hostname FROM device_requests WHERE hostname IS NOT NULL)
"""

RULE_PASS_RATE_DAILY_SQL = STAGED_SQL + """
, checked AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS report_date, vendor, count(*) AS checked
  FROM staging GROUP BY 1, 2
), grid AS (
  SELECT c.*, b.rule_id FROM checked c JOIN builtin b
    ON b.scope = CASE WHEN c.vendor = 'cisco' THEN 'cisco' ELSE '*' END
), hits AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS report_date, vendor, rule_id, count(*) AS violated
  FROM exploded GROUP BY 1, 2, 3
)
SELECT g.report_date, g.vendor, g.rule_id, CAST(g.checked AS BIGINT) AS checked,
       CAST(coalesce(h.violated, 0) AS BIGINT) AS violated, coalesce(h.violated, 0) / g.checked AS fail_rate
FROM grid g LEFT JOIN hits h USING (report_date, vendor, rule_id)
"""

OPEN_VIOLATION_BACKLOG_SQL = STAGED_SQL.replace(
    "FROM raw_snapshots WHERE raw_config IS NOT NULL GROUP BY id",
    "FROM raw_snapshots WHERE raw_config IS NOT NULL "
    "AND collected_at < TIMESTAMPTZ '2025-03-03 00:00:00+00' GROUP BY id") + _EPISODES + """
SELECT e.device_id, e.rule_id, e.severity, e.opened_at, e.last_seen,
       (epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') - epoch_us(e.opened_at)) / 3600000000.0 AS hours_open,
       p.remediation_template
FROM episodes e LEFT JOIN policy_rules p USING (rule_id)
WHERE e.resolved_at IS NULL
"""

REMEDIATION_PLAN_SQL = STAGED_SQL + """
, latest AS (
  SELECT * FROM staging WHERE device_id IS NOT NULL AND device_id IN (SELECT id FROM devices)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY collected_at DESC, raw_snapshot_id DESC) = 1
), v AS (SELECT l.device_id, l.raw_snapshot_id, u.v.rule_id AS rule_id
         FROM latest l, LATERAL (SELECT unnest(l.violations) AS v) u)
SELECT v.device_id, v.raw_snapshot_id, v.rule_id, t.template_name,
       CASE WHEN t.template_name IS NULL THEN 'manual' ELSE 'template' END AS action,
       coalesce(t.needs_review, false) AS needs_review
FROM v LEFT JOIN policy_rules p USING (rule_id)
LEFT JOIN fix_templates t ON t.template_name = p.remediation_template
"""

INGEST_SUMMARY_SQL = """
WITH f AS (
  SELECT DISTINCT file_path FROM landed_configs
), parsed AS (
  SELECT regexp_extract(file_path, '(?:^|/)run-([0-9]+)/([^/]+)__([0-9]{8}T[0-9]{6}(?:\\.[0-9]{1,6})?)Z\\.cfg$', 1) AS run,
         regexp_extract(file_path, '(?:^|/)run-([0-9]+)/([^/]+)__([0-9]{8}T[0-9]{6}(?:\\.[0-9]{1,6})?)Z\\.cfg$', 2) AS host
  FROM f
), ok AS (
  SELECT p.run, d.id FROM parsed p JOIN devices d ON d.hostname = p.host
  WHERE p.run <> '' AND d.vendor IN ('cisco', 'juniper')
), tot AS (
  SELECT count(*) FILTER (WHERE vendor IN ('cisco', 'juniper')) AS supported,
         count(*) FILTER (WHERE vendor IS NULL OR vendor NOT IN ('cisco', 'juniper')) AS other FROM devices
)
SELECT run AS pipeline_run, CAST(count(DISTINCT id) AS BIGINT) AS succeeded,
       CAST(any_value(tot.supported) - count(DISTINCT id) AS BIGINT) AS failed,
       CAST(any_value(tot.other) AS BIGINT) AS skipped
FROM ok, tot GROUP BY run
"""

CHRONIC_VIOLATIONS_SQL = STAGED_SQL + _EPISODES + """
SELECT device_id, rule_id, any_value(severity) AS severity, CAST(count(*) AS BIGINT) AS episodes,
       CAST(count(resolved_at) AS BIGINT) AS resolved,
       sum((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS total_hours_open,
       max((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS longest_hours_open,
       bool_or(resolved_at IS NULL) AS currently_open, min(opened_at) AS first_opened
FROM episodes GROUP BY device_id, rule_id
"""

COMPLIANCE_HISTORY_SQL = STAGED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY collected_at DESC, raw_snapshot_id DESC) AS BIGINT) AS pos,
       raw_snapshot_id AS id, device_id, score, list_transform(violations, lambda v: v.rule_id) AS violations,
       collected_at AS evaluated_at
FROM staging
"""

RULE_HIT_MATRIX_SQL = """
WITH raw AS (SELECT id, any_value(raw_config) AS raw_config FROM raw_snapshots WHERE raw_config IS NOT NULL GROUP BY id),
hits AS (
  SELECT r.id, p.rule_id,
         CASE p.check_kind
           WHEN 'require_all' THEN len(p.patterns) > 0 AND NOT list_bool_and(list_transform(p.patterns, lambda x: contains(r.raw_config, x)))
           WHEN 'forbid_any' THEN len(p.patterns) > 0 AND list_bool_or(list_transform(p.patterns, lambda x: contains(r.raw_config, x)))
           ELSE false END AS fires
  FROM raw r CROSS JOIN (SELECT * FROM policy_rules WHERE rule_id IN ('CISCO-001', 'CISCO-002', 'CISCO-003',
       'CISCO-004', 'CISCO-005', 'JNR-001', 'JNR-002', 'JNR-003', 'JNR-004')) p
)
SELECT id AS raw_snapshot_id,
       bool_or(fires) FILTER (WHERE rule_id = 'CISCO-001') AS cisco_001,
       bool_or(fires) FILTER (WHERE rule_id = 'CISCO-002') AS cisco_002,
       bool_or(fires) FILTER (WHERE rule_id = 'CISCO-003') AS cisco_003,
       bool_or(fires) FILTER (WHERE rule_id = 'CISCO-004') AS cisco_004,
       bool_or(fires) FILTER (WHERE rule_id = 'CISCO-005') AS cisco_005,
       bool_or(fires) FILTER (WHERE rule_id = 'JNR-001') AS jnr_001,
       bool_or(fires) FILTER (WHERE rule_id = 'JNR-002') AS jnr_002,
       bool_or(fires) FILTER (WHERE rule_id = 'JNR-003') AS jnr_003,
       bool_or(fires) FILTER (WHERE rule_id = 'JNR-004') AS jnr_004
FROM hits GROUP BY id
"""

# Every enabled catalog rule; vendors without enabled rules of their own use the Juniper ones.
_ENABLED_RULES = """
, enabled AS (SELECT * FROM policy_rules WHERE enabled),
own AS (SELECT DISTINCT vendor FROM enabled),
efired AS (
  SELECT r.id, e.rule_id, e.severity FROM raw r JOIN enabled e
    ON e.vendor = CASE WHEN r.vendor IN (SELECT vendor FROM own) THEN r.vendor ELSE 'juniper' END
  WHERE (e.check_kind = 'require_all' AND len(e.patterns) > 0
         AND NOT list_bool_and(list_transform(e.patterns, lambda x: contains(r.raw_config, x))))
     OR (e.check_kind = 'forbid_any' AND len(e.patterns) > 0
         AND list_bool_or(list_transform(e.patterns, lambda x: contains(r.raw_config, x))))
), fresh AS (
  SELECT r.id AS raw_snapshot_id, r.vendor,
         coalesce(list(f.rule_id ORDER BY f.rule_id) FILTER (WHERE f.rule_id IS NOT NULL), []) AS rule_ids,
         CAST(greatest(0, 100 - coalesce(sum(CASE f.severity WHEN 'high' THEN 20 WHEN 'medium' THEN 10
                                                WHEN 'low' THEN 5 ELSE 0 END), 0)) AS DOUBLE) AS score,
         CAST(count(f.rule_id) AS BIGINT) AS violation_count
  FROM raw r LEFT JOIN efired f ON f.id = r.id GROUP BY r.id, r.vendor
)
"""

CUSTOM_RULE_EVALUATION_SQL = STAGED_SQL + _ENABLED_RULES + "SELECT raw_snapshot_id, vendor, rule_ids, score FROM fresh"

POLICY_ENRICH_SQL = STAGED_SQL + """
SELECT e.raw_snapshot_id, e.device_id, e.rule_id, e.severity, p.policy_name, p.version, p.name AS rule_name,
       p.remediation_template
FROM exploded e LEFT JOIN policy_rules p USING (rule_id)
"""

# Daily tables of the rows collected by runs up to 11400002000 (dates 02-01..02-20), upserted
# with the tables of all rows (dates 02-15..03-02).
DEVICE_DAILY_UPSERT_SQL = STAGED_SQL + """
, early AS (
  SELECT s.* FROM staging s JOIN (SELECT id, any_value(pipeline_run) AS run FROM raw_snapshots GROUP BY id) r
    ON r.id = s.raw_snapshot_id WHERE CAST(r.run AS DECIMAL(38, 0)) <= 11400002000
), target AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS report_date, device_id,
         arg_max(hostname, (collected_at, raw_snapshot_id)) AS hostname,
         arg_max(vendor, (collected_at, raw_snapshot_id)) AS vendor,
         avg(score) AS avg_score, min(score) AS min_score, CAST(sum(violation_count) AS BIGINT) AS violations
  FROM early WHERE device_id IS NOT NULL GROUP BY 1, 2
  HAVING CAST(timezone('UTC', max(collected_at)) AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-20'
), fresh AS (
  SELECT * FROM device_daily_all WHERE report_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-02'
)
SELECT coalesce(f.report_date, t.report_date) AS report_date, coalesce(f.device_id, t.device_id) AS device_id,
       CASE WHEN t.device_id IS NOT NULL THEN t.hostname ELSE f.hostname END AS hostname,
       CASE WHEN t.device_id IS NOT NULL THEN t.vendor ELSE f.vendor END AS vendor,
       CASE WHEN f.device_id IS NOT NULL THEN f.avg_score ELSE t.avg_score END AS avg_score,
       CASE WHEN f.device_id IS NOT NULL THEN f.min_score ELSE t.min_score END AS min_score,
       CASE WHEN f.device_id IS NOT NULL THEN f.violations ELSE t.violations END AS violations
FROM target t FULL OUTER JOIN fresh f ON t.report_date = f.report_date AND t.device_id = f.device_id
"""

# Staging as of runs up to 11400002400, plus every other snapshot scored with the enabled rules.
STAGING_INSERT_NEW_SQL = STAGED_SQL + _ENABLED_RULES + """
, target AS (
  SELECT s.raw_snapshot_id, s.score, s.violation_count FROM staging s
  JOIN (SELECT id, any_value(pipeline_run) AS run FROM raw_snapshots GROUP BY id) r ON r.id = s.raw_snapshot_id
  WHERE CAST(r.run AS DECIMAL(38, 0)) <= 11400002400
)
SELECT raw_snapshot_id, score, violation_count, 'target' AS source FROM target
UNION ALL
SELECT raw_snapshot_id, score, violation_count, 'fresh' FROM fresh
WHERE raw_snapshot_id NOT IN (SELECT raw_snapshot_id FROM target)
"""

RULE_FIRE_STREAKS_SQL = STAGED_SQL + _DEVICE_SEQ + """
, sight AS (
  SELECT s.device_id, s.rn, s.next_at, v.rule_id,
         s.rn - row_number() OVER (PARTITION BY s.device_id, v.rule_id ORDER BY s.rn) AS island
  FROM seq s, LATERAL (SELECT unnest(s.violations) AS v) u(v)
), runs AS (
  SELECT device_id, rule_id, max(rn) - min(rn) + 1 AS len, bool_or(next_at IS NULL) AS is_open
  FROM sight GROUP BY device_id, rule_id, island
)
SELECT device_id, rule_id, CAST(max(len) AS BIGINT) AS longest_streak,
       CAST(coalesce(max(len) FILTER (WHERE is_open), 0) AS BIGINT) AS current_streak,
       CAST(count(*) AS BIGINT) AS streaks
FROM runs GROUP BY device_id, rule_id
"""
