"""DuckDB statements for the results of the remediation follow-up and collection queries."""

from driftwatch.plans.reference_sql import STAGED_SQL

_APPLIED = "SELECT DISTINCT * FROM remediation_pushes WHERE status IN ('pushed', 'committed')"

REMEDIATION_VERIFICATION_SQL = STAGED_SQL + f"""
SELECT p.push_id, p.device_id, p.rule_id, p.pushed_at, s.raw_snapshot_id AS next_snapshot_id,
       s.collected_at AS checked_at,
       NOT list_contains(list_transform(s.violations, lambda v: v.rule_id), p.rule_id) AS resolved
FROM ({_APPLIED}) p LEFT JOIN staging s ON s.device_id = p.device_id AND s.collected_at > p.pushed_at
QUALIFY row_number() OVER (PARTITION BY p.push_id ORDER BY s.collected_at, s.raw_snapshot_id) = 1
"""

UNSAFE_PUSH_ROLLBACK_SQL = f"""
SELECT p.push_id, p.device_id, p.rule_id, p.pushed_at, r.id AS rollback_snapshot_id, r.raw_config AS rollback_config
FROM ({_APPLIED}) p
LEFT JOIN raw_snapshots r ON r.device_id = p.device_id AND r.collected_at < p.pushed_at AND r.raw_config <> ''
WHERE NOT contains(p.check_output, '!!!') AND NOT contains(p.check_output, 'Success rate is 100')
QUALIFY row_number() OVER (PARTITION BY p.push_id ORDER BY r.collected_at DESC NULLS LAST, r.id DESC) = 1
"""

COLLECTION_OUTAGES_SQL = """
WITH f AS (
  SELECT DISTINCT c.*, (SELECT min(collected_at) FROM raw_snapshots r
                        WHERE r.device_id = c.device_id AND r.collected_at >= c.failed_at) AS recovered_at
  FROM collection_failures c
)
SELECT device_id, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at, count(*) AS failures,
       first(error ORDER BY failed_at DESC, failure_id DESC) AS last_error, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(failed_at))) / 3.6e9 AS outage_hours
FROM f GROUP BY device_id, recovered_at
"""

COLLECTION_RUN_REPORT_SQL = r"""
WITH files AS (
  SELECT DISTINCT file_path, landed_at, regexp_extract(file_path, '(?:^|/)run-([^/]*)/', 1) AS run,
         regexp_extract(file_path, '/([^/]+)__[0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?Z\.cfg$', 1) AS host
  FROM landed_configs
), good AS (
  SELECT DISTINCT run, d.id FROM files f JOIN devices d ON d.hostname = f.host WHERE d.vendor IN ('cisco', 'juniper')
), bad AS (
  SELECT DISTINCT pipeline_run AS run, device_id AS id FROM collection_failures EXCEPT SELECT run, id FROM good
)
SELECT r.pipeline_run, r.started_at, count(f.file_path) AS files,
       (SELECT count(*) FROM good g WHERE g.run = r.pipeline_run) AS succeeded,
       (SELECT count(*) FROM bad b WHERE b.run = r.pipeline_run) AS failed,
       avg((epoch_us(f.landed_at) - epoch_us(r.started_at)) / 6e7) AS mean_lag_minutes,
       max((epoch_us(f.landed_at) - epoch_us(r.started_at)) / 6e7) AS max_lag_minutes
FROM collection_runs r LEFT JOIN files f ON f.run = r.pipeline_run GROUP BY r.pipeline_run, r.started_at
"""
