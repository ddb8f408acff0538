"""Physical plans: rules stay JVM-side, filters reach the scan, wide text is not read or
shuffled where a query does not need it."""

import datetime as dt
import re

from driftwatch.plans import queries as q
from driftwatch.sources import tables as TB


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_python_and_hash_dedupe(spark, sf_small):
    p = plan(q.staging(spark, sf_small))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_time_window_filter_is_pushed_to_the_scan(spark, sf_small):
    p = plan(q.violation_frequency(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*collected_at", p)


def test_queries_without_text_do_not_read_it(spark, sf_small):
    for fn in (q.hostname_history, q.stale_devices, q.snapshot_device_mismatch, q.device_lookup):
        p = plan(fn(spark, sf_small))
        schemas = re.findall(r"ReadSchema: struct<[^>]*>", p)
        raw_scans = [s for s in schemas if "collected_at" in s or "device_id" in s]
        assert raw_scans and all("raw_config" not in s for s in raw_scans), fn.__name__


def test_text_is_dropped_before_the_first_shuffle(spark, sf_small):
    df = q.device_daily(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    p = df._jdf.queryExecution().executedPlan().toString()
    # Every exchange's own output is narrow: no column of it is the config text.
    for line in p.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "raw_config" not in line


def test_daily_rollup_sorts_nothing(spark, sf_small):
    p = plan(q.device_daily(spark, sf_small))
    assert "SortAggregate" not in p and "Window" not in p


def test_landing_parse_against_python(spark, sf_mid):
    pattern = re.compile(r"(?:^|/)run-([0-9]+)/([^/]+)__([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)Z\.cfg$")
    devices = {r.hostname: r for r in TB.devices(spark, sf_mid).collect()}
    want = set()
    for r in TB.landed_configs(spark, sf_mid).dropDuplicates(["file_path"]).collect():
        m = pattern.search(r.file_path)
        if not m or m.group(2) not in devices or devices[m.group(2)].vendor not in ("cisco", "juniper"):
            continue
        fmt = "%Y%m%dT%H%M%S.%f" if "." in m.group(3) else "%Y%m%dT%H%M%S"
        ts = dt.datetime.strptime(m.group(3), fmt)
        d = devices[m.group(2)]
        want.add((d.id, d.hostname, d.vendor, r.content, ts, m.group(1)))
    got = {tuple(r)[1:] for r in q.snapshot_ingest(spark, sf_mid).collect()}
    assert got == want
