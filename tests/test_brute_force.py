"""Queries without reference SQL, checked against plain-Python versions over the tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftwatch.operators import commands as CM
from driftwatch.operators.sequence import totals_before, with_neighbors, with_ordinal
from driftwatch.plans import queries as q
from driftwatch.sources import tables as TB


def lines_of(text):
    return {l[:-1] if l.endswith("\r") else l for l in text.split("\n")} - {""}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_similar_pairs_against_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = TB.raw_snapshots(spark, folder).filter("device_id is not null and raw_config is not null")
    latest = {}
    for r in raw.select("id", "device_id", "vendor", "collected_at", "raw_config").collect():
        k = (r.collected_at, r.id)
        if r.device_id not in latest or k > latest[r.device_id][0]:
            latest[r.device_id] = (k, r.vendor, lines_of(r.raw_config))
    exact = {}
    devs = sorted(latest)
    for i, a in enumerate(devs):
        for b in devs[i + 1:]:
            (_, va, la), (_, vb, lb) = latest[a], latest[b]
            if va == vb and (la or lb):
                exact[(a, b)] = len(la & lb) / len(la | lb)
    got = {(r.device_a, r.device_b): r.jaccard for r in q.similar_config_pairs(spark, folder).collect()}
    must = {p for p, j in exact.items() if j >= 0.9}
    assert must <= set(got)
    for p, j in got.items():
        assert exact[p] >= 0.8 and abs(exact[p] - j) < 1e-12


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_command_extraction_against_regex(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.id: r.fields for r in q.command_output_extract(spark, folder).collect()}
    want = {}
    for r in TB.command_outputs(spark, folder).filter("output is not null").collect():
        if r.command == "show version":
            f = {}
            m = re.search(r"Version ([^,\s]+)", r.output) or re.search(r"Junos: (\S+)", r.output)
            if m:
                f["version"] = m.group(1)
            m = re.search(r" uptime is ([^\n]*)", r.output)
            if m:
                f["uptime"] = m.group(1)[:-1] if m.group(1).endswith("\r") else m.group(1)
            want[r.id] = f
        else:
            want[r.id] = {"raw": r.output}
    assert got == want


def test_render_against_python(spark, sf_mid):
    out = q.remediation_plan_render(spark, sf_mid).collect()
    templates = {r.template_name: r for r in TB.fix_templates(spark, sf_mid).collect()}
    devices = {r.id: r for r in TB.devices(spark, sf_mid).collect()}
    for r in out:
        if r.status == "manual":
            assert r.line_no == 0 and r.command is None and r.template_name is None
            continue
        t = templates[r.template_name]
        line = t.body.split("\n")[r.line_no - 1]
        ctx = devices[r.device_id].context.asDict()
        defaults = {v.name: v.default_value for v in t.variables}

        def fill(m):
            name = m.group(1)
            value = ctx.get(name) if ctx.get(name) is not None else defaults.get(name)
            return m.group(0) if value is None else value

        assert r.command == re.sub(r"\{\{\s*(\w+)\s*\}\}", fill, line)
        assert r.status == ("needs_review" if t.needs_review else "ready")


@pytest.mark.parametrize("bucket_hours,hot_rows", [(1, None), (24, None), (24 * 40, None), (None, 3), (None, 10**6)])
def test_neighbors_equal_plain_window(spark, odd_dir, bucket_hours, hot_rows):
    raw = (TB.raw_snapshots(spark, odd_dir).filter("device_id is not null")
           .select("id", "device_id", "collected_at").dropDuplicates(["id"]))
    if bucket_hours is None:
        # Default day buckets; a tiny hot_rows slices nearly every device-day.
        got = with_neighbors(raw, ["device_id"], ["collected_at", "id"], ["id"], hot_rows=hot_rows)
    else:
        bucket = F.floor(F.unix_seconds("collected_at") / (bucket_hours * 3600))
        got = with_neighbors(raw, ["device_id"], ["collected_at", "id"], ["id"], bucket=bucket)
    w = Window.partitionBy("device_id").orderBy("collected_at", "id")
    want = raw.select("id", F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"))
    assert sorted(got.select("id", "prev_id", "next_id").collect()) == sorted(want.collect())


def test_violation_json_roundtrip_always_true(spark, odd_dir):
    df = q.violations_json_roundtrip(spark, odd_dir)
    assert df.filter(~F.col("roundtrip_equal")).count() == 0
    assert df.filter(F.col("violations_json") == "[]").count() > 0


def test_reachability_markers(spark):
    rows = [(1, 5, "ping 10.0.0.1 repeat 3", "Type escape\r\n!!!\r\nSuccess rate is 100 percent", None),
            (2, 5, "ping 10.0.0.1 count 3", "3 packets transmitted, 3 packets received, 0% packet loss", None),
            (3, 6, "ping 10.0.0.2 repeat 3", None, None),
            (3, 6, "ping 10.0.0.2 repeat 3", None, None),
            (4, 7, "show version", "!!!", None)]
    df = spark.createDataFrame(rows, TB.COMMAND_OUTPUTS)
    got = {r.device_id: (r.pings, r.reachable_pings, r.reachable) for r in CM.reachability(df).collect()}
    assert got == {5: (2, 1, False), 6: (1, 0, False)}


@pytest.mark.parametrize("hot_rows", [3, 10**6])
def test_ordinal_equals_row_number(spark, odd_dir, hot_rows):
    raw = (TB.raw_snapshots(spark, odd_dir).filter("device_id is not null")
           .select("id", "device_id", "collected_at").dropDuplicates(["id"]))
    got = with_ordinal(raw, ["device_id"], ["collected_at", "id"], hot_rows=hot_rows)
    w = Window.partitionBy("device_id").orderBy("collected_at", "id")
    want = raw.select("id", F.row_number().over(w).cast("long").alias("seq"))
    assert sorted(got.select("id", "seq").collect()) == sorted(want.collect())


@pytest.mark.parametrize("hot_rows", [2, 10**6])
def test_totals_before_against_python(spark, hot_rows):
    import datetime as dt
    import random

    rnd = random.Random(7)
    base = dt.datetime(2025, 2, 1)
    events = [(rnd.randint(1, 3), base + dt.timedelta(hours=rnd.randint(0, 100)), i, rnd.randint(-3, 5))
              for i in range(300)]
    queries = [(rnd.randint(1, 4), base + dt.timedelta(hours=rnd.randint(0, 100)), 1000 + i, f"q{i}")
               for i in range(120)]
    # Queries that share an event's exact position must not see that event.
    queries += [(k, t, r, f"same{r}") for k, t, r, _ in events[:20]]
    ev = spark.createDataFrame(events, "k int, t timestamp, r long, v int")
    qs = spark.createDataFrame(queries, "k int, t timestamp, r long, name string")
    got = {row.name: (row.total, row.top) for row in totals_before(
        qs, ev, ["k"], "t", "r", {"total": ("v", "sum"), "top": ("v", "max")}, hot_rows=hot_rows).collect()}
    for k, t, r, name in queries:
        before = [v for ek, et, er, v in events if ek == k and (et, er) < (t, r)]
        assert got[name] == (sum(before), max(before) if before else None), name
