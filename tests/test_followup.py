"""Fixes after their push, collection outages and runs, and the diff report."""

import datetime as dt
from collections import Counter

import pytest

from driftwatch.operators.changes import diff_report
from driftwatch.plans import followup_sql as S
from driftwatch.plans import jobs as J
from driftwatch.plans import queries as q
from driftwatch.session import fresh_work_dir
from driftwatch.sources import tables as TB
from driftwatch.sources.store import Store

from .helpers import assert_same, duck

CASES = [
    (q.remediation_verification, S.REMEDIATION_VERIFICATION_SQL),
    (q.unsafe_push_rollback, S.UNSAFE_PUSH_ROLLBACK_SQL),
    (q.collection_outages, S.COLLECTION_OUTAGES_SQL),
    (q.collection_run_report, S.COLLECTION_RUN_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_query_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)


def test_diff_report_counts_repeats_and_keeps_order(spark):
    texts = {1: ["b\na\na\r\n c", "a\nb\na\na\nd\r\r\n"], 2: ["x\ny", "y\n\nx"], 3: ["only"]}
    rows = [(10 * d + i, d, f"h{i}", "cisco", t, dt.datetime(2025, 2, 1 + i), None)
            for d, found in texts.items() for i, t in enumerate(found)]
    got = {r.device_id: r for r in diff_report(spark.createDataFrame(rows, TB.RAW_SNAPSHOTS)).collect()}
    assert got[1].diff == "-  c\n+ a\n+ d\r" and (got[1].lines_added, got[1].lines_removed) == (2, 1)
    assert (got[1].hostname, got[1].raw_snapshot_id, got[1].previous_snapshot_id) == ("h1", 11, 10)
    assert got[2].diff == "No differences" and set(got) == {1, 2}


def test_diff_report_turns_one_configuration_into_the_other(spark, odd_dir):
    texts = {r.id: Counter(line.removesuffix("\r") for line in r.raw_config.split("\n"))
             for r in TB.raw_snapshots(spark, odd_dir).filter("raw_config is not null").collect()}
    for r in q.config_diff_report(spark, odd_dir).collect():
        new, old = texts[r.raw_snapshot_id], texts[r.previous_snapshot_id]
        assert r.lines_added == sum(n for line, n in (new - old).items() if line)
        assert r.lines_removed == sum(n for line, n in (old - new).items() if line)


def test_fixes_are_dispatched_once(spark, sf_small):
    store = Store(spark, fresh_work_dir(spark, "dispatch-test"))
    inputs = (q.staging(spark, sf_small), TB.devices(spark, sf_small), TB.policy_rules(spark, sf_small),
              TB.fix_templates(spark, sf_small), TB.remediation_pushes(spark, sf_small))
    counts = []
    for _ in range(2):
        J.dispatch_fixes(*inputs, store)
        counts.append((J.issued_change_sets(store).count(), J.audit_table(store).count()))
    assert counts[0] == counts[1] and counts[0][0] == counts[0][1] > 0

    latest = {}
    for r in q.remediation_plan_render(spark, sf_small).filter("status = 'ready'").collect():
        latest.setdefault((r.device_id, r.raw_snapshot_id), []).append((r.rule_id, r.line_no, r.command))
    taken = {r.raw_snapshot_id: r.collected_at for r in inputs[0].collect()}
    pushed = {(r.device_id, r.rule_id, r.pushed_at) for r in inputs[4].collect() if r.status in ("pushed", "committed")}
    want = {}
    for (device, snapshot), lines in latest.items():
        done = {rule for d, rule, at in pushed if d == device and at > taken[snapshot]}
        left = [command for rule, _, command in sorted(lines) if rule not in done]
        if left:
            want[device] = left
    assert {r.device_id: r.commands for r in J.issued_change_sets(store).collect()} == want
