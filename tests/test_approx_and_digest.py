"""Approximate answers within their stated error, and the chat digest's shape."""

import json

from driftwatch.functions.timecols import utc_date
from driftwatch.operators import alerts as AL
from driftwatch.plans import queries as q


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    st = q.staging(spark, sf_mid)
    exact = {}
    for r in st.select(utc_date("collected_at").alias("d"), "vendor", "score").collect():
        exact.setdefault((r.d, r.vendor), []).append(r.score)
    got = q.approx_score_quantiles(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        scores = sorted(exact[(r.report_date, r.vendor)])
        n = len(scores)
        assert r.snapshots == n
        for qv, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo, hi = max(0, int((qv - 0.01) * n) - 1), min(n - 1, int((qv + 0.01) * n) + 1)
            assert value in scores[lo:hi + 1], (qv, value)


def test_approx_devices_close_to_exact(spark, sf_mid):
    exact = {r.rule_id: r for r in q.violation_frequency(spark, sf_mid).collect()}
    got = q.approx_devices_affected(spark, sf_mid).collect()
    assert [r.rule_id for r in got] == list(exact)
    close = 0
    for r in got:
        e = exact[r.rule_id]
        assert r.times_fired == e.times_fired
        assert r.devices_affected_approx <= 1.10 * e.devices_affected
        close += abs(r.devices_affected_approx - e.devices_affected) <= 0.05 * e.devices_affected
    assert close >= 0.95 * len(got)


def test_digest_lists_alerts_in_rank_order(spark, sf_mid):
    pending = q.pending_alerts(spark, sf_mid)
    rows = pending.orderBy("rank").collect()
    digest = q.alert_digest(spark, sf_mid).collect()
    assert len(digest) == 1 and digest[0].alert_count == len(rows)
    text = json.loads(digest[0].payload)["text"]
    lines = text.split("\n")
    assert str(len(rows)) in lines[0]
    body = [l for l in lines[1:] if l]
    assert len(body) == len(rows)
    for r, line in zip(rows, body):
        assert r.hostname in line and f"({r.vendor})" in line and r.alert_type in line


def test_no_pending_alerts_gives_no_digest(spark):
    empty = spark.createDataFrame([], "rank int, alert_type string, hostname string, vendor string, "
                                      "z_score double, latest_score double, latest_violations bigint, avg_7day double")
    assert AL.digest(empty).count() == 0
    unknown = spark.createDataFrame([(1, "drift", "h1", "cisco", 1.0, None, None, None)], empty.schema)
    assert "\U0001F514" in json.loads(AL.digest(unknown).first().payload)["text"]
