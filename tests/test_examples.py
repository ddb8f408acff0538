"""Worked examples for anomalies, drift, rounding, quality checks and episodes, on small
daily tables built by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwatch.functions.rounding import round_half_even_exact
from driftwatch.operators import anomaly as AN
from driftwatch.operators import episodes as EP
from driftwatch.operators import quality as Q
from driftwatch.operators import report as REP
from driftwatch.operators import trends as TR
from driftwatch.operators.rollups import DEVICE_DAILY
from driftwatch.operators.staging import STAGING

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 3, 3, tzinfo=UTC)


def daily(spark, scores=None, violations=None):
    n = len(scores or violations)
    start = dt.date(2025, 3, 3) - dt.timedelta(days=n)
    rows = [(start + dt.timedelta(days=i), 1, "h", "cisco",
             float(scores[i]) if scores else 100.0, 0.0, int(violations[i]) if violations else 0)
            for i in range(n)]
    return spark.createDataFrame(rows, DEVICE_DAILY)


def test_score_drop_six_days_then_drop(spark):
    r = AN.score_drop_alerts(daily(spark, [100] * 6 + [40])).collect()
    assert [(x.z_score, x.latest_score, x.avg_7day) for x in r] == [(-2.45, 40.0, 100.0)]


def test_score_drop_five_days_then_drop(spark):
    r = AN.score_drop_alerts(daily(spark, [100] * 5 + [40])).collect()
    assert [x.z_score for x in r] == [-2.24]


def test_z_of_exactly_minus_two_does_not_fire(spark):
    z = AN.device_zscores(daily(spark, [100] * 4 + [40])).first()
    assert z.z_score == -2.0
    assert AN.score_drop_alerts(daily(spark, [100] * 4 + [40])).count() == 0


def test_violation_spike(spark):
    r = AN.violation_spike_alerts(daily(spark, violations=[0] * 6 + [7])).collect()
    assert [(x.z_score, x.latest_violations, x.avg_7day) for x in r] == [(2.45, 7, 0.0)]


def test_too_few_days_and_flat_history(spark):
    assert AN.device_zscores(daily(spark, [100, 40])).count() == 0
    z = AN.device_zscores(daily(spark, [90] * 7)).first()
    assert (z.z_score, z.z_violations, z.n_days) == (0.0, 0.0, 7)


def test_replayed_runs_keep_the_first_detection(spark):
    d = daily(spark, [100] * 6 + [40])
    out = AN.replay_alerts(d, dt.date(2025, 3, 3), dt.date(2025, 3, 6)).collect()
    assert len(out) == 1 and out[0].detected_at == dt.datetime(2025, 3, 3)


def test_drift_velocity_examples(spark):
    three = daily(spark, [100, 90, 80])
    assert [r.score_change_per_day for r in TR.drift_velocity(three, AS_OF).collect()] == [-10.0]
    assert TR.drift_velocity(daily(spark, [100, 90]), AS_OF).count() == 0


def test_exact_binary_rounding(spark):
    df = spark.createDataFrame([(72.25,), (72.35,), (2.675,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 1)).collect()]
    assert got == [round(72.25, 1), round(72.35, 1), round(2.675, 1), round(-0.125, 1), None]
    got2 = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 2)).collect()]
    assert got2[2] == round(2.675, 2) == 2.67
    pct = [r[0] for r in df.select(REP.percent(F.col("x"))).collect()]
    assert pct[:2] == ["72.2%", "72.3%"] and pct[4] == "0.0%"


def staging_rows(spark, rows):
    full = [(i, dev, "h", "cisco", score, [], 0, ts, None) for i, (dev, score, ts) in enumerate(rows)]
    return spark.createDataFrame(full, STAGING)


@pytest.mark.parametrize("ids,observed", [([1, 1, 1, 2], 1), ([1, 2, 3], 0), ([None, None, 4], 1)])
def test_duplicate_check_counts_values(spark, ids, observed):
    df = spark.createDataFrame([(i,) for i in ids], "raw_snapshot_id bigint")
    assert Q.quality_duplicates(df).first().observed == observed


@pytest.mark.parametrize("raw,staged,passed", [(100, 95, True), (100, 94, False), (0, 0, True)])
def test_row_count_check(spark, raw, staged, passed):
    r = spark.range(raw).withColumnRenamed("id", "x")
    s = spark.range(staged).withColumnRenamed("id", "x")
    assert Q.quality_row_counts(r, s).first().passed is passed


def test_mttr_example(spark):
    """Rule seen at hours 0, 1 and 5; absent at 2 and 8: episodes of 2 and 3 hours."""
    t0 = dt.datetime(2025, 2, 1, 22, tzinfo=UTC)
    seen = {0, 1, 5}
    rows = []
    for i, h in enumerate([0, 1, 2, 5, 8]):
        v = [("R-1", "high", "d")] if h in seen else []
        rows.append((i, 7, "h", "cisco", 80.0, v, len(v), t0 + dt.timedelta(hours=h), None))
    st = spark.createDataFrame(rows, STAGING)
    m = EP.mttr_episodes(st).first()
    assert (m.episodes, m.resolved, m.open_episodes, m.mean_hours) == (2, 2, 0, 2.5)
    timeline = sorted((r.collected_at.hour, r.prev_violation, r.next_violation)
                      for r in EP.violation_timeline(st).collect())
    assert len(timeline) == 3
