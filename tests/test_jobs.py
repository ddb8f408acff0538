"""Jobs that write: reruns change nothing, incremental runs equal a full run, upserts keep
what they must, and the quality gate fails after reporting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import quality as Q
from driftwatch.operators import staging as ST
from driftwatch.plans import jobs as J
from driftwatch.plans import queries as q
from driftwatch.session import fresh_work_dir
from driftwatch.sources import tables as TB
from driftwatch.sources.store import Store

UTC = dt.timezone.utc


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_transform_rerun_and_incremental(spark, sf_small):
    raw = TB.raw_snapshots(spark, sf_small)
    dispatch = ST.builtin_dispatch(q.catalog(spark, sf_small))
    full = Store(spark, fresh_work_dir(spark, "t-full"))
    J.transform_job(raw, dispatch, full)
    J.transform_job(raw, dispatch, full)
    once = rows(J.staged_table(full), ["processed_at"])
    assert once == rows(q.staging(spark, sf_small), ["processed_at"])

    inc = Store(spark, fresh_work_dir(spark, "t-inc"))
    J.transform_job(raw.filter(F.col("pipeline_run").cast("decimal(38,0)") <= 11400001500), dispatch, inc)
    J.transform_job(raw, dispatch, inc)
    assert rows(J.staged_table(inc), ["processed_at"]) == once
    rejects = inc.read(J.REJECTS, ST.REJECTS)
    assert rejects.count() == raw.filter("raw_config is null").select("id").distinct().count()


def test_backfill_rerun_and_range(spark, sf_small):
    st = q.staging(spark, sf_small).checkpoint(eager=True)
    store = Store(spark, fresh_work_dir(spark, "rollups"))
    J.rollup_backfill(st, store, dt.date(2025, 2, 1), dt.date(2025, 3, 2),
                      run_at=dt.datetime(2025, 3, 3, tzinfo=UTC))
    first = rows(J.device_daily_table(store))
    fleet_first = rows(J.fleet_daily_table(store))
    J.rollup_backfill(st, store, dt.date(2025, 2, 10), dt.date(2025, 2, 12),
                      run_at=dt.datetime(2025, 3, 4, tzinfo=UTC))
    assert rows(J.device_daily_table(store)) == first
    # created_at is kept for matched rows, so the fleet table is unchanged too.
    assert rows(J.fleet_daily_table(store)) == fleet_first


def test_device_upsert_keeps_stored_names(spark):
    from driftwatch.operators import rollups as RU

    t = spark.createDataFrame([(dt.date(2025, 2, 1), 1, "old", "cisco", 50.0, 40.0, 3),
                               (dt.date(2025, 2, 2), 1, "old", "cisco", 60.0, 60.0, 1)], RU.DEVICE_DAILY)
    f = spark.createDataFrame([(dt.date(2025, 2, 2), 1, "new", "juniper", 90.0, 80.0, 0),
                               (dt.date(2025, 2, 3), 1, "new", "juniper", 70.0, 70.0, 2)], RU.DEVICE_DAILY)
    got = {r.report_date.day: tuple(r)[2:] for r in RU.upsert_device_daily(t, f).collect()}
    assert got == {1: ("old", "cisco", 50.0, 40.0, 3), 2: ("old", "cisco", 90.0, 80.0, 0),
                   3: ("new", "juniper", 70.0, 70.0, 2)}


def test_alert_jobs_are_idempotent_and_notify_in_pages(spark, sf_mid):
    st = q.staging(spark, sf_mid).checkpoint(eager=True)
    store = Store(spark, fresh_work_dir(spark, "alerts"))
    J.alert_history_backfill(st, store, dt.date(2025, 2, 8), dt.date(2025, 3, 3))
    n = J.alerts_table(store).count()
    J.alert_history_backfill(st, store, dt.date(2025, 2, 8), dt.date(2025, 3, 3))
    J.anomaly_job(st, store, dt.datetime(2025, 3, 3, tzinfo=UTC))
    assert J.alerts_table(store).count() == n
    first = J.notification_run(store, k=20).collect()
    second = J.notification_run(store, k=20).collect()
    sent = {(r.device_id, r.alert_type, r.report_date) for r in first}
    assert len(first) == 20 and sent.isdisjoint({(r.device_id, r.alert_type, r.report_date) for r in second})
    alerts = J.alerts_table(store)
    assert alerts.filter("acknowledged").count() == len(first) + len(second)
    outbox = store.read(J.OUTBOX, J.OUTBOX_SCHEMA).collect()
    assert [o.alert_count for o in outbox] and sum(o.alert_count for o in outbox) == len(first) + len(second)


def test_notification_without_pending_alerts_stores_nothing(spark):
    store = Store(spark, fresh_work_dir(spark, "quiet"))
    assert J.notification_run(store) is None
    assert store.read(J.OUTBOX, J.OUTBOX_SCHEMA).count() == 0


def test_quality_gate_reports_then_fails(spark, sf_small):
    raw = TB.raw_snapshots(spark, sf_small)
    store = Store(spark, fresh_work_dir(spark, "gate"))
    with pytest.raises(Q.QualityGateError) as err:
        J.quality_gate(raw, q.staging(spark, sf_small), store)
    assert "nulls" in str(err.value)
    report = {r.check: r for r in J.quality_report(store).collect()}
    assert set(report) == {"nulls", "score_range", "duplicates", "row_counts"}
    assert report["duplicates"].observed == 0 and report["score_range"].passed


def test_rerun_of_the_transform_reads_no_text(spark, sf_small, monkeypatch):
    raw, store = TB.raw_snapshots(spark, sf_small), Store(spark, fresh_work_dir(spark, "t-again"))
    dispatch = ST.builtin_dispatch(q.catalog(spark, sf_small))
    monkeypatch.setattr(J, "BROADCAST_IDS", 0)
    J.transform_job(raw, dispatch, store)
    n = J.staged_table(store).count()
    monkeypatch.setattr(ST, "stage", lambda *_: pytest.fail("read texts again"))
    J.transform_job(raw, dispatch, store)
    assert J.staged_table(store).count() == n


def test_rescoring_after_staging_reads_snapshots_once(spark, sf_small, monkeypatch):
    raw, read = TB.raw_snapshots(spark, sf_small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    monkeypatch.setattr(q.TB, "raw_snapshots", lambda *_: raw.mapInArrow(counted, TB.RAW_SNAPSHOTS))
    got = q.custom_rule_evaluation(spark, sf_small)
    assert read.value == raw.count()
    want = ST.stage(raw, ST.enabled_dispatch(q.catalog(spark, sf_small)))
    want = want.select("raw_snapshot_id", "vendor", F.col("violations.rule_id"), "score")
    assert rows(got) == rows(want)


def test_ingest_rerun_adds_nothing(spark, sf_small):
    store = Store(spark, fresh_work_dir(spark, "ingest"))
    landed, devices = TB.landed_configs(spark, sf_small), TB.devices(spark, sf_small)
    some = landed.filter(F.crc32("file_path") % 3 == 0)
    first = J.ingest_job(some, devices, store)
    assert 0 < first == J.raw_table(store).count()
    assert J.ingest_job(landed, devices, store) == J.raw_table(store).count() - first
    n = J.raw_table(store).count()
    assert J.ingest_job(landed, devices, store) == 0
    assert J.raw_table(store).count() == J.raw_table(store).select("id").distinct().count() == n
    assert n + J.rejected_files(store).count() == landed.select("file_path").distinct().count()


def test_ingest_resumes_with_the_ids_it_gave(spark, sf_small, monkeypatch):
    store = Store(spark, fresh_work_dir(spark, "ingest-stop"))
    landed, devices = TB.landed_configs(spark, sf_small), TB.devices(spark, sf_small)
    write = store.append

    def stop(df, name, *args):
        if name == J.RAW:
            raise RuntimeError("stopped")
        write(df, name, *args)

    monkeypatch.setattr(store, "append", stop)
    with pytest.raises(RuntimeError):
        J.ingest_job(landed, devices, store)
    monkeypatch.setattr(store, "append", write)
    given = store.read(J.LANDED_FILES, J.LANDED_FILES_SCHEMA).filter("id is not null").select("id").collect()
    assert J.ingest_job(landed, devices, store) == len(given) > 0
    assert sorted(J.raw_table(store).select("id").collect()) == sorted(given)
