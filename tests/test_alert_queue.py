"""The alert queue: every alert is sent once, in order, also when a delivery stops half-way."""

import datetime as dt

import pytest

from driftwatch.operators import episodes as EP
from driftwatch.plans import jobs as J
from driftwatch.plans import queries as q
from driftwatch.session import fresh_work_dir
from driftwatch.sources.store import Store


def identity(r):
    return r.device_id, r.alert_type, r.report_date, r.raw_snapshot_id, r.rule_id


def order(r):
    return -r.detected_at.timestamp(), r.device_id, r.alert_type, r.raw_snapshot_id or -1, r.rule_id or ""


@pytest.fixture(scope="module")
def scored(spark, sf_small):
    return q.staging(spark, sf_small).checkpoint(eager=True)


@pytest.fixture
def store(spark, scored):
    store = Store(spark, fresh_work_dir(spark, "queue"))
    J.alert_history_backfill(scored, store, q.BACKFILL_FIRST, q.BACKFILL_LAST)
    J.violation_alert_job(scored, store)
    return store


def test_all_types_are_sent_once_and_in_order(spark, scored, store):
    J.violation_alert_job(scored, store)
    queue = store.read(J.ALERTS, J.ALERTS_STORED).collect()
    kinds = {r.alert_type for r in queue}
    assert {"new_violation"} < kinds and sum(r.alert_type == "new_violation" for r in queue) == EP.new_violation_alerts(scored).count()
    digests = J.deliver_alerts(store).orderBy("digest_no").collect()
    assert [d.digest_no for d in digests] == list(range(1, len(digests) + 1))
    assert {d.alert_count for d in digests[:-1]} == {20} and 0 < digests[-1].alert_count <= 20
    sent = [a for d in digests for a in d.alerts]
    assert [identity(a) for a in sent] == [identity(r) for r in sorted(queue, key=order)]
    assert [a.rank for d in digests for a in d.alerts] == [i % 20 + 1 for i in range(len(sent))]
    assert all(d.payload.count("\\n") == d.alert_count for d in digests)
    assert store.read(J.ALERTS, J.ALERTS_STORED).filter("not acknowledged").isEmpty()
    assert J.deliver_alerts(store).isEmpty() and J.notification_run(store) is None


def test_a_stop_before_acknowledging_sends_nothing_twice(spark, store, monkeypatch):
    total = store.read(J.ALERTS, J.ALERTS_STORED).count()
    real = J.acknowledge_alerts

    def stop(*args):
        raise RuntimeError("stopped")

    first = J.notification_run(store).count()
    with monkeypatch.context() as m:
        m.setattr(J, "acknowledge_alerts", lambda s, ids: real(s, ids) if ids.filter("digest_no > 1").isEmpty() else stop())
        with pytest.raises(RuntimeError):
            J.deliver_alerts(store, k=50, only_newest=True)
    assert store.read(J.ALERTS, J.ALERTS_STORED).filter("acknowledged").count() == first
    J.deliver_alerts(store)
    sent = J.sent_alerts(store.read(J.OUTBOX, J.OUTBOX_SCHEMA)).collect()
    assert len(sent) == len({identity(a) for a in sent}) == total
    assert store.read(J.ALERTS, J.ALERTS_STORED).filter("not acknowledged").isEmpty()


def test_query_sends_every_alert(spark, sf_small, scored):
    got = q.alert_queue_delivery(spark, sf_small).collect()
    history = q.alert_history_backfill(spark, sf_small).count()
    assert len(got) == history + EP.new_violation_alerts(scored).count()
    newest = max(r.detected_at for r in got)
    assert [r.detected_at for r in got if (r.digest_no, r["rank"]) == (1, 1)] == [newest] and newest > dt.datetime(2025, 3, 1)
