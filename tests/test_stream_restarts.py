"""Streams over snapshots that arrive out of order, stopped at every write in turn: the stored tables equal
the batch answers over all rows."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.operators import episodes as EP
from driftwatch.operators import rollups as RU
from driftwatch.operators import staging as ST
from driftwatch.plans import jobs as J
from driftwatch.plans import queries as q
from driftwatch.session import fresh_work_dir
from driftwatch.sources.store import Store
from driftwatch.sources.tables import RAW_SNAPSHOTS
from driftwatch.streaming import jobs as SJ
from driftwatch.streaming.state import BatchState

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
BATCHES = 3


class StoppingStore(Store):
    """A store whose next writes fail, before or after they are done, until the stops are used up."""

    def __init__(self, spark, root, stops):
        super().__init__(spark, root)
        self.stops, self.writes = list(stops), 0

    def _write(self, write, *args):
        self.writes += 1
        stop = self.stops and self.writes == self.stops[0][0]
        if stop and not self.stops[0][1]:
            self.stops.pop(0)
            raise RuntimeError("stopped before a write")
        write(*args)
        if stop:
            self.stops.pop(0)
            raise RuntimeError("stopped after a write")

    def append(self, *args):
        self._write(super().append, *args)

    def overwrite_partitions(self, *args):
        self._write(super().overwrite_partitions, *args)


@pytest.fixture(scope="module")
def snapshots(spark):
    """Made-up snapshots over eight days: some late by days, some at equal times, some repeated, some without a device."""
    pick = random.Random(5)
    rows = []
    for i in range(160):
        at = START + dt.timedelta(hours=i + pick.choice([0, 0, 0, -30, -70]))
        listed = [(r, "high", r) for r in ("A", "B", "C") if pick.random() < 0.5]
        device = pick.choice([1, 1, 1, 2, 3, None])
        name = f"host-{device}-{pick.random() < 0.1}"
        rows.append((i, device, name, "cisco", 100.0 - 20 * len(listed), listed, len(listed), at, START))
    rows += rows[20:160:30]
    rows.sort(key=lambda r: r[0] // 60)
    return rows


def run(spark, rows, start_job, stops):
    work = fresh_work_dir(spark, "restarts")
    store = StoppingStore(spark, work + "/store", stops)
    for i in range(BATCHES):
        part = rows[i * len(rows) // BATCHES:(i + 1) * len(rows) // BATCHES]
        spark.createDataFrame(part, ST.STAGING).coalesce(1).write.mode("append").parquet(work + "/source")
        for _ in range(len(stops) + 1):
            try:
                start_job(SJ.file_stream(spark, work + "/source", ST.STAGING), store, work + "/checkpoint").awaitTermination()
                break
            except StreamingQueryException as stopped:
                assert "stopped" in str(stopped)
    assert not store.stops
    return store


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("stops", [[(5, False), (8, True), (11, False)], [(6, True), (9, False)]])
def test_violation_changes_survive_stops_and_late_rows(spark, snapshots, stops):
    store = run(spark, snapshots, SJ.new_violation_stream, stops)
    staged = spark.createDataFrame(snapshots, ST.STAGING).dropDuplicates(["raw_snapshot_id"]).checkpoint()
    want = EP.new_violation_alerts(staged)
    assert rows_of(SJ.new_violation_table(store).select(*want.columns)) == rows_of(want)
    assert rows_of(SJ.repair_time_table(store)) == rows_of(EP.mttr_episodes(staged))


def test_repair_times_equal_those_of_matched_episodes(spark, snapshots):
    staged = spark.createDataFrame(snapshots, ST.STAGING).dropDuplicates(["raw_snapshot_id"]).checkpoint()
    hours = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")) / 3.6e9
    want = EP.episodes(staged).groupBy("rule_id").agg(F.count("*"), F.count("resolved_at"), F.count_if(F.isnull("resolved_at")), F.avg(hours))
    for got, matched in zip(rows_of(EP.mttr_episodes(staged)), rows_of(want), strict=True):
        assert got[:4] == matched[:4] and got[4] == pytest.approx(matched[4])


@pytest.mark.parametrize("stops", [[(7, False), (9, True), (12, False)], [(8, True), (11, True)]])
def test_rollup_survives_stops_and_late_rows(spark, snapshots, stops):
    store = run(spark, snapshots, lambda *a: SJ.rollup_stream(*a, detect=False), stops)
    staged = spark.createDataFrame(snapshots, ST.STAGING).dropDuplicates(["raw_snapshot_id"]).checkpoint()
    closed = max(r[7] for r in snapshots).date() - dt.timedelta(days=2)
    assert rows_of(J.device_daily_table(store)) == rows_of(RU.device_daily(staged, end=closed))
    fleet = RU.fleet_daily(staged, end=closed).drop("created_at")
    assert rows_of(J.fleet_daily_table(store).drop("created_at")) == rows_of(fleet)


def test_state_keeps_two_copies_of_a_bucket(spark):
    store = Store(spark, fresh_work_dir(spark, "state"))
    state = BatchState(store, "state", T.StructType().add("n", "long").add("part", "integer"), "part")
    for epoch in range(5):
        state.replace(spark.createDataFrame([(epoch, 0)], "n long, part int"), epoch)
    state.replace(spark.createDataFrame([(7, 1)], "n long, part int"), 5)
    assert rows_of(state.before(6)) == [(4, 0), (7, 1)]
    assert rows_of(state.before(4)) == [(3, 0)]
    assert store.read("state", state.stored).count() == 3


def test_a_batch_checkpoints_its_violations_once(spark, snapshots, monkeypatch):
    kind, held = type(spark.range(0)), []
    checkpoint = kind.checkpoint

    def counted(df, *args, **options):
        held.append("violations" in df.columns)
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", counted)
    # In order of time, so that no device has a late row.
    run(spark, sorted(snapshots, key=lambda r: (r[7], r[0])), SJ.new_violation_stream, [])
    assert sum(held) == BATCHES


def test_scoring_reads_each_batch_once(spark, sf_small):
    # Made-up snapshots: a copy in the same batch and one in a later batch, and rows without a text, a device or a vendor rule set.
    texts = ["ip ssh version 2", "transport input telnet", None, "", "set system login", None]
    rows = [(i, i % 3 or None, f"host-{i % 3}", ["cisco", "juniper", "other"][i % 3], texts[i % 6], START + dt.timedelta(hours=i), "1")
            for i in range(30)]
    parts = [rows[:20] + rows[:5], rows[15:] + rows[25:28]]
    dispatch = ST.builtin_dispatch(q.catalog(spark, sf_small))
    work, read = fresh_work_dir(spark, "scoring"), spark.sparkContext.accumulator(0)
    store = StoppingStore(spark, work + "/store", [(2, False), (3, True)])

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    for part in parts:
        spark.createDataFrame(part, RAW_SNAPSHOTS).coalesce(1).write.mode("append").parquet(work + "/source")
        for _ in range(3):
            stream = SJ.file_stream(spark, work + "/source", RAW_SNAPSHOTS).mapInArrow(counted, RAW_SNAPSHOTS)
            before = read.value
            try:
                SJ.scoring_stream(stream, dispatch, store, work + "/checkpoint").awaitTermination()
                break
            except StreamingQueryException as stopped:
                assert "stopped" in str(stopped)
        assert read.value - before == len(part)
    assert not store.stops
    raw = spark.createDataFrame(rows, RAW_SNAPSHOTS)
    assert rows_of(J.staged_table(store).drop("processed_at")) == rows_of(ST.stage(raw, dispatch).drop("processed_at"))
    assert rows_of(store.read(J.REJECTS, ST.REJECTS)) == rows_of(ST.rejects(raw))
