"""Configuration text is wide: it is shuffled once or not at all, whatever the number of rows or pairs."""

import datetime as dt
import re

from pyspark.sql import functions as F

from driftwatch.functions.text import packer, text_sample
from driftwatch.operators import changes as CH
from driftwatch.operators import similarity as SIM
from driftwatch.operators import views as V
from driftwatch.sources.tables import RAW_SNAPSHOTS

START = dt.datetime(2025, 1, 30, tzinfo=dt.timezone.utc)


def raw_rows(spark, texts):
    """Snapshots made up for the test: (id, device, hours after the start, text)."""
    rows = [(i, d, f"host{d}", "cisco", text, START + dt.timedelta(hours=h), "1") for i, d, h, text in texts]
    return spark.createDataFrame(rows, RAW_SNAPSHOTS)


def shuffled_columns(df, capsys) -> list[set[str]]:
    """The columns that each shuffle of the plan carries."""
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    return [set(re.findall(r"(\w+)#", x)) for x in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)]


def test_compared_pairs_are_not_shuffled_with_their_lines(spark, capsys):
    template = [f"line {i}" for i in range(40)]
    texts = {d: "\n".join([*template, f"hostname {d}"]) for d in range(12)} | {99: "\n".join(template[:30])}
    pairs = SIM.similar_pairs(raw_rows(spark, [(d, d, 0, text) for d, text in texts.items()]))
    carried = shuffled_columns(pairs, capsys)
    assert carried and not [x for x in carried if {"key_a", "key_b"} <= x and x & {"la", "lb", "lines"}]
    got = {(r.device_a, r.device_b): r.jaccard for r in pairs.collect()}
    assert got == {(a, b): 40 / 42 for a in range(12) for b in range(a + 1, 12)}


def test_listing_moves_only_rows_that_repeat_an_id(spark):
    texts = [(i, i % 3, i, f"text {i}") for i in range(40)] + [(7, 1, 7, "text 7"), (None, 1, 0, None), (None, 1, 0, None)]
    raw = raw_rows(spark, texts).repartition(5).checkpoint()
    place = F.spark_partition_id().alias("place")
    before = {r.id: r.place for r in raw.select("id", place).collect()}
    after = V.snapshots(raw).select("id", place).collect()
    assert sorted(r.id for r in after if r.id is not None) == list(range(40)) and len(after) == 41
    assert all(r.place == before[r.id] for r in after if r.id not in (7, None))


def test_diffs_shuffle_text_not_lines_and_see_across_buckets(spark, capsys, monkeypatch):
    # Every nine hours over 60 days: several buckets of four weeks, and slices when few rows make a bucket hot.
    texts = [(i, i % 2, 9 * i, f"a\r\n{i // 2}\n\nb\r\r\nz") for i in range(160)]
    raw = raw_rows(spark, [*texts, texts[5]])
    want = {(i, i - 2, (str(i // 2),), (str(i // 2 - 1),)) for i in range(2, 160)}
    for hot_texts in (CH.HOT_TEXTS, 10):
        monkeypatch.setattr(CH, "HOT_TEXTS", hot_texts)
        diffs = CH.config_diff(raw)
        got = [(r.raw_snapshot_id, r.previous_snapshot_id, tuple(r.added), tuple(r.removed)) for r in diffs.collect()]
        assert len(got) == len(want) and set(got) == want
    assert not [x for x in shuffled_columns(diffs, capsys) if "lines" in x]


def test_change_log_shuffles_text_not_lines(spark, capsys):
    # Two devices every nine hours; the text changes with every second snapshot of a device.
    raw = raw_rows(spark, [(i, i % 2, 9 * i, f"a\nb {i // 4}") for i in range(80)])
    log = CH.config_change_log(raw)
    totals = log.groupBy("device_id").agg(*[F.sum(c) for c in log.columns[2:]]).orderBy("device_id").collect()
    assert [tuple(r) for r in totals] == [(0, 40, 19, 19, 19), (1, 40, 19, 19, 19)]
    carried = shuffled_columns(log, capsys)
    assert carried and not [x for x in carried if "lines" in x]


def test_change_log_reads_snapshots_once_for_counts_and_changes(spark, tmp_path):
    # Made-up rows: a first snapshot alone, a copy, a day without a change, and rows without a time, a device or a text.
    texts = [(1, 1, 0, "a\nb"), (2, 1, 2, "a\nc\nd"), (2, 1, 2, "a\nc\nd"), (3, 1, 30, "d\nc\na"), (4, 2, 5, "x"),
             (5, None, 6, "x"), (6, 2, 7, None), (7, 3, 8, ""), (8, 3, 8, "y"), (9, 4, 0, "p"), (10, 4, 0, "q")]
    at = F.when(F.col("device_id") == 4, None).otherwise(F.col("collected_at"))
    raw_rows(spark, texts).withColumn("collected_at", at).write.parquet(f"{tmp_path}/raw")
    log = CH.config_change_log(spark.read.schema(RAW_SNAPSHOTS).parquet(f"{tmp_path}/raw"))
    day = START.date()
    assert sorted(map(tuple, log.collect())) == [
        (1, day, 2, 1, 2, 1), (1, day + dt.timedelta(days=1), 1, 0, 0, 0), (2, day, 1, 0, 0, 0), (3, day, 2, 1, 1, 0),
        (4, None, 2, 0, 0, 0)]
    ran = log._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and "Final Plan" in ran


def test_diffs_shuffle_packed_text(spark, capsys):
    # Made-up configurations that share most lines.
    texts = ["\n".join([*(f"interface {i} with description {i * 7919}" for i in range(60)), f"saved {n}"]) for n in range(40)]
    raw = raw_rows(spark, [(i, i % 2, i, text) for i, text in enumerate(texts)])
    for query in (CH.config_diff, CH.config_change_log):
        carried = shuffled_columns(query(raw), capsys)
        assert carried and not [x for x in carried if "raw_config" in x]
    sizes = raw.select(F.length(packer(text_sample(raw, "raw_config"))(F.col("raw_config"))).alias("n")).collect()
    assert 10 * sum(r.n for r in sizes) < sum(map(len, texts))


def test_packed_texts_differ_by_the_same_lines(spark):
    # Made-up texts: line ends, repeats, order by code point, one longer than any sample, one unlike the rest.
    texts = ["", "a\r\nb\n\n", "b\na\r", "a\r\r\n b\nb ", "\uffff\n\U0001f600\né\nz\nz", "\r\n\r\n",
             "\n".join(str(i * i) for i in range(20_000)), "7\n" * 50_000, "é\nA\na"]

    def lines(text):
        return {line.removesuffix("\r") for line in text.split("\n")} - {""}

    want = [(i, sorted(lines(b) - lines(a)), sorted(lines(a) - lines(b))) for i, (a, b) in enumerate(zip(texts, texts[1:]), 1)]
    diffs = CH.config_diff(raw_rows(spark, [(i, 1, i, text) for i, text in enumerate(texts)])).orderBy("raw_snapshot_id").collect()
    assert [(r.raw_snapshot_id, r.added, r.removed) for r in diffs] == want
    assert [r.changed for r in diffs] == [bool(a or b) for _, a, b in want]
    assert CH.config_diff(raw_rows(spark, [])).collect() == []
