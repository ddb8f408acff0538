"""Periodic runs: stretches of a text that repeat a group of words three times or more in a row.

A run is a stretch of words whose smallest period is q (words q apart are identical), at least
24 words and three periods long, and not extended by the words beside it. Every word of a run stands in
it three times or more, so a word that is rarer than that within a segment belongs to no run there and
splits the segment. Splitting goes on until every word left is frequent enough in its own segment;
segments shorter than a run are dropped on the way. Most texts have nothing left by then.

What survives is scanned lag by lag. A run of period q holds a block of q words, starting at a
multiple of q, that equals the block after it. Comparing one hash per block thus finds every
place to look at with n/q comparisons at lag q, and the words themselves decide.

Null and blank texts have no words and no runs. Rows are judged one by one, so repeated rows and
ids each get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import mix

MIN_WORDS = 24
MIN_PERIODS = 3

# Base of the block hashes; any odd number does.
_BASE = 0x9E3779B97F4A7C15


def frequent_segments(codes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the segments in which every word is frequent enough to stand in a run."""
    settled, at = [], np.arange(len(codes))
    segment = np.zeros(len(codes), np.int64)
    while len(at):
        _, which, times = np.unique(segment * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        stays = times[which] >= MIN_PERIODS
        whole = np.bincount(segment, ~stays) == 0
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        settled += [(at[a], at[b] + 1) for a, b in zip(first, last, strict=True) if whole[segment[a]]]
        keep = stays & ~whole[segment]
        at, segment = at[keep], segment[keep]
        if len(at):
            segment = np.cumsum((np.diff(at, prepend=at[0]) > 1) | (np.diff(segment, prepend=segment[0]) > 0))
            long = np.bincount(segment)[segment] >= MIN_WORDS
            at, segment = at[long], np.unique(segment[long], return_inverse=True)[1]
    return sorted((int(a), int(b)) for a, b in settled if b - a >= MIN_WORDS)


def _stretches(same: np.ndarray) -> np.ndarray:
    """Start and end of each stretch of true values, as rows."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edge.reshape(-1, 2)


def scan_lags(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """start, length and period of every run in a segment."""
    n = len(codes)
    power = np.full(n + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64)) * power[:n], out=total[1:])
    runs: list[tuple[int, int, int]] = []
    found = np.zeros((0, 3), np.int64)
    for lag in range(1, n // MIN_PERIODS + 1):
        blocks = np.diff(total[::lag])
        same = blocks[1:] == blocks[:-1] * power[lag]
        if not same.any():
            continue
        for first, last in _stretches(same) * lag:
            # A stretch inside a run of a shorter period that divides this lag is that same run.
            if ((found[:, 0] <= first) & (found[:, 1] >= last + lag) & (lag % found[:, 2] == 0)).any():
                continue
            low, high = max(0, first - lag), min(n - lag, last + lag)
            for a, b in _stretches(codes[low:high] == codes[low + lag : high + lag]) + low:
                run = (int(a), int(b - a) + lag, lag)
                if run[1] >= max(MIN_WORDS, MIN_PERIODS * lag) and not (
                    (found[:, 0] == a) & (found[:, 1] == b + lag)
                ).any():
                    runs.append(run)
                    found = np.vstack([found, [a, b + lag, lag]])
    return runs


def find_runs(tokens: list[bytes]) -> list[tuple[int, int, int]]:
    """start, length and period of every run among the words, by start and period."""
    if len(tokens) < MIN_WORDS:
        return []
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(t, len(known)) for t in tokens], np.int64)
    runs = [(a + s, n, q) for a, b in frequent_segments(codes) for s, n, q in scan_lags(codes[a:b])]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(tokens: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    gone = np.zeros(len(tokens), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [t for t, drop in zip(tokens, gone, strict=True) if not drop] if runs else tokens


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, its runs (start, length, period; words count from 0) and the text without their repeats.

    `collapsed` has one space between words. Columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, starts, lengths, periods, ends, texts = [], [], [], [], [0], []
            for text in batch["text"]:
                tokens = (text.as_py() or "").encode("utf-8", "replace").split()
                found = find_runs(tokens)
                counts.append(len(tokens))
                texts.append(b" ".join(collapse(tokens, found)).decode())
                for into, values in zip((starts, lengths, periods), zip(*found, strict=True), strict=False):
                    into.extend(values)
                ends.append(len(starts))
            parts = [pa.array(v, pa.int64()) for v in (starts, lengths, periods)]
            runs = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"])
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), runs, pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_runs, the run with most repeats (ties: the first, then the shorter period), and digests.

    The digests are SHA-256 over a line `start,length,period` per run and over the text without repeats.
    """
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
