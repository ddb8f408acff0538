"""Periodic runs against a plain search over all starts and periods."""

import hashlib
import random
from fractions import Fraction

from driftwatch.llm.periodic_runs import find_runs, run_digests


def plain_runs(words):
    """Every maximal stretch by every lag; a stretch belongs to the smallest lag that gives it."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Random words over small and large vocabularies, with repeats of all lengths side by side and nested."""
    draw = random.Random(8)
    for i in range(400):
        vocabulary = [f"w{j}é" for j in range(draw.choice([1, 2, 3, 10, 200]))]
        prose = lambda most: draw.choices(vocabulary, k=draw.randint(0, most))
        words = prose(30)
        for _ in range(draw.randint(0, 4)):
            unit = prose(12)
            if i % 3 == 0:
                unit = unit * draw.randint(1, 5) + prose(3)
            words += (unit * draw.randint(1, 12))[: draw.randint(1, 150)] + prose(20)
        yield words


def test_runs_match_a_plain_search():
    some = 0
    for words in made_up_texts():
        want = plain_runs(words)
        assert find_runs([w.encode() for w in words]) == want
        some += len(want)
    assert some > 300


def test_long_repeats():
    assert find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    unit = [str(i).encode() for i in range(30_000)]
    assert find_runs([*unit, *unit, *unit, b"0", b"x"]) == [(0, 90_001, 30_000)]


def test_digests(spark, docs, rows, no_docs):
    texts = [" ".join(w) for w in made_up_texts()][:60] + [r[1] for r in rows] + ["go\ton " * 12 + "\n", "a " * 23, "a " * 24]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = run_digests(frame.unionByName(frame.limit(1))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        runs = plain_runs(words) if len(set(words)) < len(words) / 2 or len(words) < 500 else []
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert run_digests(docs).count() == len(rows) and run_digests(no_docs).count() == 0
