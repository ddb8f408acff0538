"""Operators on documents against plain readings of what they promise; none fails on empty tables."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftwatch.llm import licenses, mixing, near_copies, quality, repeated_text, sharding


def split(text):
    return (text or "").encode().split()


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words = split(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[0].kept and not any(got[i].kept for i, text, *_ in rows if not split(text))


def test_failing_lines_go(spark):
    prose = "plain words that say something in a row and go on until the line is long enough to stay."
    more = " ".join(reversed(prose.split()))
    text = f"{prose}\nhome | news | sport | about\nWe use cookies here.\nBUY!! NOW!! CHEAP!!\n{more}"
    kept = quality.keep_clean(spark.createDataFrame([(1, text, 2)], "doc_id long, text string, n_words int")).collect()
    assert [r.asDict() for r in kept] == [{"doc_id": 1, "text": f"{prose}\n{more}", "n_words": 2}]


def test_repeated_passages(docs, rows, monkeypatch):
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = split(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for frequent in (1000, 3):
        monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
        for r in repeated_text.repeat_digests(docs).collect():
            words = split(rows[r.doc_id][1])
            gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < r.doc_id for j in range(13)}
            kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
            assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_near_copies(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = split((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near_copies.near_copy_components(docs, 3, 85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_in_a_large_group(spark, monkeypatch):
    """Made-up notices that share a long template; each has one near copy."""
    monkeypatch.setattr(near_copies, "NODE", 4)
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    template = [word() for _ in range(150)]
    texts = []
    for _ in range(300):
        own = [word() for _ in range(40)]
        texts.append(" ".join(template + own))
        own[3::8] = ["changed"] * 5
        texts.append(" ".join(template + own))
    got = near_copies.near_copy_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(600)}


def test_near_copies_at_the_threshold(spark, monkeypatch):
    """Made-up pairs just above the threshold are found however deep the trees have to branch."""
    monkeypatch.setattr(near_copies, "NODE", 1)
    draw = random.Random(4)
    texts = []
    for _ in range(400):
        own = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(85)]
        texts += [" ".join(own), " ".join([*own[:75], *reversed(own[75:])])]
    got = near_copies.near_copy_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 75)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(800)}


def test_mix_meets_targets(docs, rows):
    plain = docs.dropDuplicates(["doc_id"])
    got = mixing.copies(mixing._sized(plain)).collect()
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len(split(r[1])) for r in rows}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    taken, target = Counter(), {}
    for r in got:
        assert r["size"] == size[r.id] and 0 <= r.copies <= 3
        taken[source[r.id]] += r.copies * size[r.id]
        target[source[r.id]] = r.target
        assert r.source_size == total[source[r.id]] and r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert all(abs(taken[s] - target[s]) <= max(n for i, n in size.items() if source[i] == s) for s in total)
    assert sorted(got) == sorted(mixing.copies(mixing._sized(plain)).collect())
    assert mixing.mix_documents(plain).count() == sum(r.copies for r in got)


def test_mix_of_repeated_rows(spark):
    """One id with other texts, and one id and text under two sources, are documents of their own."""
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choices("abcdefgh", k=n))
    rows = [(i % 30, prose(draw.randint(1, 60)), draw.choice(["a", "b", None, "c"])) for i in range(90)]
    rows += [(i, text, "b") for i, text, source in rows[:20] if source != "b"] + rows[40:45]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    decided = mixing.copies(mixing._sized(docs)).collect()
    assert sum(r.n_rows for r in decided) == len(rows) and len(decided) == len(set(rows))
    taken = Counter(map(tuple, mixing.mix_documents(docs).collect()))
    assert max(n / rows.count(r) for r, n in taken.items()) <= 3
    assert sum(taken.values()) == sum(r.copies * r.n_rows for r in decided)
    for source in {r[2] for r in rows}:
        target = next(r.target for r in decided if r.source == source)
        assert abs(sum(n * len(r[1].split()) for r, n in taken.items() if r[2] == source) - target) <= 120


def test_copies_are_dropped_by_id_and_text(spark):
    """Made-up texts: other texts under a known id stay, and copies go also where they have no id."""
    draw = random.Random(7)
    a, b, c, d = (" ".join(draw.choices(["".join(draw.choices("abcdef", k=5)) for _ in range(99)], k=80)) for _ in range(4))
    rows = [(5, a), (5, b), (5, a + " more"), (7, b + " more"), (8, c), (8, c), (None, c), (None, d), (None, d), (9, None), (9, None), (3, "")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in kept) == {5: 2, 8: 1, None: 1, 9: 1, 3: 1}
    assert {r.text for r in kept if r.doc_id == 5} in ({a, b}, {a + " more", b})


def test_shards_hold_equal_counts(docs, rows):
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    slots = {}
    for r in sharding.shard_rows(sized, 5).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licences(spark):
    texts = [
        "Under the MIT License, or CC-BY cc by", "permit license", None, "", "the gnu general\npublic license",
        "X. Permission is hereby granted, free of charge, to any person obtaining a copy of the software and associated documentation files",
        "Licensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [
            k for p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()
        ]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(at))
        assert (got[i].first_word, got[i].last_word) == (min(at, default=None), max(at, default=None))
    assert [got[i].labels for i in (0, 1, 5, 6)] == ["cc-by,mit", "", "mit", "cc-by,cc-by-nc-4.0"]


def test_wrapped_notices(spark):
    """Every notice is found when it is wrapped into short comment lines, wherever it stands in a text."""
    rows = []
    for i, body in enumerate(licenses.NOTICES.values()):
        words = body.split()
        lines = "\n".join("# " + " ".join(words[k : k + 6]) for k in range(0, len(words), 6))
        rows += [(100 * i + n, "code " * n + lines + "\nend" * 50) for n in range(0, 40, 3)]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all(list(licenses.NOTICES)[r.doc_id // 100] in r.labels.split(",") and r.score == 1 for r in got)


def test_empty_tables(no_docs):
    assert quality.quality_report(no_docs).count() == quality.keep_clean(no_docs).count() == 0
    assert repeated_text.repeat_digests(no_docs).count() == repeated_text.drop_repeats(no_docs).count() == 0
    assert near_copies.drop_near_copies(no_docs).count() == mixing.mix_documents(no_docs).count() == 0
    assert licenses.license_scan(no_docs).count() == 0


def test_columns_come_through(docs):
    for operator in (quality.keep_clean, repeated_text.drop_repeats, near_copies.drop_near_copies, mixing.mix_documents):
        assert operator(docs).dtypes == docs.dtypes
        assert operator(docs).filter("chosen = 1 and row = 'r'").count() == operator(docs).count()
