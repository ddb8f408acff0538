"""Source differences against sums over every kept term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from driftwatch.llm import source_divergence as sd


def plain_audit(rows, min_docs, top):
    count, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        count[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    out = []
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= min_docs]
        of = {s: c for (at, s), c in count.items() if at == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share, overall = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s, own in share.items():
            pairs = [(-sum(differ(own[t], q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s]
            terms = [(-differ(own[t], overall[t]), t.encode()) for t in kept if of[s][t] and own[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("held", [400_000, 50])
def test_audit_matches_plain_sums(spark, monkeypatch, held):
    monkeypatch.setattr(sd, "HELD_TERMS", held)
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abCdéß", k=3)) for _ in range(80)]
    rows = []
    for i in range(400):
        source = draw.choice(["a", "b", "ü", None, "", "Z"])
        words = draw.choices(vocabulary[: 20 + 10 * len(source or "")], k=draw.randint(0, 30))
        rows.append((draw.choice([" ", "-", "7 "]).join(words), draw.choice(["en", "en", "de", None]), source))
    rows += [(rows[0][0], "en", s) for s in "aabbbbcc"] + [(None, "en", "n"), ("", "fr", "only"), ("x", "fr", "two"), (None, None, None)]
    frame = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, sd.source_divergence(frame.repartition(5), 4, 3).collect())) == plain_audit(rows, 4, 3)


def test_no_documents(no_docs):
    assert sd.source_divergence(no_docs).count() == 0
