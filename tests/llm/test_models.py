"""Search against brute force, tokens against another library, page texts by example, and held-out accuracy."""

import base64
import math
import os
import random

import tiktoken

from driftwatch.llm import bpe, html_text, knn, toxicity


def test_nearest_vectors(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, []), (305, rows[7][1]), rows[9], (300, rows[11][1])]
    monkeypatch.setattr(knn, "VECTORS_IN_BUCKET", 50)
    monkeypatch.setattr(knn, "QUERIES_IN_GROUP", 8)
    monkeypatch.setattr(knn, "SAMPLE", 60)
    monkeypatch.setattr(knn, "PIVOTS", 9)
    data = knn.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = [(r.id, r.v) for r in data.collect()]
    assert sorted(i for i, _ in whole) == sorted([*range(300), 300, 304, 305, 9])
    got = sorted(tuple(r) for r in knn.top_scores(data.filter("id % 5 = 0"), data, 4).collect())
    want = []
    for at, (q, own) in enumerate(whole):
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for n, (i, v) in enumerate(whole) if n != at)
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:4])]
    want.sort()
    assert got == want
    assert knn.top_scores(data.limit(0), data.limit(0), 4).count() == 0


def test_tokens_round_trip(docs, rows):
    ranks = bpe.tokenizer_ranks()
    codec = bpe.ByteBPE(ranks)
    pairs = (line.split() for line in ranks.splitlines())
    other = tiktoken.Encoding(
        "other", pat_str=bpe.SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )
    texts = [r[1] or "" for r in rows] + ["日本 😀  don't", "<|endoftext|>", "aaaa  aaaaa\n\n a"]
    for text, ids, (same, at) in zip(texts, codec.encode(texts), codec.encode_with_offsets(texts), strict=True):
        assert ids.tolist() == same.tolist() == other.encode_ordinary(text)
        assert codec.decode(ids) == text and len(at) == len(ids)
    split = codec.encode(["😀"])[0]
    assert codec.decode(split[:1]) == "�" or len(split) == 1
    assert bpe.encode_documents(docs, ranks).count() == len(rows)
    assert "TOKENIZER_DIR" in os.environ


def test_page_text():
    prose = "A paragraph that runs on for quite a few words, so that nobody could take it for a menu or a button."
    menu = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>'
    page = (
        f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head>{menu}<article><h1>Title &amp; more</h1>"
        f"<p>{prose}<p>Short <b>bold\n end.</b></p><section id=comments><p>{prose}</p></section></article><footer>{prose}</footer>"
    )
    assert html_text.main_text(page) == f"Title & more\n{prose}\nShort bold end."
    assert html_text.main_text(f"<div><a>x</a> <a>y</a></div><div>{prose}</div><div>{prose}</div><p>c</p>") == f"{prose}\n{prose}"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_pages_that_names_or_links_could_mislead():
    """Made-up pages: names that only look like furniture, adverts inside a paragraph, lists of links."""
    prose = "A paragraph that runs on for quite a few words, so that nobody could take it for a menu or a button."
    for page in (
        f'<body class="has-sidebar"><p>{prose}</p><p>{prose}</p></body>',
        f'<div class="post no-ads"><p>{prose}</p><p>{prose}</p></div>',
        f'<article id="share-2024"><p>{prose}</p><p>{prose}</p></article>',
        f'<p>{prose[:40]}<span class="ad">Buy a <b>boat</b> now!</span>{prose[40:]}</p><p>{prose}</p>',
        f'<ul><li><a>Home</a><li><a>World news</a><li><a>Weather for today</a></ul><p>{prose}</p><p>{prose}</p>',
        f'<article><p>{prose}</p><ul><li><a>One more</a><li><a>Another one</a></ul><p>{prose}</p></article>',
        f'<div class="site-nav">{prose}</div><div class="ad-slot-3">{prose}</div><p>{prose}</p><p>{prose}</p>',
    ):
        assert html_text.main_text(page) == f"{prose}\n{prose}", page
    linked = f'<article><p>{prose}</p><p><a>Read the report</a></p><p>{prose}</p></article>'
    assert html_text.main_text(linked) == f"{prose}\nRead the report\n{prose}"


def test_tree_uses_the_densities_of_neighbors():
    def features(tree):
        return {tree[0]} | features(tree[2]) | features(tree[3]) if isinstance(tree, tuple) else set()

    tree = html_text.trained_tree()
    assert {2, 3} <= features(tree) and features(tree) & {1, 5}
    table = [[float(v) for v in line.split()] for line in html_text.LABELLED.split("\n") if line]
    assert all(html_text.judge(tree, row[:-1]) == bool(row[-1]) for row in table)


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults hidden in made-up prose."""
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]

    def text(toxic):
        words = draw.choices(vocabulary, k=draw.randint(5, 150))
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["zoxic", "vuzzle", "wozzer"]))
        return " ".join(words)

    sample = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    unseen = [(i, text(i % 2), i % 2) for i in range(100)] + [(100, None, 0), (101, "", 0)]
    docs = spark.createDataFrame(unseen, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(sample)).collect()}
    assert sum((scores[i] >= toxicity.THRESHOLD) == bool(label) for i, _, label in unseen) >= 95
    assert toxicity.train(sample[:1]) is None and toxicity.train([]) is None
    assert toxicity.score_texts(docs, None).filter("score = 0").count() == len(unseen)
