"""Connected components against merging sets one link at a time."""

import random

from driftwatch.operators.components import component_roots


def test_components(spark):
    draw = random.Random(9)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(220)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, i) for i in range(2001, 2100)] + [(5, 5), (7, 3), (3, 7)]
    root = {i: i for link in links for i in link}
    for u, v in links:
        old, new = max(root[u], root[v]), min(root[u], root[v])
        root = {i: new if r == old else r for i, r in root.items()}
    got = {r.id: r.root for r in component_roots(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: r for i, r in root.items() if i in got}
    assert {i for i in root if list(root.values()).count(root[i]) > 1} == set(got)
    assert component_roots(spark.createDataFrame([], "u long, v long")).isEmpty()
