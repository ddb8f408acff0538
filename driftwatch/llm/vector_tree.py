"""Approximate nearest neighbours by Euclidean distance: a tree of k-means cells, searched best bin first.

The tree is fitted on a sample of about SAMPLE vectors: k-means cuts them into BRANCHES cells, and each cell
again, until a cell stands for ROWS_IN_LEAF vectors of the table or fewer, or is down to LEAF_SAMPLE of the sample.
Every vector of the table is then filed under its leaf.

A query walks the tree with a priority queue: the cell whose centre is nearest is opened first, whichever
branch it is on, and leaves are visited in that order. How many leaves to visit is calibrated. A
sample of CALIBRATION queries is answered exactly against all vectors, and visits are widened until
the leaves visited hold TARGET_RECALL of those true neighbours. A query also goes on until it has
seen enough vectors to fill its answer.

Queries meet the vectors in buckets of bounded size: small leaves are packed together and crowded ones
split, so one vector repeated many times does not land in one task either. Distances are taken between the original vectors in
double precision; equal distances rank by the smaller id.

Vectors that are null, empty or zero, or hold null or non-finite components, take no part. Shorter vectors
count as filled up with zeros. Every row is a vector of its own, also where rows repeat an id: a
query's neighbours are all rows but its own. A query that has no other vector beside it has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.session import ensure_checkpoint_dir

SAMPLE = 32_768
BRANCHES = 8
LEAF_SAMPLE = 16
ROWS_IN_LEAF = 128
CALIBRATION = 256
TARGET_RECALL = 0.95
VECTORS_IN_BUCKET = 8192
QUERIES_IN_PART = 4096
RESULT = "query_id long, rank int, vec_id long, score double"


class Tree(NamedTuple):
    """Cells as arrays: centre, children (none for a leaf) and the leaf's number (-1 inside the tree). Cell 0 is the root."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of both, up to rounding."""
    return (a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)


def k_means(x: np.ndarray, k: int, draw: np.random.Generator, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each row's centre; fewer than `k` where rows repeat. The first centres are drawn far apart."""
    centres = x[[draw.integers(len(x))]]
    while len(centres) < k:
        far = np.maximum(squares(x, centres).min(axis=1), 0) * (x[:, None] != centres).any(axis=2).all(axis=1)
        if far.sum() <= 0:
            break
        centres = np.vstack([centres, x[draw.choice(len(x), p=far / far.sum())]])
    for _ in range(steps):
        of = squares(x, centres).argmin(axis=1)
        used, of = np.unique(of, return_inverse=True)
        centres = np.stack([x[of == i].mean(axis=0) for i in range(len(used))])
    return centres, squares(x, centres).argmin(axis=1)


def fit_tree(x: np.ndarray, most: int = LEAF_SAMPLE, seed: int = 0) -> Tree:
    """A tree of k-means cells over the rows, with at most `most` different ones in a leaf."""
    draw = np.random.default_rng(seed)
    centres, children, members = [x.mean(axis=0)], [np.zeros(0, int)], [x]
    for cell, rows in enumerate(members):
        if len(rows) > most:
            found, of = k_means(rows, BRANCHES, draw)
            parts = [rows[of == i] for i in range(len(found))]
            if sum(map(bool, map(len, parts))) > 1:
                children[cell] = np.arange(len(centres), len(centres) + len(found))
                centres += list(found)
                children += [np.zeros(0, int)] * len(found)
                members += parts
    is_leaf = np.array([not len(c) for c in children])
    return Tree(np.array(centres), children, np.where(is_leaf, np.cumsum(is_leaf) - 1, -1))


def leaf_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf that each row belongs to: the nearest child, level by level."""
    leaf, at = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
    for cell, rows in at:
        if tree.leaf[cell] >= 0:
            leaf[rows] = tree.leaf[cell]
        elif len(rows):
            nearest = squares(x[rows], tree.centres[tree.children[cell]]).argmin(axis=1)
            at += [(child, rows[nearest == i]) for i, child in enumerate(tree.children[cell])]
    return leaf


def best_bins(tree: Tree, distances: np.ndarray) -> Iterator[int]:
    """Leaves in the order in which a query visits them, given its distance to every cell's centre."""
    queue = [(0.0, 0)]
    while queue:
        _, cell = heappop(queue)
        if tree.leaf[cell] >= 0:
            yield int(tree.leaf[cell])
        for child in tree.children[cell]:
            heappush(queue, (distances[child], int(child)))


def nearest_rows(queries: pd.DataFrame, data: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The `k` nearest rows of `data` for each query, its own row left out. Both have key, id and v."""
    data = data.sort_values(["id", "key"])
    x, ids, keys = matrix(data["v"], width), data["id"].to_numpy(), data["key"].to_numpy()
    norm, found = (x**2).sum(axis=1), []
    for start in range(0, len(queries) if len(x) else 0, 256):
        part = queries.iloc[start : start + 256]
        q = matrix(part["v"], width)
        rough = squares(q, x)
        slack = 1e-12 * width * ((q**2).sum(axis=1) + norm.max())
        last = np.partition(rough, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)] + slack
        for i, (key, query_id) in enumerate(zip(part["key"], part["id"], strict=True)):
            near = np.flatnonzero((rough[i] <= last[i]) & (keys != key))
            score = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
            best = np.argsort(score, kind="stable")[:k]
            found.append((key, query_id, keys[near[best]], ids[near[best]], score[best]))
    columns = {"query": [], "query_id": [], "key": [], "vec_id": [], "score": []}
    if found:
        sizes = [len(f[2]) for f in found]
        columns = {"query": np.repeat([f[0] for f in found], sizes), "query_id": np.repeat([f[1] for f in found], sizes)}
        columns |= {name: np.concatenate([f[i] for f in found]) for i, name in ((2, "key"), (3, "vec_id"), (4, "score"))}
    return pd.DataFrame(columns).astype({"query": "int64", "query_id": "int64", "key": "int64", "vec_id": "int64", "score": float})


FOUND = "query long, query_id long, key long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("score", "vec_id", "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable_vectors(df: DataFrame) -> DataFrame:
    """key (one per row), id and v of the vectors that take part."""
    ensure_checkpoint_dir(df.sparkSession)
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    return rows.filter(F.col("id").isNotNull() & fine).withColumn("key", F.monotonically_increasing_id()).checkpoint()


def leaf_visits(tree: Tree, queries: np.ndarray, leaves: list[list[int]]) -> int:
    """How many leaves to visit so that they hold TARGET_RECALL of the true neighbours, whose leaves are given."""
    order = [best_bins(tree, d) for d in squares(queries, tree.centres)]
    missing = [list(found) for found in leaves]
    visits, allowed = 0, (1 - TARGET_RECALL) * sum(map(len, leaves))
    while sum(map(len, missing)) > allowed:
        visits += 1
        for i, walk in enumerate(order):
            if missing[i]:
                leaf = next(walk)
                missing[i] = [m for m in missing[i] if m != leaf]
    return max(visits, 1)


def packs(rows_in: np.ndarray) -> np.ndarray:
    """The pack of each leaf: leaves side by side share one while they hold few rows together."""
    pack, held, out = 0, 0, []
    for n in rows_in:
        if held and held + n > VECTORS_IN_BUCKET:
            pack, held = pack + 1, 0
        out.append(pack)
        held += n
    return np.array(out)


def tree_neighbors(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of about the `k` nearest vectors of each query.

    `data` comes from `usable_vectors`, and so do the rows of `queries`.
    """
    spark = data.sparkSession
    n, width = data.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    drawn = lambda df, rows, of: df.filter(F.pmod(F.xxhash64("id", "v"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / max(of, 1))))
    sample = drawn(data, SAMPLE, n).select("v").toArrow()["v"].to_numpy()
    most = max(LEAF_SAMPLE, ROWS_IN_LEAF * len(sample) // n)
    tree = fit_tree(matrix(sample, width) if len(sample) else np.zeros((1, width)), most)

    def file_under(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=leaf_of(tree, matrix(b["v"], width)))

    filed = data.mapInPandas(file_under, "id long, v array<double>, key long, leaf int").checkpoint()
    rows_in = np.zeros(tree.leaf.max() + 1, np.int64)
    for r in filed.groupBy("leaf").count().collect():
        rows_in[r["leaf"]] = r["count"]

    trial = drawn(queries, CALIBRATION, queries.count()).select("key", "id", "v").toPandas()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield nearest_rows(trial, b, k, width).merge(b[["key", "leaf"]], on="key")

    true = _best(filed.mapInPandas(exact, f"{FOUND}, leaf int"), k).groupBy("query").agg(F.collect_list("leaf").alias("leaves"))
    leaves = {r["query"]: r["leaves"] for r in true.collect()}
    visits = leaf_visits(tree, matrix(trial["v"], width), [leaves.get(q, []) for q in trial["key"]])

    pack = packs(rows_in)
    rows_in_pack = np.bincount(pack, rows_in).astype(np.int64)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows, packed, visited = [], [], []
            for row, distances in enumerate(squares(matrix(b["v"], width), tree.centres)):
                seen, found = 0, []
                for leaf in best_bins(tree, distances):
                    if len(found) >= visits and seen > k:
                        break
                    found.append(leaf)
                    seen += rows_in[leaf]
                for p, leaves in pd.Series(found).groupby(pack[found]):
                    rows.append(row)
                    packed.append(p)
                    visited.append(leaves.to_numpy())
            yield b.iloc[rows].assign(pack=packed, leaves=visited)

    asked = queries.select("key", "id", "v").mapInPandas(
        walk, "key long, id long, v array<double>, pack int, leaves array<int>"
    ).checkpoint()
    parts = np.ones(len(rows_in_pack), np.int64)
    for r in asked.groupBy("pack").count().collect():
        parts[r["pack"]] = ceil(r["count"] / QUERIES_IN_PART)
    of_pack = lambda values: F.get(F.lit([int(v) for v in values]), F.col("pack"))
    buckets, parts = of_pack(np.maximum(1, -(-rows_in_pack // VECTORS_IN_BUCKET))), of_pack(parts)
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), number - 1))
    asked = asked.withColumn("part", F.pmod("key", parts)).withColumn("bucket", every(buckets))
    stored = filed.withColumn("pack", F.get(F.lit([int(p) for p in pack]), F.col("leaf"))).withColumn(
        "bucket", F.pmod(F.xxhash64("key"), buckets)
    ).withColumn("part", every(parts))

    def solve(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best `k` of a bucket for each query, leaf by leaf among the queries that visit it."""
        visiting = asking[["key", "id", "v", "leaves"]].explode("leaves").groupby("leaves")
        found = [nearest_rows(visiting.get_group(leaf), x, k, width) for leaf, x in rows.groupby("leaf") if leaf in visiting.groups]
        if not found:
            return nearest_rows(asking.iloc[:0], rows, k, width)
        return pd.concat(found).sort_values(["score", "vec_id", "key"]).groupby("query").head(k)

    at = ["pack", "bucket", "part"]
    found = asked.groupBy(*at).cogroup(stored.groupBy(*at)).applyInPandas(solve, FOUND)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def approximate_neighbors(spark: SparkSession, sf_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """About the ten nearest vectors of each vector whose id is divisible by 100, among all vectors."""
    data = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return tree_neighbors(data.filter(F.col("id") % every == 0), data, k)
