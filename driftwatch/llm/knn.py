"""Exact nearest neighbours by inner product: a Voronoi join of queries with data.

Every vector belongs to the cell of its nearest pivot. A cell is summed up by its number of
vectors and its radius. For a query q and a vector x at distance d from its pivot p,
q.x <= q.p + |q| d. A query already has k scores from a shared sample, so vectors too near their
pivot to beat the k-th of them can't be among its neighbours. Queries are gathered into groups of
neighbouring cells; for each group and cell the least distance that still matters is known, and
only vectors at that distance or beyond are sent to the group. They arrive in buckets of
bounded size, each solved by one matrix product, and the best of all buckets are ranked.

Components are turned into whole numbers first, so scores are exact and ties are real.
Vectors that are null, or hold null or non-finite components, take no part. Shorter vectors
count as filled up with zeros. Every row is a vector of its own, also where rows repeat an id: a
query's neighbours are all rows but its own. A query that has no other vector beside it has no
rows in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.session import ensure_checkpoint_dir

SCALE = 1024
PIVOTS = 128
SAMPLE = 2048
QUERIES_IN_GROUP = 4096
VECTORS_IN_BUCKET = 8192


def whole_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """row (a number of its own for each), id and v, the components times `scale`, rounded down."""
    ensure_checkpoint_dir(df.sparkSession)
    fine = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.filter(F.col(embedding).isNotNull() & fine & F.col(vec_id).isNotNull())
        .select(
            F.col(vec_id).cast("long").alias("id"),
            F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products; exact in floating point while they stay below 2**53, else worked out in integers."""
    top = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if top < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _groups(sizes: np.ndarray, pivots: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each cell's queries: near cells share a group, large cells are split."""
    first, parts = np.zeros(len(sizes), int), np.ones(len(sizes), int)
    left, at, group, held = set(range(len(sizes))), 0, 0, 0
    while left:
        left.remove(at)
        if held and held + sizes[at] > most:
            group, held = group + 1, 0
        first[at], parts[at] = group, max(1, ceil(sizes[at] / most))
        group, held = group + parts[at] - 1, held + sizes[at] if parts[at] == 1 else most
        if left:
            rest = np.array(sorted(left))
            at = int(rest[np.argmin(((pivots[rest] - pivots[at]) ** 2).sum(axis=1))])
    return first, parts


def top_scores(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` best vectors of each query; both frames come from `whole_vectors`."""
    spark = data.sparkSession
    sample = data.orderBy(F.xxhash64("id", "v"), "row").limit(SAMPLE).collect()
    width = data.agg(F.max(F.size("v"))).first()[0] or 0
    schema = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return spark.createDataFrame([], schema)
    sample_rows, sample_v = np.array([r["row"] for r in sample]), _matrix([r["v"] for r in sample], width)
    pivots = sample_v[:PIVOTS]

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["v"], width)
            far = ((pivots**2).sum(axis=1) - 2 * (x @ pivots.T)) + (x**2).sum(axis=1)[:, None]
            cell = far.argmin(axis=1)
            yield b.assign(cell=cell.astype(np.int32), dist=np.sqrt(np.maximum(far[np.arange(len(b)), cell], 0)))

    in_cells = "id long, v array<long>, row long, cell int, dist double"
    data, queries = data.mapInPandas(nearest, in_cells).checkpoint(), queries.mapInPandas(nearest, in_cells).checkpoint()
    n_data, radius, n_queries = np.zeros(len(pivots), int), np.full(len(pivots), -1.0), np.zeros(len(pivots), int)
    for r in data.groupBy("cell").agg(F.count("*").alias("n"), F.max("dist").alias("r")).collect():
        n_data[r["cell"]], radius[r["cell"]] = r["n"], r["r"]
    for r in queries.groupBy("cell").count().collect():
        n_queries[r["cell"]] = r["count"]
    first, parts = _groups(n_queries, pivots, QUERIES_IN_GROUP)

    def needs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each group and cell, the least distance from the pivot at which a vector may still matter."""
        for b in batches:
            q = _matrix(b["v"], width)
            known = np.where(b["row"].to_numpy()[:, None] == sample_rows, -np.inf, q @ sample_v.T)
            floor = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(q), -np.inf)
            with np.errstate(divide="ignore", invalid="ignore"):
                need = (floor[:, None] - q @ pivots.T) / np.sqrt((q**2).sum(axis=1))[:, None]
            need = np.where(np.isnan(need), -np.inf, need) - 1e-3
            for group, rows in pd.Series(range(len(b))).groupby(b["grp"].to_numpy()):
                least = need[rows].min(axis=0)
                cells = np.flatnonzero(least <= radius)
                yield pd.DataFrame({"grp": group, "cell": cells, "least": least[cells]})

    at = lambda values: F.element_at(F.lit([int(v) for v in values]), F.col("cell") + 1)
    queries = queries.withColumn("grp", at(first) + F.pmod(F.xxhash64("row"), at(parts)).cast("int")).checkpoint()
    wanted = queries.mapInPandas(needs, "grp int, cell int, least double").groupBy("grp", "cell").agg(
        F.min("least").alias("least")
    )
    wanted = wanted.withColumn("n", at(n_data)).withColumn(
        "buckets", F.ceil(F.sum("n").over(Window.partitionBy("grp")) / VECTORS_IN_BUCKET)
    ).checkpoint()
    sent = (
        data.join(wanted, "cell").filter(F.col("dist") >= F.col("least"))
        .select("grp", F.pmod(F.xxhash64("row"), "buckets").alias("bucket"), "row", "id", "v")
    )
    asked = queries.join(wanted.select("grp", "buckets").distinct(), "grp").select(
        "grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"), "row", "id", "v"
    )

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """The best k of a bucket for each query of the group, ties to the smaller id."""
        right = right.sort_values(["id", "row"])
        ids, rows, x = right["id"].to_numpy(), right["row"].to_numpy(), _matrix(right["v"], width)
        out = []
        for start in range(0, len(left) if len(ids) else 0, 256):
            part = left.iloc[start : start + 256]
            own = part["row"].to_numpy()
            scores = _scores(_matrix(part["v"], width), x)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            found = pd.DataFrame({
                "query": np.repeat(own, best.shape[1]), "query_id": np.repeat(part["id"].to_numpy(), best.shape[1]),
                "row": rows[best].ravel(), "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel(),
            })
            out.append(found[found["query"] != found["row"]].groupby("query").head(k))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("query", "query_id", "row", "vec_id", "score")}, dtype="int64")

    found = asked.groupBy("grp", "bucket").cogroup(sent.groupBy("grp", "bucket")).applyInPandas(
        solve, "query long, query_id long, row long, vec_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ten best-scoring neighbours of each vector whose id is divisible by 100, among all vectors."""
    data = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_scores(data.filter(F.col("id") % every == 0), data, k)
