"""Near-duplicate documents: a chosen-path similarity join over word shingles, then connected components.

Texts with the same set of shingles are one node of the graph. The join grows independent trees:
a tree branches documents by their smallest shingle under a random order, and branches again
while a node holds more than NODE documents, DEPTH times at most. Similar documents mostly choose
the same path. There are as many trees as it takes for a pair at the threshold to share a path of
full depth in one of them with a chance of RECALL, so recall does not fall as nodes grow. Within
a small node all documents are compared by sketch; a node still large at full depth is a
candidate group as a whole.

Documents so tied together are candidates. Each candidate's full set is then sent once to its
candidate group and links are confirmed on full sets. Groups above NODE documents are cut into
runs first, CUTS times by other orders, which ties most of their copies cheaply. All their other
pairs are then found by an exact join: shingles are ordered from rare to frequent within the
group, and two sets that are similar enough must share one of their rarest (prefix filter). So
every link inside a candidate group is found, whatever the group's size.

Texts with fewer words than a shingle count as one shingle of all their words. Null and blank
texts have none and are linked with nothing. Rows are told apart by id and text: rows that repeat
an id with other texts are documents of their own, and rows without an id can be copies too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.words import WordHasher, mix, sequence_hashes
from driftwatch.operators.components import component_roots
from driftwatch.session import ensure_checkpoint_dir

RECALL = 0.9999
DEPTH = 4
NODE = 512
CUTS = 6
SETS_IN_PACK = 4096
SKETCHED = 0.5

# What tells rows apart.
ROW = ("cast(doc_id as bigint) doc_id", "xxhash64(text) text_hash")


def shingles(text: str | None, k: int, hasher: WordHasher) -> np.ndarray:
    """Hashes of the distinct k-word shingles of a text, sorted; letters A-Z count as a-z."""
    hashed = hasher((text or "").encode("utf-8", "replace").lower())
    if 0 < len(hashed) < k:
        return sequence_hashes(hashed, len(hashed))
    return np.unique(sequence_hashes(hashed, k))


def trees_needed(percent: int) -> int:
    """Trees in which a pair with `percent` % common shingles shares a full path at least once, with a chance of RECALL."""
    together = (percent / 100) ** DEPTH
    return max(CUTS, ceil(log(1 - RECALL) / log(1 - together)) if together < 1 else 1)


def sketches(docs: DataFrame, k: int, trees: int) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, a 128-bit fingerprint of the set (a, b), and DEPTH chosen shingles for each tree."""
    n_chosen = trees * DEPTH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, orders = WordHasher(), mix(np.arange(n_chosen, dtype=np.uint64))[:, None]
        for batch in batches:
            size, a, b = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            chosen = np.zeros((batch.num_rows, n_chosen), np.int32)
            for i, text in enumerate(batch["text"]):
                found = shingles(text.as_py(), k, hasher)
                if len(found):
                    size[i] = len(found)
                    a[i], b[i] = (mix(found, s).sum(dtype=np.uint64).astype(np.int64) for s in (1001, 1002))
                    chosen[i] = mix(found ^ orders).min(axis=1).astype(np.uint32).view(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(chosen.ravel()), n_chosen).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(size), pa.array(a), pa.array(b), lists],
                ["doc_id", "text_hash", "n_shingles", "a", "b", "chosen"],
            )

    return docs.selectExpr(*ROW, "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, a long, b long, chosen array<int>"
    )


def cut_into_runs(rows: DataFrame, key: str, order: list) -> DataFrame:
    """Adds run: rows of a key in the given order, NODE at a time.

    The order is split by ranges first, so that the rows of one key are numbered by many tasks.
    """
    ranged = rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id())
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    return ranged.withColumn("run", F.xxhash64(key, "part", F.floor(place / NODE))).drop("part")


def _tree_nodes(sets: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
    """Small nodes of two documents or more as (run, id, chosen), and links (u, v) that tie each large node together."""
    level = sets.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "id", "chosen").select(
        "id", F.col("tree").cast("long").alias("path"), F.slice("chosen", F.col("tree") * DEPTH + 1, DEPTH).alias("steps")
    )
    leaves = []
    for depth in range(DEPTH):
        level = level.withColumn("path", F.xxhash64("path", F.get("steps", F.lit(depth))))
        sizes = level.groupBy("path").count().filter("count > 1")
        level = level.join(sizes, "path").checkpoint()
        leaves.append(level.filter(F.col("count") <= NODE).select(F.col("path").alias("run"), "id"))
        level = level.filter(F.col("count") > NODE).drop("count")
    small = leaves[0]
    for leaf in leaves[1:]:
        small = small.unionByName(leaf)
    first = level.groupBy("path").agg(F.min("id").alias("v"))
    return small.join(sets.select("id", "chosen"), "id"), level.join(first, "path").select(F.col("id").alias("u"), "v")


class _Joined:
    """Components within a node, as links to their first member."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def tie(self, i: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(self.of[others], self.of[i]))
        if len(roots) > 1:
            self.of[np.isin(self.of, roots)] = roots[0]

    def links(self, ids: np.ndarray) -> pd.DataFrame:
        tied = self.of != np.arange(len(ids))
        return pd.DataFrame({"u": ids[tied], "v": ids[self.of[tied]]})


def _sketch_links(pack: pd.DataFrame) -> pd.DataFrame:
    """Links between documents with similar sketches, within each node of a pack of nodes."""
    pack = pack.sort_values("run")
    chosen, ids, run = np.stack(pack["chosen"].to_numpy()), pack["id"].to_numpy(), pack["run"].to_numpy()
    first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    size = np.diff(np.append(first, len(run)))
    pairs = first[size == 2]
    pairs = pairs[(chosen[pairs] == chosen[pairs + 1]).mean(axis=1) >= SKETCHED]
    found = [pd.DataFrame({"u": ids[pairs + 1], "v": ids[pairs]})]
    for start, n in zip(first[size > 2], size[size > 2], strict=True):
        node, joined = chosen[start : start + n], _Joined(n)
        for i in range(n - 1):
            later = np.flatnonzero(joined.of[i + 1 :] != joined.of[i]) + i + 1
            if len(later):
                joined.tie(i, later[(node[later] == node[i]).mean(axis=1) >= SKETCHED])
        tied = np.flatnonzero(joined.of != np.arange(n))
        if len(tied):
            found.append(pd.DataFrame({"u": ids[start + tied], "v": ids[start + joined.of[tied]]}))
    return pd.concat(found)


def _set_links(percent: int):
    """Links within a node on full sets: the documents' shingles are looked up in one sorted table."""

    def confirm(node: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in node["shingles"]]
        size = np.array([len(s) for s in sets])
        owner, every = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        joined = _Joined(len(sets))
        for i, own in enumerate(sets):
            other = joined.of != joined.of[i]
            near = 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
            if not (other & near).any():
                continue
            first, last = np.searchsorted(every, own), np.searchsorted(every, own, "right")
            spans = last - first
            at = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            joined.tie(i, np.flatnonzero(other & (100 * common >= percent * (size + size[i] - common))))
        return joined.links(node["id"].to_numpy())

    return confirm


def _remaining_links(held: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between different components of a group, by an exact prefix-filter join.

    `held` has group, id, root (the component so far), key (one per set), n and shingles. Of two
    sets in different components one is outside the group's largest component, so only those
    look for partners. The partners under a frequent shingle are dealt over parts of about NODE.
    """
    tokens = held.select("group", "key", "n", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("group", "token").agg(F.count("*").alias("holders")).filter("holders > 1")
    of_set = Window.partitionBy("key")
    prefixes = (
        tokens.join(shared, ["group", "token"])
        .withColumn("place", F.row_number().over(of_set.orderBy(F.desc("holders"), F.desc("token"))))
        .filter(F.col("place") >= F.ceil(F.col("n") * percent / F.lit(100)))
        .drop("n", "group")
    )
    largest = held.groupBy("group", "root").count().groupBy("group").agg(F.max_by("root", "count").alias("largest"))
    sets = held.drop("shingles").join(largest, "group")
    rows = prefixes.join(sets, "key").withColumn("parts", F.floor(F.col("holders") / NODE) + 1).checkpoint()
    seeking = rows.filter("root <> largest").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    a, b = seeking.alias("a"), rows.withColumn("part", F.pmod("key", "parts")).alias("b")
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    pairs = a.join(
        b,
        (F.col("a.group") == F.col("b.group")) & (F.col("a.token") == F.col("b.token")) & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("b.largest")) | (F.col("a.key") < F.col("b.key")))
        & (100 * small >= percent * large)
        & ((100 + percent) * F.least("a.place", "b.place") >= percent * (small + large)),
    ).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(held.select(F.col("key").alias(side), F.struct("id", "n", "shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a.shingles", "set_b.shingles"))
    return pairs.filter((100 + percent) * common >= percent * (F.col("set_a.n") + F.col("set_b.n"))).select(
        F.col("set_a.id").alias("u"), F.col("set_b.id").alias("v")
    )


def near_copy_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, text_hash, n_shingles and the number of its component; null for texts without words."""
    ensure_checkpoint_dir(docs.sparkSession)
    trees = trees_needed(percent)
    rows = sketches(docs, k, trees).checkpoint()
    same = ["n_shingles", "a", "b"]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    sets = rows.filter("n_shingles > 0").groupBy(*same).agg(
        first.alias("row"), F.first("chosen").alias("chosen")
    ).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    small, large = _tree_nodes(sets, trees)
    # Most nodes hold two or three documents, so many are handed over at once.
    packed = small.groupBy(F.pmod("run", F.lit(ceil((sets.count() + 1) / SETS_IN_PACK))))
    candidates = component_roots(packed.applyInPandas(_sketch_links, "u long, v long").unionByName(large))
    sizes = candidates.groupBy("root").count()
    members = candidates.join(sizes, "root").join(sets.select("id", "chosen"), "id").checkpoint()
    large = members.filter(F.col("count") > NODE).select(
        "id", "root", "chosen", F.explode(F.sequence(F.lit(0), F.lit(CUTS - 1))).alias("cut")
    ).withColumn("path", F.xxhash64("root", "cut"))
    large = large.withColumns({f"next{i}": F.get("chosen", F.col("cut") * DEPTH + i) for i in range(DEPTH)})
    runs = cut_into_runs(large, "path", ["next0", "next1", "next2", "next3", "id"]).select("run", "id").unionByName(
        members.filter(F.col("count") <= NODE).select(F.col("root").alias("run"), "id")
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [shingles(t.as_py(), k, hasher).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["runs"], pa.array(found, pa.binary())], ["id", "runs", "shingles"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [shingles(t.as_py(), k, hasher).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["group"], batch["root"], pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "group", "root", "n", "shingles"],
            )

    texts = docs.selectExpr(*ROW, "text")

    def with_text(wanted: DataFrame) -> DataFrame:
        """Adds the text that each set was made from, once."""
        wanted = wanted.join(sets.select("id", "row"), "id")
        row = texts["doc_id"].eqNullSafe(wanted["row.doc_id"]) & (texts["text_hash"] == wanted["row.text_hash"])
        return texts.join(wanted, row).drop("row", "doc_id", "text_hash")

    wanted = runs.groupBy("id").agg(F.collect_set("run").alias("runs"))
    sent = with_text(wanted).select("id", "runs", "text").mapInArrow(
        full_sets, "id long, runs array<long>, shingles binary"
    )
    links = sent.select(F.explode("runs").alias("run"), "id", "shingles").groupBy("run").applyInPandas(
        _set_links(percent), "u long, v long"
    )
    roots = component_roots(links)
    grouped = members.filter(F.col("count") > NODE).select("id", F.col("root").alias("group")).join(roots, "id", "left")
    held = with_text(grouped.withColumn("root", F.coalesce("root", "id"))).mapInArrow(
        whole_sets, "id long, group long, root long, n long, shingles array<long>"
    ).withColumn("key", F.col("id")).dropDuplicates(["key"]).checkpoint()
    if not held.isEmpty():
        tied = roots.select(F.col("id").alias("u"), F.col("root").alias("v"))
        roots = component_roots(tied.unionByName(_remaining_links(held, percent)))
    roots = roots.withColumnRenamed("id", "set_id")
    of_set = sets.select(*same, F.col("id").alias("set_id")).join(roots, "set_id", "left").select(
        *same, F.coalesce("root", "set_id").alias("root")
    )
    return rows.drop("chosen").join(of_set, same, "left").select("doc_id", "text_hash", "n_shingles", "root")


def near_copy_components(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked if `percent` % or more of their joint `k`-word shingles are common.
    """
    rows = near_copy_groups(docs, k, percent).checkpoint()
    first = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents, one of each component (that with the smallest id); columns as they came.

    Texts without words have no copies. Of rows that repeat both id and text, one is kept.
    """
    row = ["doc_id", "text_hash"]
    rows = near_copy_groups(docs, k, percent).groupBy(*row, "root").count().checkpoint()
    place = F.struct(F.col("doc_id").isNull(), *row)
    first = rows.filter("root is not null").groupBy("root").agg(F.min(place).alias("first"))
    gone = rows.join(first, "root").filter(place != F.col("first")).select(*row)
    repeated = rows.filter("count > 1 and (doc_id is not null or root is not null)").select(*row)

    def matches(left: DataFrame, right: DataFrame):
        return left["doc_id"].cast("long").eqNullSafe(right["doc_id"]) & (F.xxhash64(left["text"]) == right["text_hash"])

    left = docs.join(gone, matches(docs, gone), "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, matches(left, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, matches(left, repeated), "left_anti").unionByName(once)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles; the first document of each is kept."""
    found = near_copy_components(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), 3, 85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
