"""Mix sources to target weights: decide how many whole copies of each document the mix takes.

A source's target divided by its size is the expected number of copies of each of its
documents. The whole part is taken outright; the fraction is rounded by pivotal sampling. Two
documents with fractional copies trade words, in a random direction, until one of the
fractions reaches 0 or 1. A trade keeps their sum of words, so a source's words end within one
document of its target, and each document's expected copies stay what they were.

Trades run inside blocks of about BLOCK documents; the one document that each block leaves
fractional goes on to a block of the next level, until one is left per source, which is taken
if its fraction is a half or more. A source of any size is thus spread over many small groups.
Random numbers are hashes of ids and the seed, so reruns agree.

Documents without words have size 0 and take part with 0 words. A null source is a source of
its own. Rows that repeat id, text and source get the same number of copies; under another source
the same id and text are a document of their own.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.words import words
from driftwatch.session import ensure_checkpoint_dir

BLOCK = 128
MAX_COPIES = 3
WEIGHTS = (1, 2, 3)


def source_targets(sized: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: its number of documents, size, weight and target.

    Sources in code-point order weigh 1, 2, 3, and so on again. The targets share out the total
    size by weight, none above `max_copies` times its source. Sources are taken in the order in
    which they would reach that limit; running sums then tell the share per weight that is
    left for the others. The sorted table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_limit), F.lit(0))
    share = (F.sum("source_size").over(every) - before("most")) / (F.sum("weight").over(every) - before("weight"))
    return (
        sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.lit(list(WEIGHTS)), (F.col("rank") - 1) % len(WEIGHTS) + 1))
        .withColumn("most", max_copies * F.col("source_size"))
        .withColumn("share", share)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("share").over(every)))
        .select("source", "rank", "n_docs", "source_size", "weight", "target")
    )


def _trade(level: int, seed: int):
    """The step of a block's fold: the document held back trades with the next one."""

    def settled(d: Column, take: int) -> Column:
        return F.array(F.struct(d["id"].alias("id"), d["text_hash"].alias("text_hash"), F.lit(take).alias("extra")))

    def left(d: Column, p: Column) -> Column:
        return F.struct(d["id"].alias("id"), d["text_hash"].alias("text_hash"), d["size"].alias("size"), p.alias("p"))

    def step(state: Column, b: Column) -> Column:
        a = state["held"]
        state_of = lambda held, done: F.struct(held.alias("held"), F.concat(state["done"], done).alias("done"))
        ratio = b["size"] / a["size"]
        up, down = F.least(1 - a["p"], b["p"] * ratio), F.least(a["p"], (1 - b["p"]) * ratio)
        draw = F.shiftrightunsigned(F.xxhash64(b["id"], b["text_hash"], a["id"], F.lit(seed), F.lit(level)), 11) / 2.0**53
        rise = (
            F.when(1 - a["p"] <= b["p"] * ratio, state_of(left(b, b["p"] - (1 - a["p"]) / ratio), settled(a, 1)))
            .otherwise(state_of(left(a, a["p"] + b["p"] * ratio), settled(b, 0)))
        )
        fall = (
            F.when(a["p"] <= (1 - b["p"]) * ratio, state_of(left(b, b["p"] + a["p"] / ratio), settled(a, 0)))
            .otherwise(state_of(left(a, a["p"] - (1 - b["p"]) * ratio), settled(b, 1)))
        )
        return F.when(a.isNull(), state_of(b, F.array().cast(_DONE))).when(draw * (up + down) < down, rise).otherwise(fall)

    return step


_DOC = "struct<id:bigint,text_hash:bigint,size:bigint,p:double>"
_DONE = "array<struct<id:bigint,text_hash:bigint,extra:int>>"


def copies(docs: DataFrame, seed: int = 0, max_copies: int = MAX_COPIES, block: int = BLOCK) -> DataFrame:
    """Per id, text_hash and source: source_size, target, size, n_rows and copies. `docs` has the first three and size."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.checkpoint()
    targets = source_targets(docs, max_copies).checkpoint()
    units = docs.groupBy("id", "text_hash", "source").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (
        units.join(targets, units["source"].eqNullSafe(targets["source"]))
        .drop(units["source"])
        .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate))
    )
    top = targets.agg(F.max("n_docs")).first()[0] or 0
    fractional = rated.filter((F.col("p") > 0) & (F.col("size") > 0)).select(
        F.col("rank"),
        F.pmod(F.xxhash64("id", "text_hash", F.lit(seed)), F.ceil(F.col("n_docs") / block)).alias("block"),
        F.struct("id", "text_hash", "size", "p").cast(_DOC).alias("doc"),
    )
    decided, n_blocks, level = [], max(1, ceil(top / block)), 0
    while True:
        start = F.struct(F.lit(None).cast(_DOC).alias("held"), F.array().cast(_DONE).alias("done"))
        folded = (
            fractional.groupBy("rank", "block").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
            .select("rank", "block", F.aggregate("docs", start, _trade(level, seed)).alias("s"))
            .select("rank", F.floor(F.col("block") / block).alias("block"), "s.held", "s.done")
            .checkpoint()
        )
        decided.append(folded.select("rank", F.explode("done").alias("d")).select("rank", "d.*"))
        fractional = folded.select("rank", "block", F.col("held").alias("doc"))
        if n_blocks == 1:
            break
        n_blocks, level = ceil(n_blocks / block), level + 1
    extra = fractional.select("rank", "doc.id", "doc.text_hash", (F.col("doc.p") >= 0.5).cast("int").alias("extra"))
    for part in decided:
        extra = extra.unionByName(part)
    extra = extra.select(F.col("rank").alias("of"), F.col("id").alias("extra_id"), F.col("text_hash").alias("extra_hash"), "extra")
    same = rated["id"].eqNullSafe(extra["extra_id"]) & (rated["text_hash"] == extra["extra_hash"]) & (rated["rank"] == extra["of"])
    return rated.join(extra, same, "left").select(
        "id", "text_hash", "source", "source_size", "target", "size", "n_rows",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"),
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with."""
    taken = copies(_sized(docs), seed).filter("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(taken["id"]) & F.col("doc.source").eqNullSafe(taken["source"])
    return (
        rows.join(taken, same & (F.xxhash64("doc.text") == taken["text_hash"]))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source's size and target, and the words that the mix takes of it."""
    result = copies(_sized(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    one = F.col("size") / F.col("n_rows")
    return result.select(
        F.col("id").alias("doc_id"), one.cast("long").alias("size"), "source_size", "target",
        (one * F.col("copies")).cast("long").alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))).alias("row"),
    ).drop("row")
