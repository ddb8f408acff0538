"""How far the word use of a corpus's sources differs, per language and pair of sources.

Copies of a text say the same about words, so equal texts of a language are gathered first, with
the number of copies in each source. Each is split into terms once, and its counts are added
with these weights. Terms that occur in few documents of their language are left out.

A source gives each kept term a share in billionths, smoothed so that a term it never uses has a
small one too. Two shares p and q differ by (p - q)^2 / (p + q), rounded down; a pair of sources
differs by the sum over all kept terms. Most terms are missing in most sources, and all missing terms of a
source have one and the same share. So a pair is evaluated as if no term occurred in either,
then corrected for the terms of one source, grouped by their share, and once more for the
terms that both have. Only those are joined, and all arithmetic is in whole numbers.

Null text, language and source count as empty strings. Sources without kept terms take part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.session import ensure_checkpoint_dir

MIN_DOCS = 10
TOP_TERMS = 10

# Terms that a task holds before it hands its counts on.
HELD_TERMS = 400_000
# Bytes of terms: ASCII letters, in lower case, and everything beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: unbroken ASCII letters and characters beyond ASCII, with A-Z as a-z."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term) over all documents."""
    docs = docs.withColumn("digest", F.md5("text"))
    copies = docs.groupBy("lang", "source", "digest").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = docs.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, str], Counter] = defaultdict(Counter)
        having: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def handed_on() -> Iterator[pa.RecordBatch]:
            """One row per language and term, with a list entry for each source."""
            parts = []
            for (lang, source), counts in total.items():
                found, n = having[lang, source], len(counts)
                parts.append(pa.table({
                    "lang": pa.repeat(lang, n), "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "source": pa.repeat(source, n), "n": pa.array(counts.values(), pa.int64()),
                    "docs": pa.array([found[t] for t in counts], pa.int64()),
                }))
            total.clear()
            having.clear()
            if parts:
                by_term = pa.concat_tables(parts).group_by(["lang", "term"], use_threads=False)
                lists = by_term.aggregate([("source", "list"), ("n", "list"), ("docs", "list")])
                yield from lists.rename_columns(["lang", "term", "source", "n", "docs"]).to_batches(10_000)

        for batch in batches:
            for lang, text, sources in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = terms(text)
                once = sources[0] if len(sources) == 1 and sources[0]["n"] == 1 else None
                if once:
                    total[lang, once["source"]].update(found)
                    having[lang, once["source"]].update(set(found))
                    continue
                times = Counter(found)
                for s in sources:
                    for term, n in times.items():
                        total[lang, s["source"]][term] += n * s["n"]
                        having[lang, s["source"]][term] += s["n"]
            if sum(map(len, total.values())) > HELD_TERMS:
                yield from handed_on()
        yield from handed_on()

    counted = texts.select("lang", "text", "copies").mapInArrow(
        count, "lang string, term string, source array<string>, n array<long>, docs array<long>"
    )
    entries = counted.repartition("lang", "term").select("lang", "term", F.explode(F.arrays_zip("source", "n", "docs")).alias("e"))
    return entries.select("lang", "term", "e.*").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def _share(n: Column, total: Column, vocabulary: Column) -> Column:
    """A term's smoothed share in billionths, from 1."""
    wide = lambda c: c.cast("decimal(19,0)")
    return 1 + F.call_function("div", wide(n + 2) * F.lit(1_000_000_000), wide(total + 2 * vocabulary))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part `pair` has a row for every other source of the language, with the pair's difference. Part
    `term` has the terms that a source uses more than its language does, those that differ most first,
    `top_terms` at most. Ranks go by value, then by item.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = (
        term_counts(docs).withColumn("in_lang", F.sum("docs").over(Window.partitionBy("lang", "term")))
        .filter(F.col("in_lang") >= min_docs).select("lang", "source", "term", "n").checkpoint()
    )
    overall = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = overall.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "v", "lang_total"])
        .withColumn("none", F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"), F.col("v"))).otherwise(1))
        .checkpoint()
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("v"))).select(
        "lang", "source", "term", "p", "none", "v", "lang_total"
    ).checkpoint()

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.select("lang", "source", "none", "v").join(other, "lang").filter("source <> item")
    base = _difference(F.col("none"), F.col("item_none"))
    by_share = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    own = pairs.join(by_share, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("terms") * (_difference(F.col("p"), F.col("item_none")) - base)).alias("value")
    )
    mirrored = own.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    a = shares.select("lang", "term", "source", "p", "none")
    b = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("item_none"))
    p, q, none, item_none = (F.col(c) for c in ("p", "q", "none", "item_none"))
    both = a.join(b, ["lang", "term"]).filter("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_difference(p, q) - _difference(p, item_none) - _difference(none, q) + base).alias("value")
    )
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pair_rows = (
        pairs.select("lang", "source", "item", (F.col("v") * base).alias("value"))
        .unionByName(own).unionByName(mirrored).unionByName(both)
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    term_rows = shares.join(overall, ["lang", "term"]).withColumn("q", lang_share).filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), _difference(p, q).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )
    return ranked(pair_rows, "pair").unionByName(ranked(term_rows, "term").filter(F.col("rank") <= top_terms))


def divergence_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of the documents table, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
