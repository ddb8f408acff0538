"""Licence scan: phrases that name a licence, and text blocks that contain a licence notice almost whole.

Notices are found by an exact set-similarity join between text blocks of all documents and a
table of notice texts. Blocks are overlapping windows of words, whatever the line breaks, so every
notice lies whole in some block, also with half as many words again (comment marks) in between.
The notices' words are ordered from rare to frequent over the whole corpus. A block that holds enough of a notice must share one of its rarest words (prefix
filter), hold enough notice words at all (length filter), and have enough of them left from
the first shared word on (positional filter); only such pairs are compared in full.

Everything is built-in DataFrame functions. Null and blank texts have no words and no labels.
Documents are matched to their labels by id and text, so repeated rows and ids are safe.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.words import let

# Phrases that name a licence wherever their words stand side by side, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices, with their labels.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
MIN_CONTAINED = 0.9

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The text's words (letters, digits, all beyond ASCII) with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _NOT_WORD, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, n_base (places of the phrases), first_word, last_word and named (labels of the phrases)."""
    spaced = F.col(text)
    any_phrase = f"(?i) (?:{'|'.join(PHRASES)})(?= )"
    found = F.col("n_base") > 0
    return (
        docs.withColumn(text, spaced_words(spaced))
        .withColumns({
            "n_words": F.when(spaced == "  ", 0).otherwise(_spaces(spaced) - 1).cast("long"),
            "n_base": F.regexp_count(spaced, F.lit(any_phrase)).cast("long"),
        })
        .withColumns({
            "first_word": F.when(
                found, _spaces(F.left(spaced, F.regexp_instr(spaced, F.lit(any_phrase)))) - 1
            ),
            "last_word": F.when(found, _spaces(F.regexp_extract(spaced, f"(?s)^(.*){any_phrase}", 1))),
            "named": F.when(
                found,
                F.array_compact(
                    F.array(*(F.when(spaced.rlike(f"(?i) {p} "), F.lit(label)) for p, label in PHRASES.items()))
                ),
            ).otherwise(F.array().cast("array<string>")),
        })
        .drop(text)
    )


def notice_blocks(
    docs: DataFrame, key: list[str], notices: dict[str, str] = NOTICES, min_contained: float = MIN_CONTAINED
) -> DataFrame:
    """The key and distinct lower-case words (tokens) of every block of the documents that may hold a notice.

    Documents that lack too many words of every notice are left out; none of their blocks could hold one.
    """
    bodies = [sorted(set(body.split())) for body in notices.values()]
    longest = max(len(body.split()) for body in notices.values())
    step = longest // 2
    size = longest + longest // 2 + step
    enough = lambda h: reduce(
        or_, (F.size(F.array_intersect(h, F.lit(b))) >= ceil(min_contained * len(b) - 1e-9) for b in bodies)
    )
    held = F.array_intersect(F.lit(sorted({w for b in bodies for w in b})), "words")
    return (
        docs.select(*key, F.split(F.trim(F.lower(spaced_words(F.col("text")))), " ").alias("words"))
        .filter(let(held, enough))
        .select(*key, "words", F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(step))).alias("start"))
        .select(*key, F.array_distinct(F.slice("words", F.col("start"), size)).alias("tokens"))
    )


def notice_table(blocks: DataFrame, notices: dict[str, str], min_contained: float) -> DataFrame:
    """One row per notice and prefix word: label, ordered words, the word's place and the overlap needed.

    `blocks` has a column tokens. Only counts of the notices' own words reach the driver.
    """
    vocabulary = sorted({w for body in notices.values() for w in body.split()})
    counts = blocks.select(F.explode(F.array_intersect("tokens", F.lit(vocabulary))).alias("w")).groupBy("w").count()
    frequency = {r["w"]: r["count"] for r in counts.collect()}
    rows = []
    for label, body in notices.items():
        ordered = sorted(set(body.split()), key=lambda w: (frequency.get(w, 0), w))
        need = ceil(min_contained * len(ordered) - 1e-9)
        rows += [(w, label, ordered, i, need) for i, w in enumerate(ordered[: len(ordered) - need + 1])]
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    table = blocks.sparkSession.createDataFrame(
        rows, "token string, label string, notice array<string>, place int, need int"
    )
    return table.withColumn("word_order", F.lit(order))


def contained_notices(
    blocks: DataFrame, key: list[str], notices: dict[str, str] = NOTICES, min_contained: float = MIN_CONTAINED
) -> DataFrame:
    """For each key with a block that holds a notice: the labels found and the best share of a notice held.

    `blocks` has the key columns and tokens, the distinct lower-case words of a block.
    """
    table = notice_table(blocks, notices, min_contained)
    order = F.lit(table.first()["word_order"])
    shared = blocks.select(*key, F.array_intersect(order, "tokens").alias("held")).filter(
        F.size("held") >= min(ceil(min_contained * len(set(b.split())) - 1e-9) for b in notices.values())
    )
    n, left = F.size("held"), F.least(F.size("held") - F.col("at"), F.size("notice") - F.col("place"))
    pairs = (
        shared.select(*key, "held", F.posexplode("held").alias("at", "token"))
        .join(F.broadcast(table.drop("word_order")), "token")
        .filter((n >= F.col("need")) & (left >= F.col("need")))
        .withColumn("overlap", F.size(F.array_intersect("held", "notice")))
        .filter(F.col("overlap") >= F.col("need"))
    )
    return pairs.groupBy(*key).agg(
        F.collect_set("label").alias("notices"), F.max(F.col("overlap") / F.size("notice")).alias("contained")
    )


def license_scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its licence phrases (count, first and last place), labels of phrases and notices, and a score.

    The score is 1 where a phrase stands, else the best share of a notice that a block holds.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    key = ["doc_id", "text_hash"]
    found = contained_notices(notice_blocks(keyed, key), key).withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_hash", "found_hash")
    places = phrase_places(keyed)
    joined = places.join(
        found, places["doc_id"].eqNullSafe(found["found_id"]) & (places["text_hash"] == found["found_hash"]), "left"
    )
    none = F.array().cast("array<string>")
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", F.coalesce("notices", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
