"""Line-first quality rules: judge every line, drop the failing ones, then judge what is left of the document.

A line fails if it is mostly marks and shouting (punctuation rule), if it is a row of separated
links (navigation rule) or if it is a short site notice (boilerplate rule). A document is
rejected when the failing lines hold too much of its text, when it has too few words, or when
long word sequences repeat through it.

Everything is a built-in column expression. Null and blank texts have no words and are
rejected; rows are judged one by one, so repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.words import free_name, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PCT = 30
MAX_LOST_PCT = 30

# Marks that separate the entries of a menu or a breadcrumb trail.
SEPARATORS = "|»›·•"
# Phrases of site notices, matched without case in lines of at most NOTICE_CHARS characters.
NOTICES = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "log in to", "privacy policy", "sign up for", "subscribe to our", "terms of service",
    "terms of use", "use cookies",
)
NOTICE_CHARS = 240


def _count(text: Column, marks: str) -> Column:
    """How many characters of the text are among `marks`."""
    return F.length(F.regexp_replace(text, f"[^{marks}]+", ""))


def line_passes(line: Column) -> Column:
    """Whether a line is prose by all three rules; blank lines pass.

    Most lines hold no mark that the first two rules count, so these look for one first.
    """
    marked = F.regexp_count(line, F.lit(rf"[{SYMBOLS}!?]{{2,}}(?=[\x20\x09-\x0D]|$)"))
    prose = let(
        F.struct(F.size(words(line)).alias("n"), _count(line, SEPARATORS).alias("bars")),
        lambda c: (100 * marked <= 30 * c["n"]) & ((c["bars"] < 3) | (4 * c["bars"] < c["n"])),
    )
    notice = F.when(F.length(line) <= NOTICE_CHARS, F.lower(line).rlike("|".join(NOTICES))).otherwise(False)
    return F.when(line.rlike(f"[{SYMBOLS}!?]{{2}}|[{SEPARATORS}]"), prose).otherwise(True) & ~notice


def clean_lines(text: Column) -> Column:
    """The text without its failing lines."""
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), line_passes), "\n")


def repeated_words(tokens: Column, k: int = WINDOW) -> Column:
    """How many words lie in a `k`-word sequence that the text has twice or more."""

    def covered(windows: Column) -> Column:
        """Windows side by side in sorted order show repeats; their starts then tell the words covered."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda p: F.filter(
                p, lambda x, i: F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-k).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(k), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    def over(hashed: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashed) - k), lambda i: F.xxhash64(*(F.get(hashed, i + j) for j in range(k))))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(tokens) <= k, 0).otherwise(let(F.transform(tokens, lambda w: F.xxhash64(w)), over))


def quality_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """The frame with the counts behind the verdict, and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_pct (share of the
    text's characters in failing lines), base_failed and kept, in place of columns so named.
    """
    tokens, lines, lost = (free_name(docs, n) for n in ("tokens", "lines", "lost"))
    body = F.coalesce(F.col(text), F.lit(""))
    size = lambda kept: F.aggregate(kept, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
    with_parts = docs.withColumns({
        tokens: words(F.col(text)),
        lines: F.filter(F.split(body, "\n"), lambda line: F.length(F.trim(line, F.lit(" \t\n\x0b\f\r"))) > 0),
    })
    counted = with_parts.withColumns({
        lost: size(F.filter(F.col(lines), lambda line: ~line_passes(line))),
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": _count(body, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.col(tokens)).cast("long"),
    })
    judged = counted.withColumns({
        "lost_pct": F.when(F.col(lost) > 0, 100 * F.col(lost) / F.length(text)).otherwise(0.0),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
    })
    kept = ~F.col("base_failed") & (F.col("lost_pct") <= MAX_LOST_PCT)
    return judged.withColumn("kept", kept).drop(tokens, lines, lost)


def keep_clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; columns as they came."""
    report = quality_report(docs.select(F.struct(*docs.columns).alias("doc"), F.col(text)))
    return report.filter("kept").select("doc.*").withColumn(text, clean_lines(F.col(text)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_report(docs.select("doc_id", "text")).drop("text", "lost_pct")
