"""Data-quality checks on staging, standing in for the constraints Parquet lacks.

All four checks come from one pass each over narrow columns; only the four result
rows reach the driver, where the gate raises if any check failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_COUNT_RATIO = 0.95


class QualityGateError(RuntimeError):
    """Raised after all checks are reported, when at least one failed."""


def quality_nulls(staging: DataFrame) -> DataFrame:
    missing = F.col("device_id").isNull() | F.col("score").isNull() | F.col("collected_at").isNull()
    return (staging.agg(F.count_if(missing).cast("long").alias("observed"))
            .withColumn("passed", F.col("observed") == 0))


def quality_score_range(staging: DataFrame) -> DataFrame:
    bad = (F.col("score") < 0) | (F.col("score") > 100)
    return (staging.agg(F.count_if(F.coalesce(bad, F.lit(False))).cast("long").alias("observed"))
            .withColumn("passed", F.col("observed") == 0))


def quality_duplicates(staging: DataFrame, key: str = "raw_snapshot_id") -> DataFrame:
    """Number of key values in two or more rows (nulls form one group)."""
    return (staging.groupBy(key).count()
            .agg(F.count_if(F.col("count") > 1).cast("long").alias("observed"))
            .withColumn("passed", F.col("observed") == 0))


def quality_row_counts(raw: DataFrame, staging: DataFrame, ratio: float = ROW_COUNT_RATIO) -> DataFrame:
    """Staged rows against raw rows (repeats included): passes at ``staged >= ratio * raw``."""
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    s = staging.agg(F.count(F.lit(1)).alias("staged_rows"))
    # Both sides are single-row aggregates.
    return (r.crossJoin(s)
            .withColumn("passed", F.col("staged_rows") >= F.lit(ratio) * F.col("raw_rows"))
            .select(F.col("raw_rows").cast("long"), F.col("staged_rows").cast("long"), "passed"))


def gate_report(raw: DataFrame, staging: DataFrame, ratio: float = ROW_COUNT_RATIO) -> DataFrame:
    """The four checks as (check, observed, threshold, passed) rows.

    The row-count threshold is ``ratio`` times the number of distinct raw ids.
    """
    key = "raw_snapshot_id"
    stats = staging.agg(
        F.count_if(F.col("device_id").isNull() | F.col("score").isNull()
                   | F.col("collected_at").isNull()).cast("long").alias("nulls"),
        F.count_if(F.coalesce((F.col("score") < 0) | (F.col("score") > 100), F.lit(False)))
        .cast("long").alias("score_range"),
        F.count(F.lit(1)).cast("long").alias("row_counts"))
    dups = (staging.groupBy(key).count()
            .agg(F.count_if(F.col("count") > 1).cast("long").alias("duplicates")))
    raw_ids = raw.agg(F.count_distinct("id").alias("raw_ids"))
    # Three single-row aggregates side by side.
    wide = stats.crossJoin(dups).crossJoin(raw_ids)
    def row(check: str, observed: str, threshold):
        return F.struct(F.lit(check).alias("check"), F.col(observed).alias("observed"),
                        threshold.cast("double").alias("threshold"))

    rows = F.array(
        row("nulls", "nulls", F.lit(0.0)),
        row("score_range", "score_range", F.lit(0.0)),
        row("duplicates", "duplicates", F.lit(0.0)),
        row("row_counts", "row_counts", F.lit(ratio) * F.col("raw_ids")))
    out = wide.select(F.inline(rows))
    return out.withColumn(
        "passed",
        F.when(F.col("check") == "row_counts", F.col("observed") >= F.col("threshold"))
        .otherwise(F.col("observed") == 0))


def enforce(report: DataFrame) -> list:
    """Collect the (four-row) report and raise when any check failed, naming all failures."""
    rows = report.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(failed)}")
    return rows
