"""Raw snapshots to staging: evaluate the vendor's rules and score each snapshot once.

Scoring runs in the scan stage (rules are native expressions), the wide config text
is dropped right after, and only the narrow scored rows are shuffled to remove
repeated raw ids. Rows without a configuration are rejected, not scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions import rules as R
from driftwatch.functions.timecols import utc_date
from driftwatch.sources.tables import VIOLATIONS, spread_for_cpu

STAGING = T.StructType([
    T.StructField("raw_snapshot_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("violations", VIOLATIONS),
    T.StructField("violation_count", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])
STAGING_COLUMNS = [f.name for f in STAGING.fields]

# Stored staging is partitioned by the UTC collection date.
STAGING_STORED = T.StructType(STAGING.fields + [T.StructField("collected_date", T.DateType())])

REJECTS = T.StructType([
    T.StructField("raw_snapshot_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def builtin_dispatch(catalog: Sequence[R.Rule]) -> dict[str, list[R.Rule]]:
    """Built-in rules by vendor: Cisco rules for 'cisco', Juniper rules for every other vendor."""
    builtin = R.builtin_rules(catalog)
    return {
        "cisco": [r for r in builtin if r.rule_id in R.BUILTIN_CISCO_IDS],
        R.FALLBACK_VENDOR: [r for r in builtin if r.rule_id in R.BUILTIN_JUNIPER_IDS],
    }


def enabled_dispatch(catalog: Sequence[R.Rule]) -> dict[str, list[R.Rule]]:
    """Enabled catalog rules by vendor; vendors without enabled rules use the fallback set."""
    by_vendor, _ = R.vendor_rule_sets([r for r in catalog if r.enabled])
    by_vendor.setdefault(R.FALLBACK_VENDOR, [])
    return by_vendor


def score_rows(raw: DataFrame, dispatch: dict[str, list[R.Rule]]) -> DataFrame:
    """Per raw row with a configuration: violations, violation_count and score; text dropped."""
    rules = [r for group in dispatch.values() for r in group]
    scored = R.evaluate(spread_for_cpu(raw.filter(F.col("raw_config").isNotNull())), rules, dispatch=dispatch)
    return scored.drop("raw_config")


RAW_COLUMNS = ["id", "device_id", "hostname", "vendor", "raw_config", "collected_at"]


def rows_with_fired_rules(raw: DataFrame, *dispatches: dict[str, list[R.Rule]]) -> DataFrame:
    """Raw rows with the ids of the rules that fire in place of their text.

    :func:`stage`, with any of these dispatches, and :func:`rejects` take these rows like raw ones. Checkpoint
    them where texts would be read more than once.
    """
    rows = spread_for_cpu(raw.select(*RAW_COLUMNS))
    return rows.select(*[c for c in RAW_COLUMNS if c != "raw_config"], R.fired_rules(*dispatches))


def stage(raw: DataFrame, dispatch: dict[str, list[R.Rule]], processed_at=None) -> DataFrame:
    """One staging row per distinct raw id with a non-null configuration.

    Repeated raw ids are exact copies, so they are removed with a key-only hash
    aggregate over the scored row's plain columns (rule flags, not the violation list),
    and the violation lists are built after that shuffle.
    """
    compiled = R.CompiledRules(dispatch)
    if R.FIRED in raw.columns:
        rows = raw.filter(F.col(R.FIRED).isNotNull())
    else:
        rows = spread_for_cpu(raw.select(*RAW_COLUMNS).filter(F.col("raw_config").isNotNull()))
    flagged = compiled.flag(rows).drop("raw_config", R.FIRED)
    dedup = compiled.finish(flagged.distinct())
    processed = F.current_timestamp() if processed_at is None else processed_at
    return dedup.select(
        F.col("id").alias("raw_snapshot_id"), "device_id", "hostname", "vendor",
        F.col("score").cast("double").alias("score"), "violations", "violation_count",
        "collected_at", processed.cast("timestamp").alias("processed_at"),
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be scored, with a reason, one per raw id."""
    return (raw.filter(F.col(R.FIRED if R.FIRED in raw.columns else "raw_config").isNull())
            .select(F.col("id").alias("raw_snapshot_id"), "device_id", "hostname", "collected_at",
                    F.lit("null_config").alias("reason"))
            .dropDuplicates(["raw_snapshot_id"]))


def with_collected_date(staging: DataFrame) -> DataFrame:
    return staging.withColumn("collected_date", utc_date("collected_at"))


def unprocessed(raw: DataFrame, staging: DataFrame, limit: int | None = None) -> DataFrame:
    """Raw rows (one per id) with no staging row, oldest first; the transform's work queue.

    The anti-join is on ``id`` only; adaptive execution broadcasts the staged-id side
    when it is small and falls back to a sort-merge join on ``id`` (no hot key) when not.
    """
    staged_ids = staging.select(F.col("raw_snapshot_id").alias("id")).filter(F.col("id").isNotNull())
    todo = raw.join(staged_ids, "id", "left_anti").dropDuplicates(["id"])
    ordered = todo.orderBy("collected_at", "id")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


def insert_new(target: DataFrame, fresh: DataFrame, key: str = "raw_snapshot_id") -> DataFrame:
    """Rows of ``fresh`` whose key ``target`` lacks, each key once; the first write wins."""
    existing = target.select(key).filter(F.col(key).isNotNull())
    return fresh.dropDuplicates([key]).join(existing, key, "left_anti")
