"""Alert storage and notification: idempotent append, acknowledge, pending queue, digests.

An alert's identity is (device_id, alert_type, report_date); a new violation also has the
snapshot and the rule that raised it. Replays and reruns never store an identity twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.timecols import utc_date
from driftwatch.operators.anomaly import ALERT_COLUMNS, ALERT_KEY, NEW_VIOLATION, SCORE_DROP, VIOLATION_SPIKE
from driftwatch.operators.sequence import with_position

# Symbol that opens an alert's line in a chat message, by alert type.
SYMBOLS = {SCORE_DROP: "\U0001F4C9", VIOLATION_SPIKE: "\U0001F4C8", NEW_VIOLATION: "\U0001F195"}
BELL = "\U0001F514"


# What an alert on a new violation has beyond the columns of an anomaly; null for the other types.
VIOLATION_COLUMNS = {"raw_snapshot_id": "long", "rule_id": "string", "severity": "string"}
_KEY = [*ALERT_KEY, "_snapshot", "_rule"]
# What one line of a digest is made from, and what it keeps of its alert.
_FIGURES = ["latest_score", "latest_violations", "avg_7day", "z_score", "rule_id", "severity"]
SENT_COLUMNS = ["rank", *ALERT_KEY, "raw_snapshot_id", "rule_id", "hostname", "vendor", "detected_at"]


def queue_order() -> list[Column]:
    """Newest alerts first; ties by device, type and what raised them."""
    return [F.desc("detected_at"), *(F.asc(c) for c in ("device_id", "alert_type", "raw_snapshot_id", "rule_id", "report_date"))]


def _whole(alerts: DataFrame) -> DataFrame:
    """Alerts with all columns; those of new violations are null where the frame lacks them."""
    return alerts.withColumns({c: F.lit(None).cast(t) for c, t in VIOLATION_COLUMNS.items() if c not in alerts.columns})


def _keyed(alerts: DataFrame) -> DataFrame:
    """Adds the part of the identity that only new violations have, without nulls."""
    return _whole(alerts).withColumns({
        "_snapshot": F.coalesce("raw_snapshot_id", F.lit(-1)), "_rule": F.coalesce("rule_id", F.lit("")),
    })


def violation_alerts(new_violations: DataFrame, staging: DataFrame) -> DataFrame:
    """Alerts for rules that a snapshot lists and its device's previous snapshot did not."""
    names = staging.select("raw_snapshot_id", "hostname", "vendor")
    figures = {c: F.lit(None).cast("double") for c in ("z_score", "latest_score", "avg_7day")}
    return new_violations.join(names, "raw_snapshot_id").withColumns(figures | {
        "alert_type": F.lit(NEW_VIOLATION), "report_date": utc_date("collected_at"), "detected_at": F.col("collected_at"),
        "latest_violations": F.lit(None).cast("long"), "acknowledged": F.lit(False),
    }).select(*ALERT_COLUMNS, *VIOLATION_COLUMNS)


def new_alerts(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh alerts whose identity is not stored yet, each identity once (earliest detection)."""
    w = Window.partitionBy(*_KEY).orderBy("detected_at")
    once = _keyed(fresh).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return once.join(_keyed(existing).select(*_KEY), _KEY, "left_anti").select(*ALERT_COLUMNS, *VIOLATION_COLUMNS)


def acknowledge(alerts: DataFrame, identities: DataFrame) -> DataFrame:
    """Set ``acknowledged`` for alerts whose identity is listed; nothing else changes.

    Listed identities are de-duplicated first, so repeats cannot multiply alert rows.
    """
    ids = _keyed(identities).select(*_KEY).dropDuplicates().withColumn("_ack", F.lit(True))
    return (_keyed(alerts).join(ids, _KEY, "left")
            .withColumn("acknowledged", F.col("acknowledged") | F.col("_ack").isNotNull())
            .select(*alerts.columns))


def pending_alerts(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The k newest unacknowledged alerts, ranked 1..k (newest first, then device, then type)."""
    top = _whole(alerts).filter(~F.col("acknowledged")).orderBy(*queue_order()).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*queue_order())).cast("int"))


def queued_alerts(alerts: DataFrame, k: int = 20) -> DataFrame:
    """All unacknowledged alerts, newest first, dealt into digests of k: digest_no from 1 and rank within it."""
    queue = with_position(_whole(alerts).filter(~F.col("acknowledged")), queue_order(), "_at")
    return queue.withColumns({
        "digest_no": F.floor((F.col("_at") - 1) / k) + 1, "rank": ((F.col("_at") - 1) % k + 1).cast("int"),
    }).drop("_at")


def digests(ranked: DataFrame) -> DataFrame:
    """Per digest_no: alert_count, the chat payload ``{"text": ...}`` with a line per alert, and the alerts themselves."""
    kept, figures = ([c for c in names if c in ranked.columns] for names in (SENT_COLUMNS, _FIGURES))
    symbol = F.coalesce(F.get(F.array(*(
        F.lit(s) for s in SYMBOLS.values())), F.array_position(F.lit(list(SYMBOLS)), F.col("alert_type")).cast("int") - 1),
        F.lit(BELL))
    line = F.concat_ws(" ", symbol, "hostname", F.concat(F.lit("("), "vendor", F.lit("):")), "alert_type",
                       F.to_json(F.struct(*figures)))
    header = F.array(F.format_string("Open compliance alerts: %d", "alert_count"))
    return (ranked.groupBy("digest_no")
            .agg(F.count("*").alias("alert_count"),
                 F.sort_array(F.collect_list(F.struct(*kept, line.alias("line")))).alias("listed"))
            .select("digest_no", "alert_count",
                    F.to_json(F.struct(F.array_join(F.concat(header, F.col("listed.line")), "\n").alias("text"))).alias("payload"),
                    F.transform("listed", lambda a: F.struct(*(a[c].alias(c) for c in kept))).alias("alerts")))


def digest(pending: DataFrame) -> DataFrame:
    """One chat payload that lists the ranked pending alerts; no row when none."""
    return digests(pending.withColumn("digest_no", F.lit(1).cast("long"))).select("alert_count", "payload")
