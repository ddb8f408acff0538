"""Captured command output: key-value extraction and ping reachability.

Extraction patterns are compiled to ``regexp_extract`` expressions per command, so the
text is parsed where it is scanned; commands without patterns keep their raw text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field patterns per command: each field lists regular expressions tried in order; group 1
# is the value. A trailing carriage return is removed from every value.
DEFAULT_PATTERNS: dict[str, dict[str, list[str]]] = {
    "show version": {
        "version": [r"Version ([^,\s]+)", r"Junos: (\S+)"],
        "uptime": [r" uptime is ([^\n]*)"],
    },
}

# Ping output that proves every probe was answered.
REACHABLE_MARKERS = ("!!!", "Success rate is 100")


def _field(output: Column, patterns: Sequence[str]) -> Column:
    value = F.lit(None).cast("string")
    for p in reversed(patterns):
        hit = F.regexp_replace(F.regexp_extract(output, p, 1), r"\r\z", "")
        value = F.when(output.rlike(p), hit).otherwise(value)
    return value


def extract_fields(outputs: DataFrame,
                   patterns: Mapping[str, Mapping[str, Sequence[str]]] = DEFAULT_PATTERNS) -> DataFrame:
    """One row per distinct output id with text: a ``fields`` map per the command's patterns,
    or ``{'raw': output}`` for commands without patterns. Keys that match nothing are absent."""
    out = F.col("output")
    fields = F.create_map(F.lit("raw"), out)
    for command, spec in patterns.items():
        entries = F.array(*[F.struct(F.lit(k).alias("key"), _field(out, ps).alias("value"))
                            for k, ps in spec.items()])
        parsed = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
        fields = F.when(F.col("command") == F.lit(command), parsed).otherwise(fields)
    return (outputs.filter(out.isNotNull())
            .select("id", "device_id", "command", fields.alias("fields"))
            .dropDuplicates(["id"]))


def reachability(outputs: DataFrame, markers: Sequence[str] = REACHABLE_MARKERS) -> DataFrame:
    """Per device over its ping outputs: pings, reachable pings, and reachable only if all were."""
    out = F.col("output")
    ok = F.lit(False)
    for m in markers:
        ok = ok | out.contains(F.lit(m))
    pings = (outputs.filter(F.col("command").startswith("ping "))
             .select("id", "device_id", F.coalesce(ok, F.lit(False)).alias("_ok"))
             .dropDuplicates(["id"]))
    return (pings.groupBy("device_id")
            .agg(F.count(F.lit(1)).cast("long").alias("pings"),
                 F.count_if("_ok").cast("long").alias("reachable_pings"),
                 F.bool_and("_ok").alias("reachable")))
