"""Remediation: route each open violation to its fix template and render the commands.

Templates are command lines with ``{{ name }}`` placeholders, filled from the device's
context values or the template's defaults. Rendering is ``posexplode`` plus
``regexp_replace`` inside an ``aggregate`` over the placeholders a line names, so it
runs in the JVM next to the join that brought the values. The catalog and templates
are configuration tables, broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.views import latest_per_key
from driftwatch.sources.tables import CONTEXT_FIELDS

PLACEHOLDER = r"\{\{\s*(\w+)\s*\}\}"


def latest_violations(staging: DataFrame, devices: DataFrame) -> DataFrame:
    """Each inventory device's latest staged snapshot, one row per violation in it."""
    latest = latest_per_key(staging, "device_id", ["collected_at", "raw_snapshot_id"],
                            ["raw_snapshot_id", "violations"])
    known = devices.select(F.col("id").alias("device_id"))
    return (latest.join(known, "device_id", "left_semi")
            .select("device_id", "raw_snapshot_id", F.posexplode("violations").alias("_pos", "_v"))
            .select("device_id", "raw_snapshot_id", F.col("_v.rule_id").alias("rule_id")))


def _routes(violations: DataFrame, policy_rules: DataFrame, fix_templates: DataFrame) -> DataFrame:
    rules = policy_rules.select("rule_id", "remediation_template")
    templates = fix_templates.select(F.col("template_name").alias("remediation_template"),
                                     "body", "variables", "needs_review",
                                     F.lit(True).alias("_has_template"))
    return (violations.join(F.broadcast(rules), "rule_id", "left")
            .join(F.broadcast(templates), "remediation_template", "left")
            .withColumn("template_name",
                        F.when(F.col("_has_template"), F.col("remediation_template"))))


def remediation_plan(staging: DataFrame, devices: DataFrame, policy_rules: DataFrame,
                     fix_templates: DataFrame) -> DataFrame:
    """Per violation in each device's latest snapshot: its template, or manual handling."""
    routed = _routes(latest_violations(staging, devices), policy_rules, fix_templates)
    has = F.col("template_name").isNotNull()
    return routed.select(
        "device_id", "raw_snapshot_id", "rule_id", "template_name",
        F.when(has, F.lit("template")).otherwise(F.lit("manual")).alias("action"),
        F.when(has, F.coalesce("needs_review", F.lit(False))).otherwise(F.lit(False)).alias("needs_review"))


def _escape_replacement(value: Column) -> Column:
    """Quote ``\\`` and ``$`` so a value is inserted literally by ``regexp_replace``."""
    return F.regexp_replace(value, r"([\\$])", r"\\$1")


def render_line(line: Column, context: Column, defaults: Column) -> Column:
    """Replace each ``{{ name }}`` by ``context[name]`` if set, else ``defaults[name]``.

    A placeholder with neither value is left as written.
    """
    names = F.array_distinct(F.regexp_extract_all(line, F.lit(PLACEHOLDER), 1))

    def step(acc: Column, name: Column) -> Column:
        value = F.coalesce(F.element_at(context, name), F.element_at(defaults, name))
        pattern = F.concat(F.lit(r"\{\{\s*"), name, F.lit(r"\s*\}\}"))
        return F.when(value.isNull(), acc).otherwise(F.regexp_replace(acc, pattern, _escape_replacement(value)))

    return F.aggregate(names, line, step)


def context_map(context: Column) -> Column:
    """The device's template values as a map (null values kept, so lookups fall back)."""
    return F.create_map(*[x for f in CONTEXT_FIELDS for x in (F.lit(f), context.getField(f))])


def render_plan(staging: DataFrame, devices: DataFrame, policy_rules: DataFrame,
                fix_templates: DataFrame) -> DataFrame:
    """Rendered commands per violation of each device's latest snapshot (manual rows apart)."""
    routed = _routes(latest_violations(staging, devices), policy_rules, fix_templates)
    dev = devices.select(F.col("id").alias("device_id"), "hostname", "context")
    routed = routed.join(dev, "device_id", "left")
    manual = (routed.filter(F.col("template_name").isNull())
              .select("device_id", "hostname", "raw_snapshot_id", "rule_id",
                      F.lit(None).cast("string").alias("template_name"), F.lit("manual").alias("status"),
                      F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("command")))
    defaults = F.map_from_entries(F.transform(
        F.coalesce("variables", F.array()), lambda v: F.struct(v["name"], v["default_value"])))
    lines = (routed.filter(F.col("template_name").isNotNull())
             .select("device_id", "hostname", "raw_snapshot_id", "rule_id", "template_name", "needs_review",
                     context_map(F.col("context")).alias("_ctx"), defaults.alias("_defaults"),
                     F.posexplode(F.split("body", "\n", -1)).alias("_i", "_line")))
    rendered = lines.select(
        "device_id", "hostname", "raw_snapshot_id", "rule_id", "template_name",
        F.when(F.col("needs_review"), F.lit("needs_review")).otherwise(F.lit("ready")).alias("status"),
        (F.col("_i") + 1).cast("int").alias("line_no"),
        render_line(F.col("_line"), F.col("_ctx"), F.col("_defaults")).alias("command"))
    return manual.unionByName(rendered)


def catalog_check(policy_rules: DataFrame, fix_templates: DataFrame) -> DataFrame:
    """Problems in the policy catalog and templates as (subject, issue) rows; none when clean."""
    t = fix_templates.select(F.col("template_name").alias("remediation_template"),
                             F.col("vendor").alias("_t_vendor"), F.lit(True).alias("_known"))
    r = policy_rules.join(F.broadcast(t), "remediation_template", "left")
    named = F.col("remediation_template").isNotNull()
    issues = F.array_compact(F.array(
        F.when(~F.col("severity").isin("high", "medium", "low") | F.col("severity").isNull(),
               F.lit("unknown_severity")),
        F.when(~F.col("check_kind").isin("require_all", "forbid_any") | F.col("check_kind").isNull(),
               F.lit("unknown_check_kind")),
        F.when(F.coalesce(F.size("patterns"), F.lit(0)) <= 0, F.lit("no_patterns")),
        F.when(named & F.col("_known").isNull(), F.lit("missing_template")),
        F.when(named & F.col("_known").isNotNull() & ~F.col("vendor").eqNullSafe(F.col("_t_vendor")),
               F.lit("vendor_mismatch"))))
    rule_issues = r.select(F.col("rule_id").alias("subject"), F.explode(issues).alias("issue"))
    used = policy_rules.select(F.col("remediation_template").alias("template_name")).filter(
        F.col("template_name").isNotNull())
    unused = (fix_templates.select("template_name").join(used.distinct(), "template_name", "left_anti")
              .select(F.col("template_name").alias("subject"), F.lit("unused_template").alias("issue")))
    return rule_issues.unionByName(unused)
