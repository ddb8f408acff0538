"""Typed scans of the compliance tables.

Every read passes an explicit schema, so a file with a drifting or partial schema
fails loudly instead of being inferred. Readers take a folder holding one Parquet
dataset per table (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTEXT_FIELDS = ("ntp_server", "snmp_community", "location", "syslog_server", "mgmt_interface")

DEVICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("context", T.StructType([T.StructField(f, T.StringType()) for f in CONTEXT_FIELDS])),
    T.StructField("created_at", T.TimestampType()),
])

RAW_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("raw_config", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("pipeline_run", T.StringType()),
])

LANDED_CONFIGS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

COMMAND_OUTPUTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("command", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

DEVICE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("supplied", T.ArrayType(T.StringType())),
    T.StructField("actor", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

POLICY_RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("policy_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("check_kind", T.StringType()),
    T.StructField("patterns", T.ArrayType(T.StringType())),
    T.StructField("remediation_template", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

FIX_TEMPLATES = T.StructType([
    T.StructField("template_name", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("variables", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("default_value", T.StringType()),
    ]))),
    T.StructField("needs_review", T.BooleanType()),
])

COLLECTION_RUNS = T.StructType([
    T.StructField("pipeline_run", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

COLLECTION_FAILURES = T.StructType([
    T.StructField("failure_id", T.LongType()),
    T.StructField("pipeline_run", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])

REMEDIATION_PUSHES = T.StructType([
    T.StructField("push_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("check_output", T.StringType()),
    T.StructField("pushed_at", T.TimestampType()),
])

VIOLATION = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
])
VIOLATIONS = T.ArrayType(VIOLATION)

SCHEMAS = {
    "devices": DEVICES,
    "raw_snapshots": RAW_SNAPSHOTS,
    "landed_configs": LANDED_CONFIGS,
    "command_outputs": COMMAND_OUTPUTS,
    "device_requests": DEVICE_REQUESTS,
    "policy_rules": POLICY_RULES,
    "fix_templates": FIX_TEMPLATES,
    "collection_runs": COLLECTION_RUNS,
    "collection_failures": COLLECTION_FAILURES,
    "remediation_pushes": REMEDIATION_PUSHES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "devices")


def raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_snapshots")


def landed_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_configs")


def command_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "command_outputs")


def device_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_requests")


def policy_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "policy_rules")


def fix_templates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fix_templates")


def collection_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collection_runs")


def collection_failures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collection_failures")


def remediation_pushes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "remediation_pushes")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy text work, if the scan cannot.

    Parquet splits at row groups, and configuration text compresses so well that a large
    table can arrive in a handful of splits. When a scan yields fewer partitions than
    the session's default parallelism, rows are redistributed round-robin (one shuffle of
    the scanned columns); a scan that already has enough partitions is left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
