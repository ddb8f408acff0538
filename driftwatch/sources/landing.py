"""Landed configuration files: parse their names, match devices, ingest as raw snapshots.

A collector lands one file per collected config at
``.../run-<N>/<hostname>__<YYYYMMDD>T<HHMMSS>[.ffffff]Z.cfg``; hostname and collection
time come only from the name. Files are read either from a table of
(file_path, content) rows or straight from storage with ``wholetext`` and the
``_metadata.file_path`` column. Everything here works on names; contents are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


NAME_PATTERN = r"(?:^|/)run-([0-9]+)/([^/]+)__([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)Z\.cfg$"
SUPPORTED_VENDORS = ("cisco", "juniper")

FOLDER_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})/run-[0-9]+/[^/]+$"

# Ids of ingested snapshots start here, above ids that other systems assigned.
FIRST_ID = 1 << 62


def read_landed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Landed files straight from storage: one row per file with its path and whole text."""
    return (spark.read.option("wholetext", True).text(pattern)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"),
                    F.col("_metadata.file_modification_time").alias("landed_at")))


def folder_date(path: Column) -> Column:
    """The date folder that a path lies in, as text; empty where it has none."""
    return F.regexp_extract(path, FOLDER_DATE, 1)


def parse_names(landed: DataFrame) -> DataFrame:
    """Add pipeline_run, hostname and collected_at parsed from each file path (null if malformed)."""
    path = F.col("file_path")
    ok = path.rlike(NAME_PATTERN)
    stamp = F.concat(F.regexp_extract(path, NAME_PATTERN, 3), F.lit("Z"))
    return landed.select(
        "*",
        F.when(ok, F.regexp_extract(path, NAME_PATTERN, 1)).alias("pipeline_run"),
        F.when(ok, F.regexp_extract(path, NAME_PATTERN, 2)).alias("_host"),
        F.when(ok, F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]X"))).alias("_collected"))


def match_devices(landed: DataFrame, devices: DataFrame) -> DataFrame:
    """Each distinct landed file with its device (exact hostname match) and a status.

    status is 'ingested', 'bad_name', 'unknown_hostname' or 'unsupported_vendor'.
    """
    files = parse_names(landed.dropDuplicates(["file_path"]))
    dev = devices.select(F.col("id").alias("_dev_id"), F.col("hostname").alias("_host"),
                         F.col("vendor").alias("_dev_vendor"))
    j = files.join(dev, "_host", "left")
    status = (F.when(F.col("_collected").isNull() | F.col("_host").isNull(), F.lit("bad_name"))
              .when(F.col("_dev_id").isNull(), F.lit("unknown_hostname"))
              .when(~F.col("_dev_vendor").isin(*SUPPORTED_VENDORS) | F.col("_dev_vendor").isNull(),
                    F.lit("unsupported_vendor"))
              .otherwise(F.lit("ingested")))
    return j.withColumn("status", status)


def file_decisions(landed: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per landed file: what its name says, the device it belongs to, and its status."""
    matched = match_devices(landed.select("file_path", "landed_at"), devices)
    return matched.select(
        "file_path", "status", F.col("_dev_id").alias("device_id"), F.col("_host").alias("hostname"),
        F.col("_dev_vendor").alias("vendor"), F.col("_collected").alias("collected_at"), "pipeline_run", "landed_at",
        folder_date(F.col("file_path")).alias("folder_date"))


def ingest_summary(ingested: DataFrame, devices: DataFrame) -> DataFrame:
    """Per run: devices ingested, supported devices that were not, and unsupported devices."""
    totals = devices.agg(
        F.count_if(F.col("vendor").isin(*SUPPORTED_VENDORS)).alias("_supported"),
        F.count_if(~F.coalesce(F.col("vendor").isin(*SUPPORTED_VENDORS), F.lit(False))).alias("_other"))
    per_run = ingested.groupBy("pipeline_run").agg(F.count_distinct("device_id").alias("succeeded"))
    # totals is a single row.
    return (per_run.crossJoin(totals)
            .select("pipeline_run", F.col("succeeded").cast("long"),
                    (F.col("_supported") - F.col("succeeded")).cast("long").alias("failed"),
                    F.col("_other").cast("long").alias("skipped")))
