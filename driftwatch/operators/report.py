"""The weekly report's display tables: formatted rows ready for a document or chat.

Sections: vendor summary, daily trend, anomaly count and worst devices. Each section has
a header row (row_no 0) and its data rows; cells are display strings (capitalised
vendor, ``87.5%``, ``Fri Jan 05``, nulls shown as 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percent(col: Column) -> Column:
    """One decimal place of the exact value, ties to even, with a percent sign; null as 0.0%."""
    return F.concat(F.regexp_replace(F.format_number(F.coalesce(col, F.lit(0.0)), 1), ",", ""), F.lit("%"))


def count_text(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast("long").cast("string")


def _section(name: str, header: list[str], body: DataFrame, cells: list[Column], order: list[Column]) -> DataFrame:
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    rows = body.select(F.lit(name).alias("section"), F.row_number().over(w).cast("int").alias("row_no"),
                       F.array(*cells).alias("cells"))
    head = body.sparkSession.createDataFrame([(name, 0, header)], "section string, row_no int, cells array<string>")
    return head.unionByName(rows)


def weekly_tables(summary: DataFrame, trend: DataFrame, anomalies: DataFrame, worst: DataFrame) -> DataFrame:
    """All four sections in one table: (section, row_no, cells). Every input is a few rows."""
    vendor = _section("vendor_summary", ["Vendor", "Avg score", "Min score", "Violations", "Devices"], summary,
                      [F.initcap("vendor"), percent(F.col("week_avg")), percent(F.col("week_min")),
                       count_text(F.col("total_violations")), count_text(F.col("devices"))], [F.col("vendor")])
    daily = _section("daily_trend", ["Date", "Fleet avg", "Violations"], trend,
                     [F.date_format("report_date", "EEE MMM dd"), percent(F.col("fleet_avg")),
                      count_text(F.col("violations"))], [F.col("report_date")])
    count = _section("anomalies", ["Anomalies detected"], anomalies, [count_text(F.col("anomalies"))],
                     [F.col("anomalies")])
    devices = _section("worst_devices", ["Hostname", "Vendor", "Avg score", "Violations"], worst,
                       [F.col("hostname"), F.initcap("vendor"), percent(F.col("week_avg")),
                        count_text(F.col("total_violations"))],
                       [F.col("week_avg"), F.col("hostname"), F.col("vendor")])
    return vendor.unionByName(daily).unionByName(count).unionByName(devices)
