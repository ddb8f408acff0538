"""driftwatch: configuration compliance and drift analytics for network fleets on Spark.

Device configurations are collected as text snapshots, tested against a policy
catalog, scored from 0 to 100 and rolled up by day. On those tables the package
computes trends, drift velocity, violation frequency, time to remediation,
anomaly alerts, configuration diffs, remediation plans, data-quality checks and
report tables. Every operator is a lazy ``DataFrame -> DataFrame`` function;
jobs in :mod:`driftwatch.plans` add the reads and writes, and
:mod:`driftwatch.streaming` runs the same transforms as Structured Streaming
queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
