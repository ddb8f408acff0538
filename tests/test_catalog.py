"""Catalog validation on a small catalog built for the test, and on the shipped one."""

from driftwatch.operators import remediation as RM
from driftwatch.sources import tables as TB


def test_every_issue_is_reported(spark):
    rules = spark.createDataFrame([
        ("R-1", "cisco", "p", "1", "n", "high", "d", "require_all", ["a"], "t_cisco", True),
        ("R-2", "cisco", "p", "1", "n", "High", "d", "require_all", ["a"], None, True),
        ("R-3", "cisco", "p", "1", "n", "low", "d", "contains", ["a"], None, False),
        ("R-4", "cisco", "p", "1", "n", "medium", "d", "forbid_any", [], None, True),
        ("R-5", "cisco", "p", "1", "n", "medium", "d", "forbid_any", ["x"], "missing", True),
        ("R-6", "cisco", "p", "1", "n", "medium", "d", "forbid_any", ["x"], "t_juniper", True),
    ], TB.POLICY_RULES)
    templates = spark.createDataFrame([
        ("t_cisco", "cisco", "line", [], False),
        ("t_juniper", "juniper", "line", [], False),
        ("t_spare", "cisco", "line", [], False),
    ], TB.FIX_TEMPLATES)
    got = {(r.subject, r.issue) for r in RM.catalog_check(rules, templates).collect()}
    assert got == {("R-2", "unknown_severity"), ("R-3", "unknown_check_kind"), ("R-4", "no_patterns"),
                   ("R-5", "missing_template"), ("R-6", "vendor_mismatch"), ("t_spare", "unused_template")}


def test_shipped_catalog(spark, sf_small):
    got = {(r.subject, r.issue) for r in RM.catalog_check(TB.policy_rules(spark, sf_small),
                                                          TB.fix_templates(spark, sf_small)).collect()}
    assert got == {("ORG-C103", "unknown_severity"), ("ORG-C104", "unknown_severity"),
                   ("ios_banner", "unused_template")}
