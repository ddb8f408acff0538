"""Properties: scoring agrees with a plain-Python reading of the catalog on generated
configurations, and results do not depend on how rows are partitioned. The generated
configurations are made up for the test."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftwatch.functions import rules as R
from driftwatch.operators import staging as ST
from driftwatch.plans import queries as q
from driftwatch.sources import tables as TB

FRAGMENTS = [
    "ip ssh version 2", "no ip ssh version 2", "IP SSH VERSION 2", "transport input telnet",
    "transport input ssh telnet", "transport input all", "ntp server 192.0.2.1",
    "snmp-server community public RO", "no snmp-server community private", "ip access-list extended A",
    "root-authentication { }", "authentication-order [ password ];", "services { ssh; }",
    "syslog { host 192.0.2.9; }", "description firewall uplink", "firewall { }", "", " ", "\r",
    "interface Gi0/1\t# café", "service password-encryption", "ip http server", "banner login ^x^",
    "ip domain name example.net", "telnet;", "netconf", "community public",
]

configs = st.lists(st.tuples(st.sampled_from(["cisco", "juniper", "arista", "Cisco"]),
                             st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("\n".join)),
                   min_size=50, max_size=80)


def expected(catalog, dispatch, vendor, text):
    rules = dispatch.get(vendor, dispatch[R.FALLBACK_VENDOR])
    fired = []
    for r in sorted(rules, key=lambda r: r.rule_id):
        if r.check_kind == "require_all" and r.patterns:
            hit = any(p not in text for p in r.patterns)
        elif r.check_kind == "forbid_any" and r.patterns:
            hit = any(p in text for p in r.patterns)
        else:
            hit = False
        if hit:
            fired.append(r)
    score = max(0.0, 100.0 - sum(R.SEVERITY_DEDUCTIONS.get(r.severity, 0) for r in fired))
    return score, [r.rule_id for r in fired]


@pytest.mark.parametrize("which", ["builtin", "enabled"])
@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=configs)
def test_scores_match_plain_reading(spark, sf_small, which, cases):
    catalog = q.catalog(spark, sf_small)
    dispatch = ST.builtin_dispatch(catalog) if which == "builtin" else ST.enabled_dispatch(catalog)
    rows = [(i, i, "h", v, t, None, "1") for i, (v, t) in enumerate(cases)]
    df = spark.createDataFrame(rows, TB.RAW_SNAPSHOTS)
    got = {r.raw_snapshot_id: (r.score, [v.rule_id for v in r.violations])
           for r in ST.stage(df, dispatch).collect()}
    for i, (v, t) in enumerate(cases):
        assert got[i] == expected(catalog, dispatch, v, t), (v, t)
        assert 0.0 <= got[i][0] <= 100.0


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    def snapshot(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            # Sums of doubles may differ in the last bits with the order of addition.
            return [sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                           for r in fn(spark, sf_mid).collect())
                    for fn in (q.device_daily, q.mttr_episodes, q.new_violation_alerts, q.config_change_log)]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert snapshot(3) == snapshot(17)
