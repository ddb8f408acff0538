"""Rule evaluation and scoring. Configurations are built from the catalog's own patterns: one that
holds every required text and no forbidden one passes, and each text taken out or put in breaks one rule."""

import pytest
from pyspark.sql import functions as F

from driftwatch.functions import rules as R
from driftwatch.operators import staging as ST
from driftwatch.sources import tables as TB

@pytest.fixture(scope="module")
def catalog(spark, sf_small):
    return R.load_catalog(TB.policy_rules(spark, sf_small))


def stage_rows(spark, catalog, rows, dispatch=None):
    df = spark.createDataFrame(
        [(i, i, f"h{i}", v, c, None, "1") for i, (v, c) in enumerate(rows)],
        "id bigint, device_id bigint, hostname string, vendor string, raw_config string, "
        "collected_at timestamp, pipeline_run string")
    out = ST.stage(df, dispatch or ST.builtin_dispatch(catalog)).orderBy("raw_snapshot_id").collect()
    return [(r.score, [v.rule_id for v in r.violations]) for r in out]


def texts(catalog, vendor, kind):
    """The patterns of the vendor's built-in rules of one kind, by rule."""
    return {r.rule_id: list(r.patterns) for r in R.builtin_rules(catalog) if r.vendor == vendor and r.check_kind == kind}


def passing(catalog, vendor, without=None):
    """A line for each required text; those of the rule `without` are left out."""
    required = texts(catalog, vendor, "require_all")
    return "".join(f"{p}\n" for rule, patterns in required.items() if rule != without for p in patterns)


@pytest.mark.parametrize("vendor", ["cisco", "juniper"])
def test_each_rule_alone(spark, catalog, vendor):
    severity = {r.rule_id: r.deduction for r in R.builtin_rules(catalog)}
    required, forbidden = (texts(catalog, vendor, k) for k in ("require_all", "forbid_any"))
    cases = [(None, passing(catalog, vendor))]
    cases += [(rule, passing(catalog, vendor, rule)) for rule in required]
    cases += [(rule, passing(catalog, vendor) + f" {p} \n") for rule, patterns in forbidden.items() for p in patterns]
    for (rule, _), got in zip(cases, stage_rows(spark, catalog, [(vendor, text) for _, text in cases]), strict=True):
        assert got == ((100.0, []) if rule is None else (100.0 - severity[rule], [rule]))


def test_patterns_are_plain_and_case_sensitive(spark, catalog):
    rule, patterns = next(iter(texts(catalog, "cisco", "require_all").items()))
    rest = passing(catalog, "cisco", rule)
    got = stage_rows(spark, catalog, [
        ("cisco", rest + "no " + "\n no ".join(patterns)),
        ("cisco", rest + "\n".join(patterns).upper()),
        ("cisco", ""), ("juniper", ""),
        ("arista", passing(catalog, "juniper")), ("arista", passing(catalog, "cisco")),
    ])
    assert got[0] == (100.0, [])
    assert got[1][1] == [rule]
    assert got[2][1] == sorted(texts(catalog, "cisco", "require_all"))
    assert got[3][1] == got[5][1] == sorted(texts(catalog, "juniper", "require_all"))
    assert got[4] == (100.0, [])


def test_null_config_is_rejected_not_scored(spark, catalog):
    df = spark.createDataFrame([(1, 1, "h", "cisco", None, None, "1"), (1, 1, "h", "cisco", None, None, "1")],
                               TB.RAW_SNAPSHOTS)
    assert ST.stage(df, ST.builtin_dispatch(catalog)).count() == 0
    assert ST.rejects(df).count() == 1


def test_severity_deductions_are_exact(spark):
    rules = [R.Rule(f"X-{i}", "cisco", sev, "d", "require_all", ("never-present",))
             for i, sev in enumerate(["high"] * 6 + ["low", "High", "info", "medium"])]
    cases = {"six high": rules[:6], "one low": rules[6:7], "unknown severities": rules[7:9],
             "medium": rules[9:]}
    df = spark.createDataFrame([(1, "cisco", "text")], "id bigint, vendor string, raw_config string")
    for name, group in cases.items():
        out = R.evaluate(df, group, dispatch={"cisco": group, "juniper": []}).first()
        want = {"six high": 0.0, "one low": 95.0, "unknown severities": 100.0, "medium": 90.0}[name]
        assert out.score == want, name
        assert out.violation_count == len(group)


def test_enabled_catalog_includes_site_rules(spark, catalog):
    dispatch = ST.enabled_dispatch(catalog)
    assert all(r.enabled for rules in dispatch.values() for r in rules)
    text = passing(catalog, "cisco")
    broken = [r for r in dispatch["cisco"] if any(p in text for p in r.patterns) != (r.check_kind == "require_all")]
    assert {r.rule_id for r in broken} - set(R.BUILTIN_RULE_IDS)
    (got,) = stage_rows(spark, catalog, [("cisco", text)], dispatch)
    assert got == (100.0 - sum(r.deduction for r in broken), sorted(r.rule_id for r in broken))


def test_custom_predicate_rule_flows_into_score(spark, catalog):
    strict = R.custom_rule("SITE-9", "cisco", "medium", "A line of nines", lambda text: text.rlike(r"(?m)^9+$"))
    dispatch = ST.builtin_dispatch(catalog)
    dispatch["cisco"] = dispatch["cisco"] + [strict]
    assert stage_rows(spark, catalog, [("cisco", passing(catalog, "cisco") + "999\n")], dispatch) == [(90.0, ["SITE-9"])]


def test_plain_python_predicate_is_wrapped(spark, catalog):
    rule = R.custom_rule("SITE-8", "cisco", "low", "No mark", lambda text: "mark" not in text, vectorized=False)
    dispatch = {"cisco": [rule], "juniper": []}
    assert stage_rows(spark, catalog, [("cisco", "a mark"), ("cisco", "none")], dispatch) == [(100.0, []), (95.0, ["SITE-8"])]


def test_rule_hit_matrix_ignores_vendor(spark, catalog):
    forbidden = texts(catalog, "cisco", "forbid_any")
    text = "\n".join(p for patterns in forbidden.values() for p in patterns)
    df = spark.createDataFrame([(1, "juniper", text)], "id bigint, vendor string, raw_config string")
    hits = df.select(*R.hit_columns(R.builtin_rules(catalog))).first().asDict()
    assert all(hits[rule.lower().replace("-", "_")] for rule in forbidden) and hits["jnr_001"]


def test_rules_tested_before_staging_give_the_same_rows(spark, catalog):
    added = R.custom_rule("SITE-1", "arista", "low", "made up for this test", lambda text: text.contains("x"))
    # Made-up texts for every kind of vendor, a copy, and rows without a text, a vendor or a device.
    pairs = [(v, t) for v in ("cisco", "juniper", "arista", None) for t in (passing(catalog, "cisco"), passing(catalog, "juniper"), "x", "", None)]
    rows = [(i, i or None, f"h{i}", v, t, None, "1") for i, (v, t) in enumerate([*pairs, pairs[2]])]
    raw = spark.createDataFrame([*rows, rows[0], rows[4]], TB.RAW_SNAPSHOTS)
    dispatches = [ST.builtin_dispatch(catalog), ST.enabled_dispatch([*catalog, added]), {R.FALLBACK_VENDOR: []}]
    tested = ST.rows_with_fired_rules(raw, *dispatches).checkpoint()
    assert "raw_config" not in tested.columns

    def found(df):
        return sorted(map(tuple, df.drop("processed_at").collect()), key=repr)

    for dispatch in dispatches:
        assert found(ST.stage(tested, dispatch)) == found(ST.stage(raw, dispatch))
    assert found(ST.rejects(tested)) == found(ST.rejects(raw)) != []
    none = ST.rows_with_fired_rules(raw, dispatches[2])
    assert found(ST.stage(none, dispatches[2])) == found(ST.stage(raw, dispatches[2]))
