"""Policy rules compiled to Spark Column expressions.

A rule is a case-sensitive substring test on the whole configuration text:

* ``require_all`` fires when any of its patterns is absent;
* ``forbid_any`` fires when any of its patterns is present.

The policy catalog is configuration, not data: it is read once (its size is
checked) and every rule becomes a native expression, so evaluation and scoring
run inside the Parquet scan stage with whole-stage code generation and the wide
``raw_config`` column never reaches a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.sources.tables import VIOLATION

# Identifiers of the nine built-in baseline rules, in rule order.
BUILTIN_RULE_IDS = (
    "CISCO-001", "CISCO-002", "CISCO-003", "CISCO-004", "CISCO-005",
    "JNR-001", "JNR-002", "JNR-003", "JNR-004",
)
BUILTIN_CISCO_IDS = BUILTIN_RULE_IDS[:5]
BUILTIN_JUNIPER_IDS = BUILTIN_RULE_IDS[5:]

# Points deducted from 100 per violation, by exact severity; any other severity deducts 0.
SEVERITY_DEDUCTIONS = {"high": 20, "medium": 10, "low": 5}

CHECK_KINDS = ("require_all", "forbid_any")

# Vendors that have their own rule set; every other vendor is checked with the fallback set.
FALLBACK_VENDOR = "juniper"

# The column of :func:`fired_rules`; rows that have it need no text.
FIRED = "fired_rules"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    vendor: str
    severity: str
    description: str
    check_kind: str
    patterns: tuple[str, ...]
    enabled: bool = True
    remediation_template: str | None = None
    # Optional user predicate over the config column, used instead of patterns.
    predicate: Callable[[Column], Column] | None = field(default=None, compare=False)

    @property
    def deduction(self) -> int:
        return SEVERITY_DEDUCTIONS.get(self.severity, 0)


def load_catalog(policy_rules: DataFrame) -> list[Rule]:
    """Read the policy catalog, a fixed table, into rule specs."""
    cols = ["rule_id", "vendor", "severity", "description", "check_kind", "patterns",
            "enabled", "remediation_template"]
    rows = policy_rules.select(*cols).collect()
    rules = [
        Rule(
            rule_id=r.rule_id, vendor=r.vendor, severity=r.severity, description=r.description,
            check_kind=r.check_kind, patterns=tuple(r.patterns or ()),
            enabled=bool(r.enabled), remediation_template=r.remediation_template,
        )
        for r in rows
    ]
    return sorted(rules, key=lambda r: r.rule_id)


def builtin_rules(catalog: Iterable[Rule]) -> list[Rule]:
    """The nine baseline rules, whatever their ``enabled`` flag."""
    by_id = {r.rule_id: r for r in catalog}
    missing = [rid for rid in BUILTIN_RULE_IDS if rid not in by_id]
    if missing:
        raise ValueError(f"policy catalog lacks built-in rules {missing}")
    return [by_id[rid] for rid in BUILTIN_RULE_IDS]


def custom_rule(rule_id: str, vendor: str, severity: str, description: str,
                predicate: Callable[[Column], Column] | Callable[[str], bool],
                template: str | None = None, vectorized: bool = True) -> Rule:
    """A user rule. ``predicate`` maps the config Column to a boolean Column (true = violation).

    A plain ``str -> bool`` function is accepted too; it is wrapped in an Arrow-batched
    pandas UDF, the slow path, so prefer Column predicates.
    """
    pred = predicate
    if not vectorized:
        import pandas as pd
        from pyspark.sql.functions import pandas_udf

        fn = predicate

        def _wrapped(texts):
            return texts.map(lambda t: None if t is None else bool(fn(t)))

        # Real types, not the postponed strings of this module, so the UDF kind is inferred.
        _wrapped.__annotations__ = {"texts": pd.Series, "return": pd.Series}
        pred = pandas_udf(_wrapped, "boolean")
    return Rule(rule_id, vendor, severity, description, "predicate", (), True, template, pred)


class RuleSet:
    """Compiles rules against one text column, sharing each distinct pattern test."""

    def __init__(self, rules: Sequence[Rule], text_col: str = "raw_config"):
        self.rules = list(rules)
        self.text = F.col(text_col)
        self._pattern_cols: dict[str, Column] = {}

    def has(self, pattern: str) -> Column:
        if pattern not in self._pattern_cols:
            self._pattern_cols[pattern] = self.text.contains(F.lit(pattern))
        return self._pattern_cols[pattern]

    def fires(self, rule: Rule) -> Column:
        if rule.predicate is not None:
            return F.coalesce(rule.predicate(self.text), F.lit(False))
        if rule.check_kind == "require_all" and rule.patterns:
            return _any([~self.has(p) for p in rule.patterns])
        if rule.check_kind == "forbid_any" and rule.patterns:
            return _any([self.has(p) for p in rule.patterns])
        return F.lit(False)

    @staticmethod
    def violation_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            F.lit(rule.severity).alias("severity"),
            F.lit(rule.description).alias("description"),
        )

    def violations(self, rules: Sequence[Rule], fired: dict[str, Column]) -> Column:
        """Ordered array of violation structs of the rules that fire; [] when none."""
        ordered = sorted(rules, key=lambda r: r.rule_id)
        if not ordered:
            return F.array_compact(F.array(F.lit(None).cast(VIOLATION)))
        return F.array_compact(F.array(*[
            F.when(fired[r.rule_id], self.violation_struct(r)) for r in ordered
        ]))

    @staticmethod
    def deductions(rules: Sequence[Rule], fired: dict[str, Column]) -> Column:
        terms = [F.when(fired[r.rule_id], F.lit(r.deduction)).otherwise(F.lit(0))
                 for r in rules if r.deduction]
        return _sum(terms)

    @staticmethod
    def count(rules: Sequence[Rule], fired: dict[str, Column]) -> Column:
        return _sum([F.when(fired[r.rule_id], F.lit(1)).otherwise(F.lit(0)) for r in rules]).cast("long")


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _sum(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(0)
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def score_from_deductions(deduction: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(100.0) - deduction.cast("double"))


def vendor_rule_sets(rules: Sequence[Rule], fallback_vendor: str = FALLBACK_VENDOR) -> tuple[dict[str, list[Rule]], list[Rule]]:
    """Group rules by vendor; vendors without rules of their own use ``fallback_vendor``'s."""
    by_vendor: dict[str, list[Rule]] = {}
    for r in rules:
        by_vendor.setdefault(r.vendor, []).append(r)
    return by_vendor, by_vendor.get(fallback_vendor, [])


class CompiledRules:
    """Rules compiled for one vendor dispatch.

    ``dispatch`` maps an exact vendor value to its rules; rows of any other vendor are
    checked with ``fallback_vendor``'s rules. Evaluation is split in two steps so that
    rows can be de-duplicated in between on plain columns:

    * :meth:`flag` adds one boolean per rule, computed once per row and only for rows whose
      vendor the rule applies to, plus ``violation_count`` and ``score`` read from the flags;
    * :meth:`finish` turns the flags into the ordered ``violations`` list and drops them.
    """

    def __init__(self, dispatch: dict[str, list[Rule]], fallback_vendor: str = FALLBACK_VENDOR,
                 vendor_col: str = "vendor", text_col: str = "raw_config"):
        self.dispatch = dispatch
        self.fallback_vendor = fallback_vendor
        self.fallback = dispatch.get(fallback_vendor, [])
        self.vendor = F.col(vendor_col)
        self.rules = {r.rule_id: r for group in dispatch.values() for r in group}
        self.flags = {rid: f"_fires_{i}" for i, rid in enumerate(sorted(self.rules))}
        self.rs = RuleSet(list(self.rules.values()), text_col)
        self.fired = {rid: F.col(name) for rid, name in self.flags.items()}

    def _by_vendor(self, build: Callable[[Sequence[Rule]], Column]) -> Column:
        out = build(self.fallback)
        for v, group in self.dispatch.items():
            if v != self.fallback_vendor:
                out = F.when(self.vendor == F.lit(v), build(group)).otherwise(out)
        return out

    def applies(self) -> dict[str, Column]:
        """Per rule, whether a row's vendor is checked with it."""
        own = [v for v in self.dispatch if v != self.fallback_vendor]
        is_fallback = F.lit(True)
        for v in own:
            is_fallback = is_fallback & ~self.vendor.eqNullSafe(F.lit(v))
        applies: dict[str, Column] = {}
        for v, group in self.dispatch.items():
            cond = is_fallback if v == self.fallback_vendor else self.vendor.eqNullSafe(F.lit(v))
            for r in group:
                applies[r.rule_id] = cond if r.rule_id not in applies else (applies[r.rule_id] | cond)
        return applies

    def flag(self, df: DataFrame) -> DataFrame:
        def fires(rid: str) -> Column:
            return F.array_contains(FIRED, rid) if FIRED in df.columns else self.rs.fires(self.rules[rid])

        applies = self.applies()
        flagged = df.select("*", *[
            F.when(applies[rid], fires(rid)).otherwise(F.lit(False)).alias(name)
            for rid, name in self.flags.items()])
        return flagged.select(
            "*",
            self._by_vendor(lambda g: RuleSet.count(g, self.fired)).cast("long").alias("violation_count"),
            score_from_deductions(self._by_vendor(lambda g: RuleSet.deductions(g, self.fired))).alias("score"))

    def finish(self, df: DataFrame) -> DataFrame:
        violations = self._by_vendor(lambda g: self.rs.violations(g, self.fired))
        keep = [c for c in df.columns if c not in self.flags.values()]
        return df.select(*keep, violations.alias("violations"))


def fired_rules(*dispatches: dict[str, list[Rule]], text_col: str = "raw_config") -> Column:
    """Ids of the rules that fire on a row's text, each tested once; null without a text.

    Tested are the rules that any of the dispatches, made from one catalog, has for the row's vendor.
    """
    rules: dict[str, Rule] = {}
    applies: dict[str, Column] = {}
    for compiled in map(CompiledRules, dispatches):
        rules |= compiled.rules
        for rid, cond in compiled.applies().items():
            applies[rid] = applies[rid] | cond if rid in applies else cond
    tests = RuleSet(list(rules.values()), text_col)
    ids = F.array(*[F.when(applies[rid] & tests.fires(rule), F.lit(rid)) for rid, rule in rules.items()])
    return F.when(F.col(text_col).isNotNull(), F.array_compact(ids.cast("array<string>"))).alias(FIRED)


def evaluate(df: DataFrame, rules: Sequence[Rule], vendor_col: str = "vendor",
             text_col: str = "raw_config", fallback_vendor: str = FALLBACK_VENDOR,
             dispatch: dict[str, list[Rule]] | None = None) -> DataFrame:
    """Add ``violations``, ``violation_count`` and ``score`` for each row's vendor rule set.

    ``dispatch`` maps an exact vendor value to its rules (built from ``rules`` when not
    given); rows of any other vendor are checked with ``fallback_vendor``'s rules. The text
    column is kept; callers drop it before any shuffle.
    """
    if dispatch is None:
        dispatch, _ = vendor_rule_sets(rules, fallback_vendor)
    compiled = CompiledRules(dispatch, fallback_vendor, vendor_col, text_col)
    return compiled.finish(compiled.flag(df))


def hit_columns(rules: Sequence[Rule], text_col: str = "raw_config") -> list[Column]:
    """One boolean column per rule (named ``cisco_001`` style), regardless of vendor."""
    rs = RuleSet(rules, text_col)
    return [rs.fires(r).alias(r.rule_id.lower().replace("-", "_")) for r in rules]
