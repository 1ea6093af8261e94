"""Named data quality rules. A row passes a rule only if its condition is true; null fails."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import RuleViolationError


@dataclass(frozen=True)
class Rule:
    """A SQL condition and the action on violation: drop the row or fail the entire write."""

    name: str
    condition: str
    on_violation: Literal["drop", "fail"] = "fail"

    def __post_init__(self) -> None:
        if self.on_violation not in ("drop", "fail"):
            raise ValueError(
                f"on_violation is 'drop' or 'fail', not {self.on_violation!r}"
            )

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return F.expr(f"({self.condition}) IS NOT TRUE")

    def failures(self) -> Column:
        """Return an aggregate expression that counts rows violating the rule."""
        return F.count_if(self.broken())


@dataclass(frozen=True)
class ValidationResult:
    """The rows that passed all drop rules, with the violation count for each rule."""

    kept: DataFrame
    checked_rows: int
    failed_rows: dict[str, int]


def compute_rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count passed and failed rows per rule, evaluating every rule on all rows in one scan."""
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.on_violation).alias("on_violation"),
            (F.count("*") - rule.failures()).alias("passed_rows"),
            rule.failures().alias("failed_rows"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*rule_metrics).alias("verdicts")).select(F.inline("verdicts"))


def drop_failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every drop rule. Fail rules are ignored."""
    for rule in rules:
        if rule.on_violation == "drop":
            df = df.filter(rule.condition)
    return df


def violating_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, listing all violated rules in `broken_rules`."""
    violated_rule_names = F.concat_ws(
        ", ", *(F.when(rule.broken(), rule.name) for rule in rules)
    )
    return df.filter(reduce(or_, map(Rule.broken, rules))).withColumn(
        "broken_rules", violated_rule_names
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Apply all rules, raising `RuleViolationError` if any row violates a fail rule.

    Fail rules also apply to rows that drop rules would remove. Only columns referenced by the
    rules are scanned, so invalid input is rejected before any expensive processing.
    """
    if not rules:
        return ValidationResult(df, 0, {})
    rule_metrics = compute_rule_metrics(df, rules).collect()
    checked_rows = rule_metrics[0].passed_rows + rule_metrics[0].failed_rows
    fatal_violations = {
        metric.rule_name: metric.failed_rows
        for metric in rule_metrics
        if metric.on_violation == "fail" and metric.failed_rows
    }
    if fatal_violations:
        raise RuleViolationError(checked_rows, fatal_violations)
    failed_rows = {metric.rule_name: metric.failed_rows for metric in rule_metrics}
    return ValidationResult(drop_failing(df, rules), checked_rows, failed_rows)
