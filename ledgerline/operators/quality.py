"""Data-quality rules with three actions: warn (count), drop, and fail.

A rule is a name and a boolean SQL predicate. A row violates a rule when the
predicate is false or NULL. Counting is done with ``observe`` on streams (the
counts arrive in the query progress) and with one aggregate pass in batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named data-quality rule: a SQL predicate that a good row satisfies."""

    name: str
    predicate: str
    column: str | None = None

    def ok(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def violated(self) -> Column:
        return ~self.ok()


def not_null_rule(name: str, column: str) -> Rule:
    """The rule that ``column`` is not NULL."""
    return Rule(name, f"`{column}` IS NOT NULL", column)


def violation_counts(rules: list[Rule]) -> list[Column]:
    """One ``count_if`` per rule, named after the rule, plus the rows checked."""
    return [F.count_if(r.violated()).alias(r.name) for r in rules] + [F.count(F.lit(1)).alias("rows_checked")]


def observe_rules(df: DataFrame, rules: list[Rule], name: str | Observation) -> DataFrame:
    """Count violations of warn rules as the frame is processed; rows are kept."""
    return df.observe(name, *violation_counts(rules))


def rule_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, column_name, violations, rows_checked (one pass)."""
    counts = df.agg(*violation_counts(rules))
    stack = ", ".join(f"'{r.name}', '{r.column or ''}', `{r.name}`" for r in rules)
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) AS (rule, column_name, violations)", "rows_checked"
    ).select("rule", "column_name", F.col("violations").cast("bigint"), F.col("rows_checked").cast("bigint"))


def fail_on_violation(df: DataFrame, rule: Rule, column: str) -> DataFrame:
    """Abort the whole update when any row violates ``rule``.

    The check is folded into the definition of ``column`` itself
    (``CASE WHEN rule THEN value ELSE raise_error(...) END``), so no later
    filter or join condition can prune the offending rows before the check runs
    (a pushed-down ``IS NOT NULL`` evaluates the check), and every consumer of
    the column sees only checked values. Where the column is not used at all,
    the check is pruned with it; publishing jobs always write the column.
    """
    message = f"quality rule '{rule.name}' failed"
    guarded = F.when(rule.ok(), F.col(column)).otherwise(F.raise_error(F.lit(message)).cast(df.schema[column].dataType))
    return df.withColumn(column, guarded)


def drop_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only the rows that satisfy every drop rule."""
    keep = F.lit(True)
    for r in rules:
        keep = keep & r.ok()
    return df.where(keep)
