"""Data quality rules that warn about a row, drop it, or fail the job."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME
from varve.functions.text import concat_matching_names

type Action = Literal["warn", "drop", "fail"]


class RuleViolation(Exception):
    """Raised when rows violate a 'fail' rule. `failures` maps rule names to failed row counts."""

    def __init__(self, table: str, failures: dict[str, int]):
        summary = ", ".join(
            f"{rule} ({row_count} rows)" for rule, row_count in sorted(failures.items())
        )
        super().__init__(f"{table} breaks {summary}")
        self.table = table
        self.failures = failures


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate on one column. A null result counts as a failure."""

    column: str
    check: str
    predicate: str
    action: Action = "warn"

    @property
    def name(self) -> str:
        return f"{self.column}_{self.check}"

    @property
    def holds(self) -> str:
        """The SQL predicate, with null treated as false."""
        return f"(({self.predicate}) IS TRUE)"

    @property
    def broken(self) -> Column:
        return F.expr(f"NOT {self.holds}")


def not_null(column: str, action: Action = "warn") -> Rule:
    return Rule(column, "not_null", f"{column} IS NOT NULL", action)


def positive(column: str, action: Action = "warn") -> Rule:
    return Rule(column, "positive", f"{column} > 0", action)


def non_negative(column: str, action: Action = "warn") -> Rule:
    return Rule(column, "non_negative", f"{column} >= 0", action)


def passes_rules(rules: Sequence[Rule], action: Action) -> Column:
    """Return a boolean column that is true if a row passes every rule with the given action."""
    return F.expr(_combine_predicates(rules, action))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if there are none."""
    return concat_matching_names({rule.name: rule.broken for rule in rules})


def rule_counts(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule in a single scan. 'fail' rules ignore dropped rows."""

    def build_counts_sql(rule: Rule) -> str:
        predicate = (
            f"if({_combine_predicates(rules, 'drop')}, {rule.holds}, NULL)"
            if rule.action == "fail"
            else rule.holds
        )
        rule_fields = f"'{rule.column}' AS column_name, '{rule.check}' AS rule, '{rule.action}' AS action"
        return f"struct({rule_fields}, count_if({predicate}) AS passed, count_if(NOT {predicate}) AS failed)"

    counts_expr = F.expr(f"array({', '.join(map(build_counts_sql, rules))}) AS _rules")
    return (
        df.groupBy(*group_cols).agg(counts_expr).select(*group_cols, F.inline("_rules"))
    )


def qualified_rule_name() -> Column:
    """Return the `<column_name>_<rule>` name for a row of `rule_counts` output."""
    return F.concat_ws("_", "column_name", "rule")


def raise_on_failures(counts: DataFrame, table: str) -> None:
    """Raise `RuleViolation` if the `rule_counts` output contains violations of a 'fail' rule."""
    violations = counts.filter((F.col("action") == "fail") & (F.col("failed") > 0))
    failures = dict(violations.groupBy(qualified_rule_name()).sum("failed").collect())
    if failures:
        raise RuleViolation(table, failures)


def enforce_rules(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """Return the rows that pass all 'drop' rules. Raise `RuleViolation` if any of them violates a 'fail' rule."""
    if any(rule.action == "fail" for rule in rules):
        raise_on_failures(rule_counts(df, rules), table)
    return df.filter(passes_rules(rules, "drop"))


def validate_loads(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the 'fail' rules and return one row per load with its `status` and `broken_rules`.

    The first load with a violation is 'stopped', all later loads are 'blocked', and the rest are 'published'.
    """
    is_retained = passes_rules(rules, "drop")
    violation_flags = {
        rule.name: F.bool_or(is_retained & rule.broken)
        for rule in rules
        if rule.action == "fail"
    }
    loads = df.groupBy(INGEST_TIME).agg(
        F.count_if(is_retained).alias("rows_checked"),
        F.count_if(is_retained & ~passes_rules(rules, "fail")).alias("violations"),
        concat_matching_names(violation_flags).alias("broken_rules"),
    )
    prior_violations = F.sum("violations").over(
        Window.orderBy(INGEST_TIME).rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(prior_violations > 0, "blocked")
        .when(F.col("violations") > 0, "stopped")
        .otherwise("published")
    )
    return loads.withColumn("status", status)


def _combine_predicates(rules: Sequence[Rule], action: Action) -> str:
    return " AND ".join(rule.holds for rule in rules if rule.action == action) or "TRUE"
