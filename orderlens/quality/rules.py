"""Declarative data quality rules, both built-in and user-defined."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns, build_struct
from orderlens.functions.money import percent
from orderlens.schema import REQUIRED_COLUMNS

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Business impact of a null in each required column.
IMPACTS = {
    "customer_id": "The sale cannot be credited to any customer.",
    "unit_price": "The order has no value, so revenue is understated.",
    "region": "Regions are compared on incomplete totals.",
}
# Recommended remediation for rows that fail each built-in check.
ACTIONS = {
    "customer_id": "Recover the buyer from the customer system, or have someone check the order.",
    "unit_price": "Fill in the product's median price, or leave the order out.",
    "region": "Derive the region from the customer's postal code.",
    "non_positive_quantity": "Match returns to their sales and drop the rest.",
    "zero_quantity": "Ask whether it was a giveaway; if not, drop the order.",
    "negative_unit_price": "Reprice from the price list, or drop the order.",
    "duplicate_rows": "Keep the earliest row of each transaction and drop its copies.",
    "duplicate_order_ids": "Find out whether these orders were charged more than once.",
}


@dataclass(frozen=True)
class Check:
    """Reporting metadata for a data quality check.

    Severity determines the status: HIGH fails, MEDIUM warns and anything else passes. If
    ``passes_when_clear`` is set, a check with no violations passes regardless of severity.
    """

    name: str
    severity: str
    action: str | None = None
    impact: str | None = None
    passes_when_clear: bool = False

    def status(self, violations: Column) -> Column:
        """Return the status for the given violation count."""
        should_pass = (violations == 0) & F.lit(self.passes_when_clear)
        return F.when(should_pass, PASS).otherwise(
            severity_status(F.lit(self.severity))
        )


@dataclass(frozen=True, eq=False)
class Rule:
    """A check paired with a row-level violation predicate."""

    check: Check
    violated: Column


def severity_status(severity: Column) -> Column:
    """Map HIGH severity to FAIL, MEDIUM to WARN and anything else to PASS."""
    return (
        F.when(severity == "HIGH", FAIL)
        .when(severity == "MEDIUM", WARN)
        .otherwise(PASS)
    )


def missing_value_rules(
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> list[Rule]:
    """Build a not-null rule for each required column, named after the column."""
    rules = []
    for name in required_columns:
        impact = IMPACTS.get(name, "Figures that use this column are incomplete.")
        action = ACTIONS.get(name, "Fill in the value at its source.")
        check = Check(name, "HIGH", action, impact, passes_when_clear=True)
        rules.append(Rule(check, F.isnull(name)))
    return rules


def validity_rules() -> list[Rule]:
    """Build the quantity and price rules. They overlap: a zero quantity violates two of them."""
    rule_specs = [
        ("non_positive_quantity", "HIGH", F.col("quantity") <= 0),
        ("zero_quantity", "MEDIUM", F.col("quantity") == 0),
        ("negative_unit_price", "HIGH", F.col("unit_price") < 0),
    ]
    return [
        Rule(Check(name, severity, ACTIONS[name]), predicate)
        for name, severity, predicate in rule_specs
    ]


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single pass over any DataFrame and return one report row per rule."""
    counts = {
        f"rule_{index}": F.count_if(rule.violated) for index, rule in enumerate(rules)
    }
    totals = df.agg(F.count("*").alias("total_records"), *alias_columns(counts))
    return report_checks(
        totals, [(rule.check, name) for rule, name in zip(rules, counts)]
    )


def report_checks(totals: DataFrame, checks: Sequence[tuple[Check, str]]) -> DataFrame:
    """Unpivot one row of counts into a report row per check, given (check, count column) pairs."""

    def build_report_row(check: Check, violations: Column) -> Column:
        return build_struct(
            rule=F.lit(check.name),
            violations=violations.cast("long"),
            severity=F.lit(check.severity),
            status=check.status(violations),
            impact=F.lit(check.impact).cast("string"),
            action=F.lit(check.action).cast("string"),
        )

    report_rows = F.array(
        *[build_report_row(check, F.col(column)) for check, column in checks]
    ).cast(
        "array<struct<rule: string, violations: long, severity: string, status: string,"
        " impact: string, action: string>>"
    )
    pct = percent("violations", "total_records").alias("pct")
    return totals.select("total_records", F.inline(report_rows)).select(
        "rule", "violations", pct, "severity", "status", "impact", "action"
    )
