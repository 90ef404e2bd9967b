"""Data quality audit: counts of incomplete, invalid and duplicate raw orders, and a quality score.

The score subtracts the three counts from the total, so a row that fails two checks counts twice
and the score can fall below the actual percentage of clean rows, or below zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName, as_column, alias_columns
from orderlens.functions.money import percent, total, sum_columns
from orderlens.functions.predicates import is_invalid, is_missing, is_usable
from orderlens.operators.dedup import mark_duplicates
from orderlens.quality.rules import (
    ACTIONS,
    FAIL,
    PASS,
    Check,
    Rule,
    evaluate_rules,
    missing_value_rules,
    report_checks,
    validity_rules,
)
from orderlens.schema import LONG, PERCENT, REQUIRED_COLUMNS, TEXT, TRANSACTION_KEY

PASS_SCORE = 80
AUDIT_COUNTS = ("total_records", "missing_rows", "invalid_rows", "duplicate_rows")
SCORE_TYPES = {
    **dict.fromkeys(AUDIT_COUNTS, LONG),
    "quality_score": PERCENT,
    "status": TEXT,
}


def total_records() -> Column:
    """Return an aggregate counting all rows, the denominator of every quality percentage."""
    return F.count("*").alias("total_records")


def missing_rows(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return an aggregate counting rows (not cells) with a null in any required column."""
    return F.count_if(is_missing(required)).alias("missing_rows")


def invalid_rows() -> Column:
    """Return an aggregate counting rows with an invalid quantity or price."""
    return F.count_if(is_invalid()).alias("invalid_rows")


def duplicate_rows(keys: Sequence[str] = TRANSACTION_KEY) -> Column:
    """Return an aggregate counting duplicates, excluding the first row per key."""
    # Without the struct, count_distinct would skip every key that contains a null.
    return (F.count("*") - F.count_distinct(F.struct(*keys))).alias("duplicate_rows")


def score_status(score: ColumnOrName, threshold: float = PASS_SCORE) -> Column:
    """Return PASS if the score meets the threshold, or FAIL if it is lower or null."""
    return F.when(as_column(score) >= threshold, PASS).otherwise(FAIL)


def clean_estimate() -> Column:
    """Estimate clean rows as the total minus the missing, invalid and duplicate counts."""
    return F.expr("total_records - missing_rows - invalid_rows - duplicate_rows")


def with_score(counts: DataFrame, threshold: float = PASS_SCORE) -> DataFrame:
    """Add ``quality_score`` and ``status`` to a table of the four audit counts."""
    scored = counts.withColumn(
        "quality_score", percent(clean_estimate(), "total_records")
    )
    return scored.withColumn("status", score_status("quality_score", threshold))


def audit_counts(
    orders: DataFrame,
    by: Sequence[ColumnOrName] = (),
    required: Sequence[str] = REQUIRED_COLUMNS,
    keys: Sequence[str] = TRANSACTION_KEY,
) -> DataFrame:
    """Compute the four audit counts for the whole table, or independently per ``by`` group."""
    return orders.groupBy(*by).agg(
        total_records(), missing_rows(required), invalid_rows(), duplicate_rows(keys)
    )


def quality_summary(
    raw: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    keys: Sequence[str] = TRANSACTION_KEY,
    threshold: float = PASS_SCORE,
) -> DataFrame:
    """Return one row with the four audit counts, clean estimate, score and pass/fail status."""
    return _summarize(audit_counts(raw, required=required, keys=keys), threshold)


def row_flags(raw: DataFrame) -> DataFrame:
    """Add the audit's independent missing, invalid and duplicate flags to every row."""
    flags = {"is_missing": is_missing(), "is_invalid": is_invalid()}
    return mark_duplicates(raw.withColumns(flags))


def missing_profile(
    raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Profile nulls in each required column, with their impact and recommended action."""
    return evaluate_rules(raw, missing_value_rules(required))


def rule_violations(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Count the rows that violate each rule (default: the quantity and price rules)."""
    return evaluate_rules(raw, validity_rules() if rules is None else rules).drop(
        "impact"
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Report duplicate counts by transaction key and by order ID."""
    return _report_duplicates(audit_metrics(raw))


def run_summary(raw: DataFrame) -> DataFrame:
    """Return one row with the raw row count, exact clean row count and quality score."""
    return with_score(audit_metrics(raw)).select(
        F.col("total_records").alias("raw_rows"), "clean_rows", "quality_score"
    )


def audit_metrics(raw: DataFrame) -> DataFrame:
    """Compute all audit metrics as one row in a single scan of the orders.

    Rows are pre-aggregated by transaction key before the shuffle. Counting duplicate order IDs
    requires a second shuffle, which the optimizer prunes when that column is unused.
    """
    rules = {**_missing_value_metrics(), **_validity_metrics()}
    transactions = raw.groupBy(*TRANSACTION_KEY).agg(
        total_records(),
        missing_rows(),
        invalid_rows(),
        *alias_columns(
            {name: F.count_if(rule.violated) for name, rule in rules.items()}
        ),
        F.bool_or(is_usable()).alias("survives"),
    )
    additive_cols = ["total_records", "missing_rows", "invalid_rows", *rules]
    row_count = total("total_records")
    return transactions.agg(
        *sum_columns(additive_cols),
        (row_count - F.count("*")).alias("duplicate_rows"),
        (row_count - F.count_distinct(F.struct("order_id"))).alias(
            "duplicate_order_ids"
        ),
        F.count_if("survives").alias("clean_rows"),
    ).withColumn("clean_estimate", clean_estimate())


def metric_table(metrics: DataFrame) -> DataFrame:
    """Unpivot ``audit_metrics`` to one row per ``metric``, with its percentage of all records."""
    return (
        metrics.withColumn("_all", F.col("total_records"))
        .unpivot("_all", metrics.columns, "metric", "records")
        .select("metric", "records", percent("records", "_all").alias("pct"))
    )


def audit_tables(
    metrics: DataFrame, threshold: float = PASS_SCORE
) -> dict[str, DataFrame]:
    """Derive the four audit tables, keyed by name, from ``audit_metrics`` without another scan."""

    def report_rules(rules: dict[str, Rule]) -> DataFrame:
        return report_checks(
            metrics, [(rule.check, name) for name, rule in rules.items()]
        )

    return {
        "quality_summary": _summarize(metrics, threshold),
        "missing_profile": report_rules(_missing_value_metrics()),
        "rule_violations": report_rules(_validity_metrics()).drop("impact"),
        "duplicate_report": _report_duplicates(metrics),
    }


def _missing_value_metrics() -> dict[str, Rule]:
    return {f"missing_{rule.check.name}": rule for rule in missing_value_rules()}


def _validity_metrics() -> dict[str, Rule]:
    return {rule.check.name: rule for rule in validity_rules()}


def _summarize(counts: DataFrame, threshold: float) -> DataFrame:
    counts_with_estimate = counts.select(
        *AUDIT_COUNTS, clean_estimate().alias("clean_estimate")
    )
    return with_score(counts_with_estimate, threshold)


def _report_duplicates(metrics: DataFrame) -> DataFrame:
    checks = [
        (Check(name, "MEDIUM", ACTIONS[name], passes_when_clear=True), name)
        for name in ("duplicate_rows", "duplicate_order_ids")
    ]
    return report_checks(metrics, checks).drop("impact")
