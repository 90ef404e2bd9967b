"""Metadata-driven checks stored in a ``quality_rules`` table of any size.

Rules are joined as data rather than compiled into the query plan. The audited table is aggregated
to value counts, in which each rule's threshold or allowed values are looked up.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from orderlens.functions.columns import any_of, build_struct
from orderlens.functions.money import percent, total
from orderlens.operators.ranking import with_running_totals
from orderlens.quality.rules import severity_status
from orderlens.schema import INT, TEXT
from orderlens.workspace import materialize

ERROR = "ERROR"

# Measures: the properties of a column's values that are counted and that rules compare against.
_NULLNESS = "nullness"
_NUMBER = "number"
_LENGTH = "length"
_TEXT = "text"
_MEASURES = {
    _NULLNESS: lambda name: F.isnull(name).cast(INT),
    _NUMBER: F.col,
    _LENGTH: F.length,
}
_MEASURE_KEYS = ["column_name", "measure"]
_LIMIT_OPERATORS = {"lt": operator.lt, "le": operator.le, "gt": operator.gt}


def evaluate_stored_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one report row per rule from one scan of ``df``. Inapplicable rules report ERROR."""
    rules = _as_comparisons(rules_df, df.schema)
    value_counts = materialize(_count_values(df, rules))

    allowed_value = F.explode(F.array_distinct("allowed_values")).alias("text")
    allowed_counts = (
        rules.filter(F.col("comparison") == "not_in")
        .select("rule_name", "column_name", allowed_value)
        .join(value_counts, ["column_name", "text"])
        .groupBy("rule_name")
        .agg(F.sum("rows").alias("allowed"))
    )
    matched_count = (
        F.when(F.col("operator") == "eq", F.col("rows"))
        .when(F.col("operator") == "le", F.col("up_to"))
        .when(F.col("operator") == "lt", F.col("up_to") - F.col("rows"))
        .otherwise(F.col("measured") - F.col("up_to"))
    )
    violations = matched_count - F.zeroifnull("allowed")
    status = F.when(violations.isNull(), ERROR).otherwise(
        severity_status(F.col("severity"))
    )
    return (
        rules.join(
            _cumulative_counts_at_thresholds(value_counts, rules),
            [*_MEASURE_KEYS, "number"],
            "left",
        )
        .join(allowed_counts, "rule_name", "left")
        .withColumn(
            "all_rows",
            value_counts.filter(F.isnull("measure")).select(total("rows")).scalar(),
        )
        .select(
            "rule_name",
            violations.alias("violations"),
            percent(violations, "all_rows").alias("pct"),
            "severity",
            status.alias("status"),
            "impact",
            "advice",
        )
    )


def filter_passing_rows(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that pass every applicable rule.

    Only the strictest threshold per column and comparison matters, and these form a single filter.
    Forbidden numbers are applied with anti-joins and allowed strings with semi-joins.
    """
    rules = _as_comparisons(rules_df, df.schema).dropna(subset=["measure"])
    strictest_threshold = F.when(F.col("operator") == "gt", F.min("number")).otherwise(
        F.max("number")
    )
    rule_groups = rules.groupBy(*_MEASURE_KEYS, "comparison", "operator").agg(
        strictest_threshold, F.count("*")
    )

    violation_conditions, passing_rows = [], df
    for (
        name,
        measure,
        comparison,
        op_name,
        threshold,
        rule_count,
    ) in rule_groups.collect():
        column_rules = rules.filter(
            (F.col("column_name") == name) & (F.col("comparison") == comparison)
        )
        if comparison == "is_null":
            violation_conditions.append(F.isnull(name))
        elif comparison == "eq":
            passing_rows = passing_rows.join(
                column_rules.select(F.col("number").alias(name)), name, "anti"
            )
        elif comparison == "not_in":
            allowed_or_null = F.array_distinct(
                F.array_append("allowed_values", F.lit(None).cast(TEXT))
            )
            allowed_counts = (
                column_rules.select(F.explode(allowed_or_null).alias("_allowed"))
                .groupBy("_allowed")
                .count()
            )
            allowed_by_all = allowed_counts.filter(F.col("count") == rule_count).select(
                "_allowed"
            )
            passing_rows = passing_rows.join(
                materialize(allowed_by_all), F.equal_null(name, "_allowed"), "semi"
            )
        else:
            violation_conditions.append(
                _LIMIT_OPERATORS[op_name](_MEASURES[measure](name), threshold)
            )
    return passing_rows.filter(~any_of(violation_conditions).eqNullSafe(True)).select(
        *df.columns
    )


def _as_comparisons(rules_df: DataFrame, schema: StructType) -> DataFrame:
    """Normalize rules to (``measure``, ``operator``, ``number``); inapplicable ones get a null measure.

    A ``not_in`` rule matches all non-null values; the caller must subtract the allowed ones.
    """

    def column_has_type(data_type: type) -> Column:
        names = [
            field.name for field in schema if isinstance(field.dataType, data_type)
        ]
        return F.col("column_name").isin(names)

    def has_comparison(*comparisons: str) -> Column:
        return F.col("comparison").isin(*comparisons)

    has_threshold = F.isnotnull("threshold")
    has_values = F.isnotnull("allowed_values")
    measure = (
        F.when(has_comparison("is_null") & column_has_type(object), _NULLNESS)
        .when(
            has_comparison("not_in") & column_has_type(StringType) & has_values,
            _NULLNESS,
        )
        .when(
            has_comparison("longer_than") & column_has_type(StringType) & has_threshold,
            _LENGTH,
        )
        .when(
            has_comparison("eq", *_LIMIT_OPERATORS)
            & column_has_type(NumericType)
            & has_threshold,
            _NUMBER,
        )
    )
    op_name = F.when(has_comparison("longer_than"), "gt").when(
        has_comparison(*_LIMIT_OPERATORS), F.col("comparison")
    )
    operand = (
        F.when(has_comparison("is_null"), 1)
        .when(has_comparison("not_in"), 0)
        .otherwise(F.col("threshold"))
    )
    return rules_df.withColumns(
        {"measure": measure, "operator": op_name.otherwise("eq"), "number": operand}
    )


def _count_values(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Count ``rows`` per value of each measure the rules use; a null measure holds the total."""

    def build_value_struct(name: str | None, measure: str | None) -> Column:
        number = (
            _MEASURES[measure](name) if measure in _MEASURES else F.lit(None).cast(INT)
        )
        text = F.col(name) if measure == _TEXT else F.lit(None).cast(TEXT)
        key_fields = {
            key: F.lit(value).cast(TEXT)
            for key, value in zip(_MEASURE_KEYS, (name, measure))
        }
        return build_struct(**key_fields, number=number, text=text)

    # Safe to collect: there are at most a few rows per column of ``df``.
    rule_specs = (
        rules.select(*_MEASURE_KEYS, "comparison").dropna().distinct().collect()
    )
    column_measures = {(name, measure) for name, measure, _ in rule_specs}
    column_measures |= {
        (name, _TEXT) for name, _, comparison in rule_specs if comparison == "not_in"
    }
    unpivoted = df.select(
        F.inline(
            F.array(
                build_value_struct(None, None),
                *[build_value_struct(*pair) for pair in sorted(column_measures)]
            )
        )
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))


def _cumulative_counts_at_thresholds(
    value_counts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute ``rows``, cumulative ``up_to`` and total ``measured`` per value and threshold."""
    value_keys = [*_MEASURE_KEYS, "number"]
    histogram = value_counts.unionByName(
        rules.select(*value_keys), allowMissingColumns=True
    ).dropna(subset=value_keys)
    histogram = histogram.groupBy(*value_keys).agg(total("rows").alias("rows"))
    measure_totals = histogram.groupBy(*_MEASURE_KEYS).agg(
        F.sum("rows").alias("measured")
    )
    cumulative_counts = with_running_totals(
        histogram, ["number"], {"up_to": F.col("rows")}, within=_MEASURE_KEYS
    )
    return cumulative_counts.join(measure_totals, _MEASURE_KEYS)
