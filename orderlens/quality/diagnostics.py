"""Data quality diagnostics: where issues originate, how they overlap and their revenue impact."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.columns import alias_columns, build_struct
from orderlens.functions.money import percent, total, sum_columns
from orderlens.functions.predicates import (
    is_invalid,
    is_missing,
    is_usable,
    rejection_reason,
)
from orderlens.operators.dedup import keep_first
from orderlens.quality.audit import AUDIT_COUNTS, with_score
from orderlens.quality.cleaning import clean_orders, drop_incomplete
from orderlens.schema import ORDER_COLUMNS, REQUIRED_COLUMNS, TRANSACTION_KEY
from orderlens.sources.conform import enrich, with_month, with_revenue

# Maps each dimension to its source column.
_SEGMENT_COLUMNS = {
    "month": "month",
    "region": "region",
    "product": "product",
    "customer": "customer_id",
}


def quality_by_segment(raw: DataFrame) -> DataFrame:
    """Compute the audit counts and quality score per month, region, product and customer.

    Duplicates are identified across the whole table. A segment's duplicate count is its row count
    minus its first occurrences, which avoids joining a duplicate flag back to the orders.
    """
    all_rows = raw.withColumns(
        {
            "total_records": F.lit(1),
            "missing_rows": is_missing().cast("int"),
            "invalid_rows": is_invalid().cast("int"),
            "duplicate_rows": F.lit(1),
        }
    )
    first_rows = keep_first(raw).withColumn("duplicate_rows", F.lit(-1))
    combined = with_month(all_rows.unionByName(first_rows, allowMissingColumns=True))

    segment_cols = alias_columns(_SEGMENT_COLUMNS)
    segments = combined.unpivot(list(AUDIT_COUNTS), segment_cols, "dimension", "member")
    return with_score(
        segments.groupBy("dimension", "member").agg(*sum_columns(AUDIT_COUNTS))
    )


def fault_spikes(
    raw: DataFrame, trailing_days: int = 28, z_threshold: float = 4
) -> DataFrame:
    """Detect likely incidents: order dates with a fault rate far above the trailing baseline.

    ``z_score`` comes from a two-proportion z-test of the day against its whole trailing window, so
    a low-volume day needs a much higher rate than a high-volume day to be flagged.
    """
    fault_conditions = {
        **{f"missing_{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        "invalid": is_invalid(),
    }
    daily_counts = (
        drop_incomplete(raw, ["order_date"])
        .groupBy("order_date")
        .agg(
            F.count("*").alias("records"),
            *alias_columns(
                {name: F.count_if(cond) for name, cond in fault_conditions.items()}
            ),
        )
        .unpivot(
            ["order_date", "records"], list(fault_conditions), "fault", "faulty_rows"
        )
    )

    date_window = Window.partitionBy("fault").orderBy(F.unix_date("order_date"))
    trailing_window = date_window.rangeBetween(-trailing_days, -1)
    row_count = F.col("records")
    fault_count = F.col("faulty_rows")
    baseline_rows = F.sum(row_count).over(trailing_window)
    baseline_faults = F.sum(fault_count).over(trailing_window)
    pooled_rate = (fault_count + baseline_faults) / (row_count + baseline_rows)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_rows)
    )
    return daily_counts.select(
        "order_date",
        "fault",
        row_count,
        fault_count,
        percent(fault_count, row_count).alias("pct"),
        percent(baseline_faults, baseline_rows).alias("usual_pct"),
        F.try_divide(
            fault_count / row_count - baseline_faults / baseline_rows, std_error
        ).alias("z_score"),
    ).filter(F.col("z_score") > z_threshold)


def score_reconciliation(raw: DataFrame) -> DataFrame:
    """Count rows per combination of faults, with each one's contribution to the estimation error.

    The ``gap`` column sums to the actual clean row count minus the audit's estimate. The counts
    are derived from per-transaction aggregates, so individual rows never need to be flagged.
    """
    first_usable_row_id = F.min(F.when(is_usable(), F.col("row_id")))
    transactions = raw.groupBy(*TRANSACTION_KEY).agg(
        F.count_if(is_missing()).alias("incomplete"),
        F.count_if(~is_missing()).alias("complete"),
        F.min_by(is_missing(), "row_id").alias("first_missing"),
        first_usable_row_id.eqNullSafe(F.min("row_id")).alias("first_clean"),
        F.zeroifnull((first_usable_row_id > F.min("row_id")).cast("long")).alias(
            "clean_copies"
        ),
    )

    def build_category(
        records: Column, missing: Column | bool, duplicate: bool, clean: Column | bool
    ):
        return build_struct(
            is_missing=F.lit(missing),
            is_invalid=is_invalid(),
            is_duplicate=F.lit(duplicate),
            is_clean=F.lit(clean),
            records=records.cast("long"),
        )

    first_missing = F.col("first_missing")
    clean_duplicates = F.col("clean_copies")
    incomplete_duplicates = F.col("incomplete") - first_missing.cast("long")
    complete_duplicates = F.col("complete") - (~first_missing).cast("long")
    categories = F.array(
        build_category(
            F.lit(1), missing=first_missing, duplicate=False, clean=F.col("first_clean")
        ),
        build_category(clean_duplicates, missing=False, duplicate=True, clean=True),
        build_category(
            complete_duplicates - clean_duplicates,
            missing=False,
            duplicate=True,
            clean=False,
        ),
        build_category(
            incomplete_duplicates, missing=True, duplicate=True, clean=False
        ),
    )

    fault_flags = ("is_missing", "is_invalid", "is_duplicate")
    records = F.col("records")
    return (
        transactions.select(F.inline(categories))
        .filter(records > 0)
        .groupBy(*fault_flags, "is_clean")
        .agg(F.sum(records).alias("records"))
        .withColumn(
            "estimate",
            records * (1 - sum(F.col(flag).cast("int") for flag in fault_flags)),
        )
        .withColumn("gap", records * F.col("is_clean").cast("int") - F.col("estimate"))
    )


def cleaning_revenue_impact(raw: DataFrame) -> DataFrame:
    """Break down each month's raw row count and revenue by cleaning outcome.

    Every usable row is first counted as a duplicate. The clean totals are then subtracted from
    ``duplicate`` and added to ``clean``, which avoids flagging the first row of each transaction.
    """
    measures = {
        "records": F.count("*"),
        "unvalued_rows": F.count_if(F.isnull("revenue")),
        "revenue": total("revenue"),
    }
    outcome = F.coalesce(rejection_reason(), F.lit("duplicate")).alias("outcome")
    raw_totals = (
        enrich(raw)
        .groupBy("month", outcome)
        .agg(*alias_columns(measures), F.lit(1).alias("sign"))
    )

    outcome_signs = F.array(
        build_struct(outcome=F.lit("duplicate"), sign=F.lit(-1)),
        build_struct(outcome=F.lit("clean"), sign=F.lit(1)),
    )
    adjustments = (
        clean_orders(raw)
        .groupBy("month")
        .agg(*alias_columns(measures))
        .select("*", F.inline(outcome_signs))
    )
    return (
        raw_totals.unionByName(adjustments)
        .groupBy("month", "outcome")
        .agg(
            *alias_columns(
                {name: F.sum(F.col("sign") * F.col(name)) for name in measures}
            )
        )
        .filter(F.col("records") > 0)
    )


def column_profile(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Profile each column: null, blank and distinct counts, min, max and most frequent value.

    Each column is scanned and aggregated separately, so a task holds only one column's values and
    needs no sort. Materialize ``df`` first if it is expensive to compute. Values are compared in
    their native type and cast to string only for output.
    """
    return reduce(DataFrame.union, [_profile_column(df, name) for name in columns])


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    value, row_count = F.col("value"), F.col("rows")
    frequencies = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
    is_text = isinstance(df.schema[name].dataType, StringType)
    is_blank = F.trim(value) == "" if is_text else F.lit(False)
    most_frequent = F.min(
        F.when(value.isNotNull(), build_struct(fewer_rows=-row_count, value=value))
    )
    return frequencies.agg(
        F.lit(name).alias("column_name"),
        total(F.when(value.isNull(), row_count)).alias("null_rows"),
        total(F.when(is_blank, row_count)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        most_frequent["value"].cast("string").alias("top_value"),
        F.zeroifnull(-most_frequent["fewer_rows"]).alias("top_rows"),
    )


def unknown_references(
    raw: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find order values missing from the reference tables, with their row counts and revenue.

    ``reference_tables`` maps each string column to check to a table with a column of the same name.
    These tables are unioned and aggregated with the orders. An anti-join would be no cheaper, and
    the optimizer may push it below the aggregate, where a hot key would cause skew.
    """
    group_keys = ["column_name", "unknown_value"]
    combined = with_revenue(raw).unpivot(
        ["row_id", "revenue"], list(reference_tables), *group_keys
    )
    for name, reference_table in reference_tables.items():
        reference_values = reference_table.select(F.lit(name), name).toDF(*group_keys)
        combined = combined.unionByName(reference_values, allowMissingColumns=True)
    value_stats = combined.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        F.min("row_id").alias("first_row_id"),
        total("revenue").alias("revenue"),
        F.bool_or(F.isnull("row_id")).alias("listed"),
    )
    return value_stats.filter(F.isnotnull("unknown_value") & ~F.col("listed")).drop(
        "listed"
    )
