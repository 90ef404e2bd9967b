"""Approximate sales metrics from sketches and samples, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import key_hash
from orderlens.functions.draws import DEFAULT_SEED, draw
from orderlens.functions.money import total
from orderlens.quality.cleaning import clean_orders
from orderlens.sales.trends import filter_dated_orders
from orderlens.schema import TRANSACTION_KEY
from orderlens.sources.tables import with_null_row

# 2^15 registers take 16 KB and have a standard error below 0.6%.
_CUSTOMER_SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(clean: DataFrame) -> DataFrame:
    """Return the row count and a fixed-size, mergeable customer HLL sketch per region and month."""
    # Hash the IDs because the sketch ignores empty strings, which are valid customer IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _CUSTOMER_SKETCH_BITS)
    return (
        filter_dated_orders(clean)
        .groupBy("region", "month")
        .agg(F.count("*").alias("clean_rows"), sketch.alias("customers"))
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by region and month from sketches. Null means all values."""
    return (
        with_null_row(sketches)
        .cube("region", "month")
        .agg(
            total("clean_rows").alias("clean_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
            (F.grouping("region") + F.grouping("month") == 2).alias("overall"),
        )
        .filter(F.col("overall") | (F.col("clean_rows") > 0))
        .drop("overall")
    )


def approx_order_value_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order revenue per region and overall (null region)."""
    values = clean.filter(F.isnotnull("discount")).select(
        "region", F.col("revenue").cast("double")
    )
    quantiles = F.percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_null_row(values)
        .rollup("region")
        .agg(
            F.count("revenue").alias("valued_rows"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
            (F.grouping("region") == 1).alias("overall"),
        )
        .filter(F.col("overall") | (F.col("valued_rows") > 0))
        .drop("overall")
    )


def approx_monthly_revenue(
    raw: DataFrame, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate monthly clean revenue and its standard error from a sample of transactions.

    Sampling hashes the transaction key, so duplicates are kept or dropped together and do not
    increase a transaction's chance of being selected. Only the sample is shuffled.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"The rate must be above 0 and at most 1, not {rate}")
    sample = clean_orders(
        raw.filter(draw(key_hash(TRANSACTION_KEY), seed, "preview") < rate)
    )
    sum_of_squares = total(F.pow("revenue", 2))
    return (
        filter_dated_orders(sample)
        .groupBy("month")
        .agg(
            F.count("*").alias("sampled_rows"),
            (total("revenue") / rate).alias("revenue"),
            (F.sqrt((1 - rate) * sum_of_squares) / rate).alias("standard_error"),
        )
    )
