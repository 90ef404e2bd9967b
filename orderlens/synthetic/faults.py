"""Fault injection with exact counts, for testing the data quality checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.draws import DEFAULT_SEED, draw, random_choice
from orderlens.operators.ranking import with_rank
from orderlens.operators.sampling import SampleSize, choose_exactly
from orderlens.synthetic.orders import generate_orders

_MAX_ROW_ID = 2**63 - 1


@dataclass(frozen=True)
class Fault:
    """Overwrite ``column`` in ``size`` random rows with one of ``values`` (null by default).

    If ``flag`` is set, a boolean column of that name marks the sampled rows.
    """

    column: str
    size: SampleSize
    values: Sequence = (None,)
    flag: str | None = None


# Default faults: the fraction of rows each one affects, and the invalid values to inject.
MISSING_VALUES = (
    Fault("customer_id", SampleSize(rate=0.04), flag="customer_hit"),
    Fault("unit_price", SampleSize(rate=0.03), flag="price_hit"),
    Fault("region", SampleSize(rate=0.02), flag="region_hit"),
)
INVALID_VALUES = (
    Fault("quantity", SampleSize(rate=0.024), values=(-5, -1, 0), flag="quantity_hit"),
    Fault("unit_price", SampleSize(rate=0.016), values=(-99, -1), flag="price_hit"),
)
STANDARD_FAULTS = (*MISSING_VALUES, *INVALID_VALUES)
DUPLICATE_SAMPLE_SIZE = SampleSize(rate=0.03)


def inject_faults(
    df: DataFrame, faults: Sequence[Fault], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply the faults in order. Each samples its rows independently, so they can overlap."""
    by_name = {
        f"{step}:{f.column}:{list(f.values)}": f for step, f in enumerate(faults)
    }
    masks = choose_exactly(
        df, {name: fault.size for name, fault in by_name.items()}, seed
    )
    for name, fault in by_name.items():
        value = random_choice(fault.values, draw("row_id", seed, f"value of {name}"))
        value = value.cast(df.schema[fault.column].dataType)
        df = df.withColumn(
            fault.column, F.when(masks[name], value).otherwise(F.col(fault.column))
        )
        if fault.flag:
            df = df.withColumn(fault.flag, masks[name])
    return df


def inject_nulls(
    df: DataFrame, column: str, size: SampleSize, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``column`` to null in a random sample of rows."""
    return inject_faults(df, [Fault(column, size)], seed)


def inject_values(
    df: DataFrame,
    column: str,
    values: Sequence,
    size: SampleSize,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite ``column`` in a random sample of rows, choosing from ``values`` for each row."""
    return inject_faults(df, [Fault(column, size, values)], seed)


def inject_duplicates(
    df: DataFrame, size: SampleSize = DUPLICATE_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append one duplicate of each randomly sampled row, with the original's ID in ``copy_of``.

    A duplicate's ``row_id`` is the original's offset by the size of the ID range, so it sorts after
    every original. If that would overflow, duplicates get sequential IDs after the maximum instead.
    """
    is_sampled = choose_exactly(df, {"copy": size}, seed)["copy"]
    min_id, max_id = df.agg(
        F.zeroifnull(F.min("row_id")), F.zeroifnull(F.max("row_id"))
    ).first()
    id_offset = max_id - min_id + 1

    duplicates = df.filter(is_sampled).withColumn("copy_of", F.col("row_id"))
    if max(id_offset, max_id + id_offset) <= _MAX_ROW_ID:
        duplicates = duplicates.withColumn("row_id", F.col("row_id") + id_offset)
    else:
        duplicates = with_rank(duplicates, ["copy_of"], "row_id")
        duplicates = duplicates.withColumn("row_id", F.col("row_id") + max_id)
    return df.unionByName(duplicates, allowMissingColumns=True)


def generate_dirty_orders(
    price_list: DataFrame,
    n: int = 500,
    seed: int = DEFAULT_SEED,
    faults: Sequence[Fault] = STANDARD_FAULTS,
    duplicate_size: SampleSize = DUPLICATE_SAMPLE_SIZE,
) -> DataFrame:
    """Generate ``n`` orders, inject ``faults``, then append duplicates that retain any faults."""
    orders = generate_orders(price_list, n, seed)
    dirty_orders = inject_faults(orders, faults, seed)
    return inject_duplicates(dirty_orders, duplicate_size, seed).select(*orders.columns)
