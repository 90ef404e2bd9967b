"""Test data jobs: synthetic order generation, sampling and fault injection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.operators import sampling
from orderlens.operators.sampling import SampleSize
from orderlens.plans.job import job, read_raw
from orderlens.sources.conform import enrich
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import read_table
from orderlens.synthetic import faults, orders
from orderlens.synthetic.faults import Fault
from orderlens.workspace import output_folder


@job
def generate_orders(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    start: str = orders.FIRST_DAY,
    end: str = orders.LAST_DAY,
) -> DataFrame:
    """Generate valid orders from the price list; ``n`` defaults to the raw order count."""
    price_list = read_table(spark, data_dir, "price_list")
    return orders.generate_orders(
        price_list, _resolve_row_count(spark, data_dir, n), seed, start, end
    )


@job
def generate_dirty_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    fault_rates: Sequence[float] = tuple(
        fault.size.rate for fault in faults.STANDARD_FAULTS
    ),
    copy_rate: float = faults.DUPLICATE_SAMPLE_SIZE.rate,
) -> DataFrame:
    """Write synthetic orders with known counts of nulls, invalid values and duplicates."""
    fault_specs = [
        replace(fault, size=SampleSize(rate=rate))
        for fault, rate in zip(faults.STANDARD_FAULTS, fault_rates, strict=True)
    ]
    price_list = read_table(spark, data_dir, "price_list")
    dirty_orders = faults.generate_dirty_orders(
        price_list,
        _resolve_row_count(spark, data_dir, n),
        seed,
        fault_specs,
        SampleSize(rate=copy_rate),
    )
    return write_dataset(
        enrich(dirty_orders), f"{output_folder(spark, output_dir)}/generated_orders"
    )


@job
def price_orders(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, strict: bool = False
) -> DataFrame:
    """Assign each raw order a synthetic price within 10% of its product's list price."""
    price_list = read_table(spark, data_dir, "price_list")
    order_products = read_raw(spark, data_dir).select("row_id", "product")
    return orders.price_orders(order_products, price_list, seed=seed, strict=strict)


@job
def sample_rows(
    spark: SparkSession, data_dir: str, k: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact number of raw orders for a spot check."""
    return sampling.sample_rows(read_raw(spark, data_dir), k, seed)


@job
def sample_rows_by_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.03, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of the raw orders reproducibly."""
    return sampling.sample_by_rate(read_raw(spark, data_dir), rate, seed)


@job
def inject_nulls(
    spark: SparkSession,
    data_dir: str,
    column: str | None = None,
    count: int | None = None,
    rate: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``column`` (default: the three required columns) to null in sampled orders."""
    fault_specs = _resolve_faults(faults.MISSING_VALUES, column, [None], count, rate)
    return faults.inject_faults(read_raw(spark, data_dir), fault_specs, seed)


@job
def inject_values(
    spark: SparkSession,
    data_dir: str,
    column: str | None = None,
    values: Sequence[str] = (),
    count: int | None = None,
    rate: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject ``values`` (default: invalid quantities and prices) into sampled orders."""
    fault_specs = _resolve_faults(faults.INVALID_VALUES, column, values, count, rate)
    return faults.inject_faults(read_raw(spark, data_dir), fault_specs, seed)


@job
def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    count: int | None = None,
    rate: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append duplicates of a given number or fraction of the orders (default: 3%)."""
    size = (
        faults.DUPLICATE_SAMPLE_SIZE
        if count is None and rate is None
        else SampleSize(count, rate)
    )
    return faults.inject_duplicates(read_raw(spark, data_dir), size, seed)


def _resolve_faults(
    default_faults: Sequence[Fault],
    column: str | None,
    values: Sequence,
    count: int | None,
    rate: float | None,
) -> Sequence[Fault]:
    if column is not None:
        return [Fault(column, SampleSize(count, rate), values, flag=f"{column}_hit")]
    if count is not None or rate is not None or any(values):
        raise ValueError("Name the column to spoil")
    return default_faults


def _resolve_row_count(spark: SparkSession, data_dir: str, n: int | None) -> int:
    return read_raw(spark, data_dir).count() if n is None else n
