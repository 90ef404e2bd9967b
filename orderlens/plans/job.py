"""What the ready-made jobs have in common."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.money import decimals_as_doubles
from orderlens.quality.cleaning import clean_orders
from orderlens.sources.tables import read_table

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(build: Job) -> Job:
    """Offer a function on the command line, and present its exact figures as doubles."""

    @functools.wraps(build)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        return decimals_as_doubles(build(spark, data_dir, *args, **options))

    JOBS[build.__name__] = run
    return run


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw orders of a data folder."""
    return read_table(spark, data_dir, "raw_orders")


def read_clean(
    spark: SparkSession, data_dir: str, repeats_only: bool = False
) -> DataFrame:
    """The raw orders of a data folder, cleaned."""
    return clean_orders(read_raw(spark, data_dir), repeats_only)
