"""Helpers for creating the Spark session, reading its settings and running concurrent actions."""

import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlens import files

Name = TypeVar("Name")
Result = TypeVar("Result")

# Each sort in a task needs about ten times the rows' on-disk size in memory.
INPUT_BYTES_PER_TASK = 8 * 1024**2
_FILES_TO_SIZE = 100


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Master and settings come from ``spark-submit`` or its defaults."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the input file size of ``df``, keeping input per task bounded.

    Large file lists are sampled. Without input files, fall back to the shuffle partition count.
    """
    spark = df.sparkSession
    paths = sorted(df.inputFiles())
    if not paths:
        return shuffle_partitions(spark)
    sample = paths[:: math.ceil(len(paths) / _FILES_TO_SIZE)]
    mean_size = sum(files.size_in_bytes(spark, unquote(path)) for path in sample) / len(
        sample
    )
    task_count = math.ceil(mean_size * len(paths) / INPUT_BYTES_PER_TASK)
    return max(task_count, spark.sparkContext.defaultParallelism)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent actions concurrently so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
