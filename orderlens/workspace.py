"""Where jobs keep intermediate results: the shared folder named by ``spark.checkpoint.dir``."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlens import files

_scope_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access.

    Falls back to the warehouse folder if no checkpoint directory is configured. On a cluster, the
    fallback raises ``RuntimeError`` if the warehouse is on a local filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new shared folder removed when the application exits."""
    if not output_dir:
        output_dir = f"{shared_folder(spark)}/orderlens-output-{uuid.uuid4().hex}"
        files.create_managed_folder(spark, output_dir, temporary=True)
        logging.getLogger(__name__).info(
            "No output folder is named: %s is temporary", output_dir
        )
    return output_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, removed when the current ``scratch_scope`` or application exits."""
    folder = f"{shared_folder(spark)}/orderlens-scratch-{uuid.uuid4().hex}"
    files.create_managed_folder(spark, folder, temporary=True)
    _scope_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, unless it is already materialized.

    This truncates the lineage, and the result survives executor loss. Downstream steps benefit
    from column pruning, and Spark has accurate size statistics for choosing a join strategy.
    """
    return df if df in _materialized_paths else _store(df)


def materialized_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``materialize``."""
    return files.size_in_bytes(
        materialized_df.sparkSession, _materialized_paths[materialized_df]
    )


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``materialize``. It must not be read again."""
    files.remove_managed_folder(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, remove the scratch folders and materialized data created inside the block.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives
    the block.
    """
    outer_context, folders = copy_context(), []
    token = _scope_folders.set(folders)
    try:
        yield partial(outer_context.run, _store)
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            files.remove_managed_folder(spark, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of the block. An existing cache is left as is."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def _store(df: DataFrame) -> DataFrame:
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df
