"""Helpers for running NumPy code on Arrow batches with bounded memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.schema import schema_of
from orderlens.workspace import shared_folder

# Keep slices small because intermediate arrays are many times larger than the input text.
SLICE_BYTES = 2 * 1024**2

Batches = Iterable[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package_dir = Path(files.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    name = f"{package_dir.name}-code-{uuid.uuid4().hex}"
    folder = f"{shared_folder(spark)}/{name}"
    files.create_managed_folder(spark, folder, temporary=True)
    files.write_bytes(spark, f"{folder}/{name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}.zip")
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply ``mapInArrow`` after distributing this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1``, ... to avoid special characters and duplicate names."""
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[pa.Array]],
    added_schema: StructType,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Append the columns produced by applying ``compute`` to slices of ``input_cols``.

    Spark cannot prune columns across a Python UDF, so list any that are not needed downstream in
    ``dropping``.
    """
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in (*added_schema.names, *dropping)
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    schema = schema_of(**{f"_{i}": field.dataType for i, field in enumerate(fields)})

    def add_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, input_indices[0]):
            computed = compute(*(batch.column(i) for i in input_indices))
            yield pa.record_batch(
                [*(batch.column(i) for i in passthrough_indices), *computed],
                schema.names,
            )

    return map_batches(rename_columns_by_position(df), add_columns, schema).toDF(
        *[field.name for field in fields]
    )


def slice_batches(batches: Batches, column: int | str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of data in a text or list column.

    Rows are never split, so a single large row can exceed the target size.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
                np.int64
            )
        else:
            sizes = pc.binary_length(values.cast(pa.binary())).fill_null(0).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        for start, end in pairwise(run_bounds(byte_offsets // SLICE_BYTES)):
            yield batch[start:end]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to at least ``min_rows`` rows. The last may be smaller, but not empty."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``keys`` to about ``target_rows`` rows without splitting groups."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        group_starts = group_bounds(batch, keys)[:-1]
        split_points = group_starts[run_bounds(group_starts // target_rows)[:-1]]
        for start, end in pairwise(split_points):
            yield batch[start:end]
        buffer = [batch[start:] for start in split_points[-1:]]
    yield from buffer


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the ``run_bounds`` of the key columns."""
    return run_bounds(*(batch.column(key).to_numpy() for key in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def flatten(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), np.append(
        0, np.cumsum(lengths)
    )
