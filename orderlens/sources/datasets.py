"""Write and read Parquet and CSV datasets with a lossless round trip."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import files

FORMATS = ("parquet", "csv")

# Entries Spark writes to a dataset folder: data files, partition folders, markers and checksums.
_DATASET_ENTRY = re.compile(r"\.?(part-.*|\w+=.*|_.*|spark-staging-.*)")

# RFC 4180: a quote is escaped by doubling it, and no other character is special or trimmed.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}


def require_format(file_format: str) -> None:
    """Raise ``ValueError`` if the file format is not supported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}: use one of {', '.join(FORMATS)}"
        )


def write_dataset(
    df: DataFrame, path: str, file_format: str = "parquet", split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df``, then read it back and return it.

    ``split_by`` lists partition columns, which should have low cardinality. Each task writes its
    own file per partition, which avoids a shuffle and keeps skewed values spread across tasks.
    """
    require_format(file_format)
    _require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.partitionBy(*split_by)
    if file_format == "csv":
        writer = writer.options(**_CSV_FILE_OPTIONS)
    writer.save(path, file_format, mode="overwrite", partitionOverwriteMode="static")
    return read_dataset(df.sparkSession, path, df.schema, file_format)


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset written by ``write_dataset``, with columns in ``schema`` order."""
    require_format(file_format)
    reader = spark.read.schema(schema)
    if file_format == "csv":
        # Null is written as an empty field and an empty string as "". Spark reads both as null
        # by default, so set nullValue to a sentinel that matches no real value.
        reader = reader.options(
            **_CSV_FILE_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
    return reader.load(path, file_format).select(*schema.names)


def _require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the folder has non-dataset entries, so a mistyped path cannot delete them."""
    unknown = [
        name
        for name in files.list_names(spark, path)
        if not _DATASET_ENTRY.fullmatch(name)
    ]
    if unknown:
        raise FileExistsError(
            f"{path} is not a dataset and stays as it is: it holds {unknown[0]}"
        )
