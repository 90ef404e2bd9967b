"""Read input tables with their declared schemas.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.schema import TABLES


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The source"
) -> None:
    """Raise an error listing any missing columns. As in Spark, names are case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema.

    Spark would fill a missing column with nulls, which an audit would then report as missing
    values, so the file schema is validated first. The files are listed a second time only if
    their types differ from the declared ones.
    """
    try:
        df = spark.read.parquet(path)
        require_columns(df, schema.names, path)
        if {(field.name, field.dataType.simpleString()) for field in schema} <= set(
            df.dtypes
        ):
            return df.select(*schema.names)
    except AnalysisException as error:
        # Treat a folder with no files yet as an empty table.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in ``orderlens.schema.TABLES``."""
    return read_with_schema(spark, table_path(data_dir, name), TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a declared table as a stream that also picks up files added to it later."""
    schema = read_table(spark, data_dir, name).schema
    # The file source treats a plain path as a folder; a glob also matches a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    # By default Spark silently skips files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Add an all-null row so a cube over empty input has a grand total. Aggregates skip nulls."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)
