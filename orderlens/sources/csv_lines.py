"""Read depot CSV order files line by line so that a malformed line does not affect others."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import files
from orderlens.functions.columns import any_of, alias_columns
from orderlens.operators.ranking import with_running_totals
from orderlens.schema import DATE, DISCOUNT, LONG, ORDER_TYPES, PRICE, TEXT, schema_of
from orderlens.sources.datasets import CSV_DIALECT
from orderlens.sources.tables import empty_table

LOADED = "loaded"
# Columns that identify a line's source file.
FILE_COLUMNS = ("file_path", "file_name", "stamp")

_LINES_SCHEMA = schema_of(
    **dict.fromkeys(FILE_COLUMNS, TEXT), line_id=LONG, line_text=TEXT
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_HEADER_PATTERN = r"(?i)\Aorder_id,"
# Spark's CSV parser accepts stray quotes and missing fields, so validate the structure first.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDER_TYPES) - 1}}}\z"
)

# Casts accept padding, exponents and partial dates, so values must also match these patterns.
_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]{1,2})?"
_TYPE_PATTERNS = {
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    LONG: r"-?[0-9]+",
    PRICE: _AMOUNT_PATTERN,
    DISCOUNT: _AMOUNT_PATTERN,
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``FILE_COLUMNS`` for every file under a folder, without reading file contents.

    ``file_name`` is relative to the folder, and ``stamp`` combines size and modification time.
    As usual, Spark skips empty files and names that start with a dot or underscore.
    """
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing.select(*_file_columns(spark, folder))


def read_file_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from all files under a folder, or from those whose ``file_path`` is in ``only``.

    Files may be compressed. Extensions are otherwise ignored so that no file is silently
    skipped. ``line_id`` starts at 1 in each file.
    """
    if only is not None and not only:
        return empty_table(spark, _LINES_SCHEMA)
    paths = (
        [folder]
        if only is None
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in only]
    )
    lines = spark.read.text(paths, recursiveFileLookup=True).select(
        *_file_columns(spark, folder),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_running_totals(
        lines, ["block", "position"], {"line_id": F.lit(1)}, within=["file_path"]
    )
    return numbered_lines.select(*_LINES_SCHEMA.names)


def is_record_line() -> Column:
    """Return a predicate for data lines: ``line_text`` is not null, empty or a header."""
    text = F.col("line_text")
    return text.isNotNull() & (text != "") & ~text.rlike(_HEADER_PATTERN)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line, adding an ``outcome`` and the typed order columns.

    The outcome is ``bad_shape`` unless the line is one CSV record of nine fields, ``bad_value``
    if a field cannot be parsed as its type, and otherwise ``loaded``. The order columns are null
    unless the line is loaded.
    """
    is_well_formed = F.col("line_text").rlike(_RECORD_PATTERN)
    string_schema = ", ".join(f"{name} string" for name in ORDER_TYPES)
    fields = F.when(is_well_formed, F.from_csv("line_text", string_schema, CSV_DIALECT))
    # Exploding a single element stops later filters from inlining the parser once per field.
    parsed = lines.filter(is_record_line()).withColumn(
        "fields", F.explode(F.array(fields))
    )
    typed = parsed.select(
        "*", *alias_columns({name: _typed_field(name) for name in ORDER_TYPES})
    )

    has_bad_value = any_of(
        _field(name).isNotNull() & F.isnull(name) for name in ORDER_TYPES
    )
    outcome = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(has_bad_value, "bad_value")
        .otherwise(LOADED)
    )
    values = {
        name: F.when(F.col("outcome") == LOADED, F.col(name)) for name in ORDER_TYPES
    }
    return typed.withColumn("outcome", outcome).select(
        *lines.columns, "outcome", *alias_columns(values)
    )


def _file_columns(spark: SparkSession, folder: str) -> list[Column]:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    prefix = f"{files.qualify_path(spark, folder).rstrip('/')}/"
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    )
    name = F.coalesce(relative_path, F.substring_index(path, "/", -1))
    mtime_ms = F.unix_millis("_metadata.file_modification_time")
    return alias_columns(
        dict(
            zip(
                FILE_COLUMNS,
                [path, name, F.concat_ws("@", "_metadata.file_size", mtime_ms)],
            )
        )
    )


def _field(name: str) -> Column:
    text = F.col("fields")[name]
    return (
        F.nullif(text, F.lit("NaN")) if ORDER_TYPES[name] in (PRICE, DISCOUNT) else text
    )


def _typed_field(name: str) -> Column:
    text, data_type = _field(name), ORDER_TYPES[name]
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
