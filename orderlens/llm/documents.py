"""Column expressions and joins shared by the document operators."""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schema import LONG

# Word delimiters. These exactly match the characters that Python's ``bytes.split`` splits on.
WHITESPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast(LONG).alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def revision() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different ``text``."""
    return F.hash("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z. Non-ASCII letters keep their case."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only text, lower() is equivalent and many times faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join per-document results as ``output_col``, which is null for unmatched documents.

    ``results_df`` has three columns: ``doc_id``, ``revision`` and the result. It must have at most
    one row per ``(doc_id, revision)``.
    """
    id_col, revision_col = (
        unique_column_name(docs, f"{output_col}_{key}") for key in ("id", "hash")
    )
    # Plain equality would add a null filter to some of these joins and prevent shuffle reuse.
    join_condition = [
        F.col("doc_id").eqNullSafe(F.col(id_col)),
        revision() == F.col(revision_col),
    ]
    # Results are much smaller than the texts, so a hash join can stream the texts without sorting.
    lookup_df = results_df.toDF(id_col, revision_col, output_col).hint("shuffle_hash")
    return docs.join(lookup_df, join_condition, "left").drop(id_col, revision_col)


def id_ranges(df: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters for up to ``num_ranges`` balanced, ascending ranges of non-null ``doc_id``."""
    if num_ranges < 1:
        raise ValueError("There must be at least one batch")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points = (
        quantiles and df.agg(F.percentile_approx("doc_id", quantiles, 1000)).first()[0]
    )
    bounds = [-(2**63), *sorted(set(split_points or [])), 2**63]
    return [
        F.col("doc_id").between(low, high - 1)
        for low, high in pairwise(bounds)
        if low < high
    ]
