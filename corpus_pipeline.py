"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, regardless of their names. Empty input produces empty
output, and texts are never truncated. Rows that share a ``doc_id`` are treated as one document,
and rows with a null ``doc_id`` are not compared with other rows.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.cli import main
from orderlens.llm.batches import rename_columns_by_position
from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.language_id import keep_known_languages, train_language_filters
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.packing import pack_documents
from orderlens.llm.queries import INDEX_BATCHES, PACKING_END_ID, PACKING_TOKENIZER
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.llm.tokenization import tokenizer_file
from orderlens.sources.tables import table_path
from orderlens.workspace import release, scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Documents without a ``lang`` are filtered the same way. If no document has one, there are no
    reference languages, so every text containing a letter is kept.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return keep_known_languages(docs, filters)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it. No rows are dropped."""
    index = DigestIndex(spark, scratch_folder(spark))
    return _apply_text_transform(
        docs,
        lambda df: drop_repeated_lines(df, index, batches=INDEX_BATCHES),
        "n_dropped",
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each 50-word passage only in the first document containing it. No rows are dropped."""
    return _apply_text_transform(docs, remove_repeated_passages, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position as a row. Null text yields only the end token."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the ``documents`` table in a data folder.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next
    stage completes.
    """
    source_df = docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            result_df = materialize(stage(spark, docs, data_dir))
        if docs is not source_df:
            release(docs)
        docs = result_df
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply a text transform and update ``n_chars`` for changed rows, preserving other columns.

    Other columns are temporarily renamed by position so the operator cannot overwrite them.
    """
    column_names = [name.lower() for name in docs.columns]
    safe_names = [
        name if name in ("doc_id", "text", "n_chars") else positional_name
        for name, positional_name in zip(
            column_names, rename_columns_by_position(docs).columns
        )
    ]
    transformed_df = transform(docs.toDF(*safe_names))
    if "n_chars" in safe_names:
        text_length = F.length("text").cast(transformed_df.schema["n_chars"].dataType)
        n_chars = F.when(F.col(removed_count_col) > 0, text_length).otherwise(
            F.col("n_chars")
        )
        transformed_df = transformed_df.withColumn("n_chars", n_chars)
    return transformed_df.select(*safe_names).toDF(*docs.columns)


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
