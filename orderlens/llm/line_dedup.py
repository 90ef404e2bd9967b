"""Cross-document line deduplication for boilerplate such as menus and footers, in pure Spark SQL.

The hashes of all lines seen so far are stored in levelled sorted runs. Each batch of documents is
merge-anti-joined against the runs and appends a new run. Runs at the same level are compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.documents import (
    WHITESPACE,
    join_document_results,
    doc_id,
    id_ranges,
    lower_ascii,
    revision,
    text_or_empty,
    unique_column_name,
)
from orderlens.workspace import materialize, scratch_scope

MIN_KEY_LENGTH = 10

_DIGEST_BYTES = 16


def drop_repeated_lines(
    documents: DataFrame,
    index: DigestIndex,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = 1,
    fan_in: int = 2,
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on ``\\n``, then trimmed and ASCII-lowercased for comparison. Lines shorter than
    ``min_length`` after trimming are always kept. Any other line is kept, with all its occurrences,
    only in its owner: the document recorded in ``index``, or else the smallest ``doc_id`` that
    contains it. The operation is idempotent.

    A large backlog can be indexed in several ``batches`` of ids without affecting the result.
    After each batch, groups of ``fan_in`` runs at the same level are compacted.

    A null or empty text counts as one empty line and is unchanged. A text with all lines removed
    becomes empty. Rows that share a ``doc_id`` are not deduplicated against each other, and rows
    with a null ``doc_id`` are excluded from deduplication. Texts may have any length, and empty
    input returns an empty result. Existing ``n_lines`` and ``n_dropped`` columns are replaced, and
    other columns are preserved.
    """
    with scratch_scope(documents.sparkSession) as materialize_result:
        lines = materialize(_hash_lines(documents, min_length))
        for in_batch in id_ranges(lines, batches):
            index.add(
                lines.filter(in_batch)
                .groupBy("digest")
                .agg(F.min("doc_id").alias("owner"))
            )
            index.compact(fan_in)

        owners = index.with_owners(lines.select("digest").distinct())
        # Including doc_id in the join key avoids skew from frequently repeated lines.
        duplicates = lines.join(
            owners.toDF("digest", "doc_id"), ["doc_id", "digest"], "anti"
        )
        lines_to_drop = materialize_result(
            duplicates.groupBy("doc_id", "revision").agg(
                F.collect_set("line").alias("at")
            )
        )
    return _remove_lines(documents, lines_to_drop)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    trimmed = F.btrim("content", F.lit(WHITESPACE))
    digest = F.unhex(
        F.left(F.sha2(lower_ascii(trimmed), 256), F.lit(2 * _DIGEST_BYTES))
    )
    return (
        documents.filter(F.isnotnull("doc_id"))
        .select(doc_id(), revision().alias("revision"), "text")
        .select(
            "doc_id",
            "revision",
            F.posexplode(F.split("text", "\n")).alias("line", "content"),
        )
        .filter(F.length(trimmed) >= min_length)
        .select("doc_id", "revision", "line", digest.alias("digest"))
    )


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    dropped_col = unique_column_name(documents, "dropped")
    lines_col = unique_column_name(documents, "lines")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_cols = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("long"),
    }
    with_lines = join_document_results(
        documents, lines_to_drop, dropped_col
    ).withColumn(lines_col, F.split(text_or_empty(), "\n"))
    return with_lines.withColumns(output_cols).drop(dropped_col, lines_col)
