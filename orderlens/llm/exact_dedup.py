"""Exact deduplication against a persistent index of SHA-256 digests, in pure Spark SQL."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.documents import doc_id, id_ranges, text_or_empty, unique_column_name
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.workspace import materialize, scratch_scope


def find_exact_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] | None = None,
    batches: int = 1,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after the optional ``normalize`` step. Null is
    treated as empty. A text already in ``index`` retains its existing owner. For a new text, the
    row with the smallest or largest id, according to ``keep``, is kept and appended to the index.
    The operation is idempotent. ``group_size`` counts the rows in ``documents`` with the same text.

    A large backlog can be indexed in several ``batches`` of ids without affecting the result.
    Repeated rows are counted individually and get the same result. A row with a null ``doc_id`` is
    never indexed, so it is kept only if no document with an id has the same text. Texts are hashed
    without truncation, other columns are ignored, and empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("Keep the smallest or the largest doc_id")
    text = normalize(text_or_empty()) if normalize else text_or_empty()
    digests = materialize(
        documents.select(doc_id(), F.unhex(F.sha2(text, 256)).alias("digest"))
    )

    ranges = id_ranges(digests, batches)
    agg_func, ordered_ranges = (
        (F.min, ranges) if keep == "smallest" else (F.max, reversed(ranges))
    )
    for in_batch in ordered_ranges:
        index.add(
            digests.filter(in_batch)
            .groupBy("digest")
            .agg(agg_func("doc_id").alias("owner"))
        )

    groups = index.with_owners(summarize_groups(digests, ["digest"]))
    return join_groups(digests, groups, ["digest"], spread_by="doc_id").select(
        "doc_id",
        F.col("owner").alias("keep_id"),
        F.col(GROUP_ROWS).alias("group_size"),
        F.equal_null("doc_id", "owner").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] | None = None,
    batches: int = 1,
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns.

    If any row for a ``doc_id`` is kept, all rows with that id are kept, so no text is lost.
    Rows with a null ``doc_id`` are always kept, and empty input returns an empty result.
    """
    id_col = unique_column_name(documents, "duplicate_id")
    with scratch_scope(documents.sparkSession) as materialize_result:
        flagged = find_exact_duplicates(documents, index, keep, normalize, batches)
        keep_flags = flagged.groupBy(F.col("doc_id").alias(id_col)).agg(
            F.bool_or("kept").alias("kept")
        )
        # Materialize so Spark knows the size and can broadcast a small id list, avoiding a shuffle.
        duplicate_ids = materialize_result(
            keep_flags.filter(~F.col("kept")).select(id_col)
        )
    return documents.join(duplicate_ids, F.col("doc_id") == F.col(id_col), "anti")
