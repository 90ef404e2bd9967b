"""Cross-document substring deduplication by iterative length doubling.

A 50-word window can only be a duplicate if all of its shorter n-grams are. Short n-grams are
compared first, and only those found in multiple documents are doubled in length, until no
candidates remain or the n-grams reach the full window size.

One n-gram per window is enough, provided identical windows select the same one. A window's *anchor*
starts as its minimum-hash n-gram (its minimizer). It doubles to the right if that fits within the
window, and otherwise to the left. Adjacent windows usually share an anchor and are grouped into one
*run*, so each level shuffles about one row per twenty words without missing any duplicates.
"""

import operator
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderlens.llm.batches import (
    Batches,
    as_bytes,
    coalesce_batches,
    rename_columns_by_position,
    map_batches,
    run_bounds,
    slice_batches,
    with_computed_columns,
)
from orderlens.llm.documents import (
    join_document_results,
    doc_id,
    revision,
    unique_column_name,
)
from orderlens.schema import BOOLEAN, INT, LONG, TEXT, schema_of

WINDOW_WORDS = 50
SEED_WORDS = 13

# Each row represents a set of identical runs in one document. ``spans`` holds the word offsets at
# which each run's windows start, and ``digest`` hashes all of a run's words. ``copied`` is set once
# the windows are known to occur in an earlier document.
_RUNS = schema_of(
    doc_id=LONG,
    revision=INT,
    spans=BinaryType(),
    anchor=LONG,
    digest=BinaryType(),
    copied=BOOLEAN,
)
_RESULTS = schema_of(
    text=TEXT,
    n_words=LONG,
    n_removed=LONG,
    removed_spans=ArrayType(schema_of(start=INT, end=INT)),
)
_WINDOWS_AT_ONCE = 20_000
_RUNS_AT_ONCE = 200_000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD_AND_GAP = re.compile(rb"\S+\s*")

_Span = tuple[int, int]
_Run = tuple[int, int, bool]


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Deduplicate passages in ``text``, adding ``n_words``, ``n_removed`` and ``removed_spans``.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive
    words that also occur in a document with a lower ``doc_id``. Windows are compared on the
    original input, using a 128-bit hash of their exact words. Spans are zero-based, end-exclusive
    word offsets. ``seed_words``, the initial n-gram length, only affects performance.

    Texts without duplicates, including nulls, are unchanged, and fully duplicated texts become
    blank. Rows with the same ``doc_id`` are not deduplicated against each other. Rows with a null
    ``doc_id`` are excluded from matching and keep their text. Texts may be any length, and empty
    input gives empty output. Other columns are preserved unless their names collide with the three
    added columns.

    The texts are shuffled once, and every level reuses that shuffle.
    """
    if window < 1 or seed_words < 1:
        raise ValueError("Windows and their seeds need at least one word")
    runs_col = unique_column_name(documents, "runs")
    lengths = [min(seed_words, window)]
    candidates = documents.where(F.isnotnull("doc_id")).select("doc_id", "text")
    candidates = candidates.withColumn(runs_col, F.lit(None).cast(INT))
    while True:
        with_runs = join_document_results(
            documents,
            _find_candidate_runs(candidates, runs_col, lengths, window),
            runs_col,
        )
        if lengths[-1] == window:
            break
        candidates = with_runs.where(F.isnotnull(runs_col))
        lengths = [*lengths, min(2 * lengths[-1], window)]

    def deduplicate_batch(texts: pa.Array, runs: pa.ListArray) -> list[pa.Array]:
        results = map(
            _remove_duplicate_spans,
            as_bytes(texts),
            _runs_per_text(runs),
            repeat(window),
        )
        deduplicated, *stats = _as_batch(results, _RESULTS).columns
        return [
            pc.if_else(runs.is_null(), texts.cast(pa.string()), deduplicated),
            *stats,
        ]

    return with_computed_columns(
        with_runs, ["text", runs_col], deduplicate_batch, _RESULTS, dropping=[runs_col]
    )


def _find_candidate_runs(
    candidates: DataFrame, runs_col: str, lengths: Sequence[int], window: int
) -> DataFrame:
    """Collect each document's runs that, at this level, are duplicates or have a shared anchor."""
    is_first = len(lengths) == 1
    is_last = lengths[-1] == window

    def extend_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 2):
            ids, revisions, texts, candidate_runs = batch.columns[:4]
            previous_runs = repeat(None) if is_first else _runs_per_text(candidate_runs)
            doc_keys = zip(ids.to_numpy().tolist(), revisions.to_numpy().tolist())
            runs = (
                doc_key + run
                for doc_key, text, doc_runs in zip(
                    doc_keys, as_bytes(texts), previous_runs
                )
                for run in _extend_runs(text.split(), doc_runs, lengths, window)
            )
            yield _as_batch(runs, _RUNS)

    # Pass all columns through: Spark only reuses the text shuffle if no column is pruned.
    required_cols = [
        doc_id(),
        revision(),
        F.col("text").alias("words"),
        F.col(runs_col).alias("survivors"),
    ]
    inputs = rename_columns_by_position(
        candidates.select(*required_cols, "*").drop("text", runs_col)
    )
    # Batch contents determine the shuffle keys, so sort to keep task retries deterministic.
    inputs = inputs.sortWithinPartitions(*inputs.columns[:2])
    schema = StructType([*_RUNS, *schema_of(shared=BOOLEAN)])
    runs = map_batches(
        inputs,
        lambda batches: _resolve_local_duplicates(extend_anchors(batches)),
        schema,
    )

    if is_last or not is_first:
        is_duplicate = F.min("doc_id").over(_window_by_key("digest")) < F.col("doc_id")
        runs = runs.withColumn("copied", F.col("copied") | is_duplicate)
    if not is_last:
        # Once digests are available, anchors that only occur in identical runs need no extension.
        source_key = "doc_id" if is_first else F.xxhash64("digest")
        anchor_window = _window_by_key("anchor")
        has_multiple_sources = F.min(source_key).over(anchor_window) < F.max(
            source_key
        ).over(anchor_window)
        runs = runs.withColumn(
            "shared", F.max("shared").over(anchor_window) | has_multiple_sources
        )
    candidate_runs = runs.where(F.col("copied") | F.col("shared"))
    return candidate_runs.groupBy("doc_id", "revision").agg(
        F.collect_list(F.struct("spans", "copied"))
    )


def _window_by_key(key: str) -> WindowSpec:
    """Partition by ``key``, salting null (already resolved) keys with ``doc_id`` to avoid skew."""
    return Window.partitionBy(key, F.when(F.isnull(key), F.col("doc_id")))


def _resolve_local_duplicates(batches: Batches) -> Batches:
    """Resolve duplicates map-side, within large batches of runs, before the shuffle.

    Only the lowest ``doc_id`` for a key in each batch retains it for cross-batch comparison. This
    limits skew: even a passage shared by a third of the corpus sends one row per batch to its task.
    """
    for runs in coalesce_batches(batches, _RUNS_AT_ONCE):
        ids = runs["doc_id"].to_numpy()
        min_ids, _ = _min_max_ids_by_key(runs["digest"], ids)
        copied = pc.or_(runs["copied"], min_ids < ids)
        anchor, digest = (
            pc.if_else(copied, None, runs[key]) for key in ("anchor", "digest")
        )
        min_ids, max_ids = _min_max_ids_by_key(anchor, ids)
        resolved_cols = [
            pc.if_else(min_ids < ids, None, anchor),
            digest,
            copied,
            min_ids < max_ids,
        ]
        yield pa.record_batch(
            [*runs.columns[:3], *resolved_cols], [*_RUNS.names, "shared"]
        )


def _min_max_ids_by_key(
    keys: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum id for each row's key, or its own id if the key is null."""
    group = keys.dictionary_encode().indices.fill_null(len(ids)).to_numpy()
    min_ids = np.full(len(ids) + 1, ids.max())
    max_ids = np.full(len(ids) + 1, ids.min())
    np.minimum.at(min_ids, group, ids)
    np.maximum.at(max_ids, group, ids)
    has_key = group < len(ids)
    return np.where(has_key, min_ids[group], ids), np.where(
        has_key, max_ids[group], ids
    )


def _extend_runs(
    words: list[bytes],
    candidate_runs: list[_Run] | None,
    lengths: Sequence[int],
    window: int,
) -> Iterator[tuple]:
    """Regroup a text's unresolved windows (initially all) by their anchor at the current length."""
    is_first = candidate_runs is None
    is_last = lengths[-1] == window
    if is_first:
        candidate_runs = [(0, len(words) - window + 1, False)]
    spans = defaultdict(list)
    for span in _merge_spans(
        (start, end) for start, end, copied in candidate_runs if copied
    ):
        spans[None, None, True] += span

    for low, high in _merge_spans(
        (start, end) for start, end, copied in candidate_runs if not copied
    ):
        for offset in range(low, high, _WINDOWS_AT_ONCE):
            count = min(_WINDOWS_AT_ONCE, high - offset)
            if is_last:
                bounds, anchors = range(offset, offset + count + 1), repeat(None)
            else:
                hashes = _anchor_hashes(
                    words[offset : offset + count + window - 1], lengths, window
                )
                starts = run_bounds(hashes)
                bounds, anchors = (offset + starts).tolist(), hashes[
                    starts[:-1]
                ].tolist()
            for (start, end), anchor in zip(pairwise(bounds), anchors):
                digest = None
                if is_last or not is_first:
                    digest = xxh3_128_digest(b" ".join(words[start : end + window - 1]))
                spans[anchor, digest, False] += start, end
    return ((_delta_encode_spans(bounds), *key) for key, bounds in spans.items())


def _anchor_hashes(
    words: list[bytes], lengths: Sequence[int], window: int
) -> np.ndarray:
    """Return each window's anchor hash after extending the anchor through ``lengths``."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.correlate(hashes, np.full(lengths[0], _HASH_FACTOR).cumprod())
    starts = np.arange(len(words) - window + 1)
    anchors = starts + sliding_window_view(hashes, window - lengths[0] + 1).argmin(
        axis=1
    )
    for length in lengths[:-1]:
        hashes = (hashes ^ hashes >> 32)[:-length] * _HASH_FACTOR + hashes[length:]
        can_extend_right = anchors + 2 * length <= starts + window
        anchors = np.where(
            can_extend_right, anchors, np.maximum(starts, anchors - length)
        )
    return hashes[anchors].view(np.int64)


def _remove_duplicate_spans(
    text: bytes, runs: list[_Run], window: int
) -> tuple[str | None, int, int, list[_Span]]:
    if not runs:
        return None, len(text.split()), 0, []
    spans = _merge_spans((start, end + window - 1) for start, end, _ in runs)
    words = _WORD_AND_GAP.findall(text)
    output_parts = [text[: len(text) - len(text.lstrip())]]
    for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(words), 0)]):
        output_parts += words[start:end]
    n_removed = sum(end - start for start, end in spans)
    return b"".join(output_parts).decode(errors="replace"), len(words), n_removed, spans


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _delta_encode_spans(bounds: list[int]) -> bytes:
    """Delta-encode span boundaries so they compress well for repetitive text."""
    return array("i", map(operator.sub, bounds, [0, *bounds])).tobytes()


def _delta_decode_spans(packed: bytes) -> Iterator[_Span]:
    bounds = accumulate(array("i", packed))
    return zip(bounds, bounds)


def _runs_per_text(runs: pa.ListArray) -> Iterator[list[_Run]]:
    spans, flags = runs.flatten().flatten()
    rows = zip(map(_delta_decode_spans, as_bytes(spans)), flags.to_pylist())
    for count in pc.list_value_length(runs).fill_null(0).to_numpy():
        yield [
            (*span, copied)
            for unpacked, copied in islice(rows, count)
            for span in unpacked
        ]


def _as_batch(rows: Iterable[tuple], schema: StructType) -> pa.RecordBatch:
    records = pa.array(list(rows), pa.struct(to_arrow_schema(schema)))
    return pa.RecordBatch.from_struct_array(records)
