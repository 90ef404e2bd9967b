"""Test the corpus pipeline per stage and end to end, using synthetic and edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.workspace import materialize
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import list_scratch_folders, collect_tuples

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 400) for _ in range(6)]
FOOTER = generate_text(RNG, 8)
PASSAGE = generate_text(RNG, 60)
# Pairs of (synthetic input, expected text after the last cleaning stage or None if dropped).
PIPELINE_CASES = [
    (f"{CLEAN_TEXTS[0]}\n{FOOTER}", f"{CLEAN_TEXTS[0]}\n{FOOTER}"),
    (f"{CLEAN_TEXTS[1]}\n{FOOTER}", CLEAN_TEXTS[1]),
    (f"{PASSAGE} {CLEAN_TEXTS[2]}", f"{PASSAGE} {CLEAN_TEXTS[2]}"),
    (f"{PASSAGE} {CLEAN_TEXTS[3]}", CLEAN_TEXTS[3]),
    (CLEAN_TEXTS[4], CLEAN_TEXTS[4]),
    (CLEAN_TEXTS[4].replace(" ", "  ") + " vik", None),
    ("qwx zzq hhf " * 2, None),
    ("12 345", None),
    (None, None),
    (CLEAN_TEXTS[5], CLEAN_TEXTS[5]),
]


@pytest.fixture(scope="module")
def planted():
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "north" if n < 6 else None,
            "n_chars": len(text or ""),
        }
        for n, (text, _) in enumerate(PIPELINE_CASES)
    ]
    return pa.Table.from_pylist(rows)


def test_pipeline_cleans_and_packs_documents(spark, planted, tmp_path, monkeypatch):
    pq.write_table(planted, tmp_path / "documents.parquet")
    *cleaning_stages, (name, pack) = corpus_pipeline.STAGES
    cleaned_rows = []

    def capture_and_pack(spark, docs_df, data_dir):
        cleaned_rows.extend(
            sorted(collect_tuples(docs_df, "doc_id", "text", "n_chars"))
        )
        return pack(spark, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*cleaning_stages, (name, capture_and_pack)]
    )
    initial_folders = list_scratch_folders(spark)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert cleaned_rows == [
        (n, text, len(text)) for n, (_, text) in enumerate(PIPELINE_CASES) if text
    ]
    assert sorted(piece.doc_id for piece in pieces) == [row[0] for row in cleaned_rows]
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert len(list_scratch_folders(spark) - initial_folders) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, name, stage
):
    extra_columns = {
        "lang": F.when(F.col("doc_id") > 0, "north"),
        "n_chars": F.lit(None).cast("long"),
    }
    extra_columns |= {
        column: F.lit("mine") for column in ("n_lines", "n_removed", "score", "length")
    }
    docs_df = materialize(documents(spark, edge_case_rows()).withColumns(extra_columns))
    result_df = stage(spark, docs_df, "unused")

    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == len(edge_case_rows())
    else:
        assert result_df.dtypes == docs_df.dtypes
        rows = collect_and_check_passthrough(
            result_df, "doc_id", "text", "n_lines", "n_removed", "score"
        )
        # Seven rows are in the training language, and two blank rows are near-duplicates of a third.
        assert len(rows) == {"language_id": 7, "simhash_near_dedup": 14}.get(name, 16)
        assert {row[:2] for row in rows} <= set(edge_case_rows())
        assert {row[2:] for row in rows} == {("mine",) * 3}
    assert stage(spark, docs_df.limit(0), "unused").isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = documents(spark, [(1, "é"), (2, "12"), (3, None)]).withColumn(
        "lang", F.lit(None)
    )
    assert collect_tuples(
        corpus_pipeline.filter_languages(spark, docs_df, "unused"), "doc_id"
    ) == [(1,)]
