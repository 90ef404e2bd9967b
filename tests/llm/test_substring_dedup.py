"""Test prefix-doubling substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from orderlens.llm import substring_dedup
from orderlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import physical_plan, collect_tuples


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(rows, window_size):
    def build_windows(doc_id, words):
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        return [
            (start, " ".join(words[start : start + window_size])) for start in starts
        ]

    first_doc_by_window = {}
    for doc_id, text in rows:
        for _, window in build_windows(doc_id, split_words(text)):
            first_doc_by_window[window] = min(
                doc_id, first_doc_by_window.get(window, doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in build_windows(doc_id, words)
            if first_doc_by_window[window] < doc_id
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + window_size)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(words), len(removed_indices)


def assert_matches_brute_force(spark, rows, window, seed_words):
    deduped_df = remove_repeated_passages(documents(spark, rows), window, seed_words)
    actual = collect_and_check_passthrough(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    )
    assert any(0 < n_removed < n_words for _, _, n_words, n_removed in actual)
    assert all(
        (doc_id, text) in rows for doc_id, text, _, n_removed in actual if not n_removed
    )
    tokenized_rows = [
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in actual
    ]
    assert sort_rows(tokenized_rows) == sort_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_matches_brute_force_for_passage_lengths_around_window_size(spark, as_if_large):
    rng = random.Random(1)
    source_words = generate_text(rng, 900).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        passage = source_words[
            start : start + rng.choice([12, 13, 26, 49, 50, 51, 130])
        ]
        return rng.choice([" ", "\n", " \t"]).join(
            [*passage, generate_text(rng, rng.randrange(30))]
        )

    edge_cases = edge_case_rows()
    longest = max((text for _, text in edge_cases if text), key=len)
    texts = [
        " ".join(sample_passage() for _ in range(rng.randrange(1, 4)))
        for _ in range(60)
    ]
    texts += [*texts[:5], "la " * 49, "la " * 200, "la " * 50]
    texts += ["a b c " * 40, "x b c " + "a b c " * 17]
    rows = [
        *enumerate(texts),
        *edge_cases,
        (99_999, f"new {longest}"),
        (700, texts[3]),
        (700, texts[4]),
    ]
    assert_matches_brute_force(spark, [*rows, rows[-1]], window=50, seed_words=13)


@pytest.mark.parametrize("window, seed_words", [(11, 1), (12, 3), (9, 20)])
def test_matches_brute_force_for_two_word_vocabulary(
    spark, as_if_large, window, seed_words
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(70)]
    assert_matches_brute_force(spark, rows, window, seed_words)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\na  b\nc  z\n"), (3, "a b c")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(collect_tuples(deduped_df, "doc_id", "text", "removed_spans")) == [
        (1, "a b c", []),
        (2, " x\ty\nz\n", [(2, 5)]),
        (3, "", [(0, 3)]),
    ]


def test_text_column_is_shuffled_once(spark, small_dir, as_if_large):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[.*text#", final_plan)) == 2


def test_hot_key_is_emitted_once_per_batch():
    rows = [
        (doc_id, 0, b"", 7, b"run %d" % (doc_id % 2), False)
        for doc_id in range(20_000, 0, -1)
    ]
    runs = substring_dedup._as_batch(rows, substring_dedup._RUNS)
    (batch,) = substring_dedup._resolve_local_duplicates([runs[:5], runs[5:]])
    assert batch.filter(batch["anchor"].is_valid())["doc_id"].to_pylist() == [1]
    unresolved = batch.filter(batch["digest"].is_valid()).select(["doc_id", "shared"])
    assert unresolved.to_pydict() == {"doc_id": [2, 1], "shared": [True, True]}
    assert batch["copied"].true_count == 19_998


def test_document_order_is_deterministic_for_task_retries(spark, monkeypatch):
    def record_input_order(inputs, function, schema):
        doc_id_orders.append([row[0] for row in inputs.collect()])
        return original_map_batches(inputs, function, schema)

    doc_id_orders = []
    original_map_batches = substring_dedup.map_batches
    monkeypatch.setattr(substring_dedup, "map_batches", record_input_order)
    rows = [(n, "a b c d") for n in random.Random(1).sample(range(40), 40)]
    remove_repeated_passages(documents(spark, rows).coalesce(1), window=4, seed_words=2)
    assert doc_id_orders == [list(range(40))] * 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
