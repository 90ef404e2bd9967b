"""Tests for exact deduplication, against a pure-Python reference and across incremental loads."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    sort_rows,
    edge_case_rows,
)
from tests.support import collect_tuples, collect_sorted


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path), buckets=2)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_python_reference(
    spark, index, as_if_large, keep, choose
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", "Hot", "hot ", str(n // 2)])) for n in range(200)
    ]
    rows += [*edge_case_rows(), (None, "only without an id")]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    actual = find_exact_duplicates(documents(spark, rows), index, keep, batches=2)
    assert collect_sorted(actual) == sort_rows(expected)


def test_earlier_loads_take_precedence_and_reloading_is_idempotent(spark, tmp_path):
    def ingest(rows):
        index = DigestIndex(spark, str(tmp_path), buckets=2)
        result = find_exact_duplicates(documents(spark, rows), index, normalize=F.lower)
        return sorted(collect_tuples(result, "doc_id", "keep_id"))

    assert ingest([(5, "a")]) == [(5, 5)]
    for _ in range(2):
        assert ingest([(1, "A"), (2, "b"), (3, "B")]) == [(1, 5), (2, 2), (3, 2)]


def test_deduplication_preserves_distinct_texts_and_all_columns(spark, index):
    expected = [(1, "a"), (1, "a"), (3, None), (5, "a"), (5, "b"), (None, "a")]
    actual = drop_exact_duplicates(
        documents(spark, [*expected, (2, "a"), (4, ""), (6, "b")]), index
    )
    assert collect_and_check_passthrough(actual, "doc_id", "text") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark, index):
    assert find_exact_duplicates(documents(spark, []), index, batches=3).isEmpty()
    assert drop_exact_duplicates(documents(spark, []), index).isEmpty()
