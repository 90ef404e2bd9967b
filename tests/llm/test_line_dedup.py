"""Test line deduplication against a brute-force reference and across incremental loads."""

import random
import re

import pytest

from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import physical_plan, collect_tuples

LINES = [
    "Skip to the content",
    "\t SKIP to the content\r",
    "Skip to  the content",
    "\u00a0Skip to the content",
    "ÉÉÉÉÉÉÉÉÉA",
    "ÉÉÉÉÉÉÉÉÉa",
    "éééééééééa",
    "  nine char  ",
    "\U0001f5b1" * 9,
    "",
]


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path), buckets=2)


def key(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force_line_dedup(rows):
    first_doc_by_key = {}
    for doc_id, text in sorted(
        (doc_id, text) for doc_id, text in rows if doc_id is not None and text
    ):
        for line in text.split("\n"):
            first_doc_by_key.setdefault(key(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if doc_id is None or len(key(x)) < 10 or first_doc_by_key[key(x)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_duplicate_lines_only_in_first_document(spark, index, batches):
    rng = random.Random(1)
    line_pool = [*LINES, *(generate_text(rng, 4) for _ in range(60))]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9)))) for n in range(80)
    ]
    rows += [*edge_case_rows(), (None, LINES[0]), (-9, f"{LINES[0]}\n{LINES[1]}\n")]
    rows += [
        (100, f"{LINES[0]}\nits first text"),
        (100, f"its second text\n{LINES[0]}"),
    ] * 2
    rows.append(
        (101, "\n".join(rng.choices([*line_pool, "a line of its own"], k=30_000)))
    )

    deduped_df = drop_repeated_lines(documents(spark, rows), index, batches=batches)
    assert not re.search("Python|Arrow|Pandas", physical_plan(deduped_df))
    actual = collect_and_check_passthrough(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    )
    assert actual == sort_rows(brute_force_line_dedup(rows))


def test_earlier_loads_take_precedence_and_replay_is_idempotent(spark, index):
    def ingest(rows):
        return sorted(
            collect_tuples(
                drop_repeated_lines(documents(spark, rows), index), "doc_id", "text"
            )
        )

    assert ingest([(5, "the old footer")]) == [(5, "the old footer")]
    for _ in range(2):
        new_rows = [(1, "the new header\nthe old footer"), (2, "the new header")]
        assert ingest(new_rows) == [(1, "the new header"), (2, "")]
    assert [run.level for run in index.runs()] == [1, 0]


def test_empty_input_returns_no_rows(spark, index):
    assert drop_repeated_lines(documents(spark, []), index, batches=3).isEmpty()
