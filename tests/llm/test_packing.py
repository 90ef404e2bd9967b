"""Test that sequence packing preserves all tokens, respects capacity limits and is efficient."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm.packing import Capacity, assemble_sequences, best_fit, pack_documents
from orderlens.llm.queries import PACKING_TOKENIZER
from orderlens.llm.tokenization import tokenizer_file
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text
from tests.support import physical_plan, collect_sorted

TIGHT_CAPACITY = Capacity(
    tokens=128, documents=4, attention=9000, weights=(1, 0.5, 0.25)
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    boundary_rows = [(500, "the " * 511), (501, "the " * 512), (502, "the " * 1023)]
    return [
        *((n, generate_text(rng, rng.randrange(150))) for n in range(400)),
        *boundary_rows,
        *edge_case_rows(),
    ]


def resource_usage(lengths):
    return sum(lengths), len(lengths), sum(length**2 for length in lengths)


def reference_best_fit(lengths, capacity):
    def remaining_capacity(bin_lengths):
        resources = zip(
            capacity.weights, resource_usage(bin_lengths), capacity.limits()
        )
        return sum(weight * (1 - used / limit) for weight, used, limit in resources)

    bins = []
    for length in lengths:
        feasible_bins = [
            b
            for b in bins
            if all(np.less_equal(resource_usage([*b, length]), capacity.limits()))
        ]
        if not feasible_bins:
            bins.append([])
        min(feasible_bins or bins[-1:], key=remaining_capacity).append(length)
    return bins


@pytest.mark.parametrize("capacity", [Capacity(128), TIGHT_CAPACITY])
def test_best_fit_selects_fullest_feasible_bin(capacity):
    rng = random.Random(2)
    lengths = sorted(
        rng.choices(range(1, capacity.longest_piece() + 1), k=300), reverse=True
    )
    bin_ids, _ = best_fit(np.array(lengths), capacity)
    actual = [
        np.array(lengths)[bin_ids == bin_id].tolist()
        for bin_id in range(bin_ids.max() + 1)
    ]
    assert actual == reference_best_fit(lengths, capacity)


def test_best_fit_enforces_each_capacity_limit():
    assert best_fit(np.array([64, 64, 1]), TIGHT_CAPACITY)[0].tolist() == [0, 0, 1]
    assert best_fit(np.array([1] * 5), TIGHT_CAPACITY)[0].tolist() == [0, 0, 0, 0, 1]
    assert best_fit(np.array([90, 31, 30]), TIGHT_CAPACITY)[0].tolist() == [0, 1, 0]


def test_packs_all_tokens_without_gaps(spark, rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 512)):
            chunk = ids[start : start + 512]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk.tobytes(),
                )
            )

    docs_df = documents(spark, rows)
    packed_df = pack_documents(
        docs_df, tokenizer_path, 1, Capacity(512), lot_pieces=400
    )
    assert physical_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    assert sort_rows((*piece[:5], piece.ids) for piece in pieces) == sort_rows(expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets and total_tokens <= 512
    sorted_lengths = sorted((piece.length for piece in pieces), reverse=True)
    assert len(sequences) < 1.01 * len(
        reference_best_fit(sorted_lengths, Capacity(512))
    )

    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        n: b"".join(p.ids for p in sequence) for n, sequence in sequences.items()
    }


def test_packing_is_independent_of_input_partitioning(spark, rows, tokenizer_path):
    def pack(input_rows):
        return collect_sorted(
            pack_documents(
                documents(spark, input_rows), tokenizer_path, 1, TIGHT_CAPACITY, False
            )
        )

    assert pack(rows[:100]) == pack(rows[:100][::-1])
    assert pack([]) == []


def test_duplicate_rows_do_not_skew_packing_groups(spark, tokenizer_path):
    skewed_df = documents(
        spark, [(None, "the same")] * 900 + [(n, "the same") for n in range(99)]
    )
    pieces = pack_documents(skewed_df, tokenizer_path, 1, lot_pieces=100).collect()
    assert Counter(piece.doc_id for piece in pieces) == {
        None: 900,
        **dict.fromkeys(range(99), 1),
    }
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 999
    # These pieces are short enough that each packing group fits in a single sequence.
    group_sizes = Counter(piece.sequence_id for piece in pieces).values()
    assert len(group_sizes) == 10 and max(group_sizes) < 150
