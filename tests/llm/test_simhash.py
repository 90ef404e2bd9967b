"""Test SimHash and its byte-level band index against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm import simhash
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    sort_rows,
    reference_connected_components,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples, collect_sorted


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return rows (chains of one-word edits, exact duplicates, edge cases) and expected results."""
    rng = random.Random(1)
    texts = [generate_text(rng, 40)] * 30
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(300)] = generate_text(rng, 1).upper()
            texts.append(" ".join(words))
    rows = [*enumerate(rng.sample(texts, len(texts))), *edge_case_rows()]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    component_by_doc = reference_connected_components(
        dict(fingerprints_with_id),
        pairs_within_hamming_distance(fingerprints_with_id, 3),
    )
    return rows, [
        (doc_id, bits, component_by_doc.get(doc_id)) for doc_id, bits in fingerprints
    ]


def test_components_match_brute_force(spark, corpus):
    rows, expected = corpus
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert collect_sorted(
        simhash.simhash_components(documents(spark, rows))
    ) == sort_rows(expected)


def test_keeps_first_document_per_component(spark, corpus):
    rows, expected = corpus
    canonical_rows = [
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert collect_and_check_passthrough(deduped_df, "doc_id", "text") == sort_rows(
        canonical_rows
    )


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_tiling_skewed_buckets_preserves_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "_BLOCK_ROWS", 16)
    rng = random.Random(distance)
    values = {rng.getrandbits(22) for _ in range(150)}
    for base in [rng.getrandbits(64) for _ in range(200)]:
        changed_bytes = rng.sample(range(8), rng.choice([distance, distance + 1]))
        values |= {
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes),
        }
    fingerprints = list(enumerate(map(signed, values)))

    fingerprints_df = spark.createDataFrame(fingerprints, "id long, fingerprint long")
    edges = collect_tuples(
        simhash._build_edges(
            fingerprints_df, simhash._build_band_masks(distance), distance
        )
    )
    ids = range(len(fingerprints))
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, pairs_within_hamming_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", range(7))
def test_at_least_one_band_excludes_all_differing_bytes(distance):
    band_masks = simhash._build_band_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert not band_masks[:, list(differing_bytes)].any(axis=1).all()


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = simhash.fingerprints(documents(spark, [(1, " Two\tÉtés ")]))
    assert fingerprints_df.select(
        F.col("fingerprint") == F.xxhash64(F.lit("two Étés"))
    ).first()[0]


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_components(documents(spark, [])).isEmpty()
