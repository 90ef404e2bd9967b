"""Test the built-in queries on sample tables against reference SQL or the tokenizer libraries."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import queries, queries_sql
from orderlens.llm.tokenization import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, collect_tuples

SQL_STATEMENTS = {
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def rows(small_dir):
    edge_cases = [
        {"doc_id": 10**6 + n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    sample = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return pa.Table.from_pylist([*sample.to_pylist(), *edge_cases], sample.schema)


@pytest.fixture(scope="module")
def texts(rows):
    return {row["doc_id"]: row["text"] or "" for row in rows.to_pylist()}


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(rows, corpus_dir / "documents.parquet")
    return str(corpus_dir)


def encode_documents(texts, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in texts.items():
        yield doc_id, np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_queries_match_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_STATEMENTS[query])


def test_exact_duplicates_share_fingerprint_and_component(spark, data_dir, texts):
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(
            queries.near_duplicate_texts(spark, data_dir)
        )
    }
    first_doc_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert all(
        actual[doc_id] == actual[first_doc_by_text[text]]
        for doc_id, text in texts.items()
    )
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) for fingerprint, _ in actual.values()
    )
    assert actual[first_doc_by_text[""]] == ["0" * 16, first_doc_by_text[""]]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    lang_by_doc = dict(zip(*labels.to_pydict().values()))
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert len(predictions) == len(lang_by_doc)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_packed_pieces(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk := ids[start : start + 4096]),
            zlib.crc32(chunk),
        )
        for doc_id, ids in encode_documents(texts, queries.PACKING_TOKENIZER, 1)
        for start in range(0, len(ids), 4096)
    ]
    actual = sorted(collect_tuples(queries.packed_pieces(spark, data_dir)))
    assert [row[:5] for row in actual] == expected
    assert len({row[5] for row in actual}) < sum(row[3] for row in actual) / 4096 + 2


def test_sentencepiece_round_trip(spark, data_dir, texts):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(processor.decode(ids) if ids else ""),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]
    assert (
        sorted(collect_tuples(queries.sentencepiece_round_trip(spark, data_dir)))
        == expected
    )


def test_token_shards(spark, data_dir, texts):
    expected, start = [], 0
    for doc_id, ids in encode_documents(texts, queries.SHARD_TOKENIZER, 2):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(queries.token_shards(spark, data_dir))) == expected
