"""Test per-word encoding against full-text encoding by the tokenizer libraries."""

import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from orderlens.llm import tokenization
from orderlens.llm.queries import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    SHARD_TOKENIZER,
)
from orderlens.llm.sentencepiece_bpe import (
    EncodingMismatchError,
    BpeModel,
    decode_ids,
    encode_texts,
)
from orderlens.llm.tokenization import load_encoder, tokenizer_file
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2028\u3000\u200b\u0301\0▁.,;!?'<|-1éàΣİ中\U0001f5b1",
    *[
        "  ",
        "\n\n",
        "the",
        "The",
        "ing",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "<unk>",
    ],
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


def generate_mixed_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def assert_encodings_match(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert (
        encoder.encode([text.encode() for text in texts], end_id=2).to_pylist()
        == expected
    )


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def merges(model_path):
    return BpeModel(Path(model_path).read_bytes())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, SHARD_TOKENIZER])
def test_per_word_encoding_matches_full_text_with_bounded_cache(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 100_000)
    tokenizer_json = Path(tokenizer_file(name)).read_bytes()
    encoder = load_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    assert encoder._word_starts is tokenization._word_starts
    texts = generate_mixed_texts(20_000)
    for start in range(0, len(texts), 500):
        assert_encodings_match(encoder, tokenizer, texts[start : start + 500])
    assert 0 < encoder._known.nbytes < 100_000


def test_context_dependent_tokenizer_falls_back_to_full_text():
    config = json.loads(Path(tokenizer_file(SHARD_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config).encode()
    assert_encodings_match(
        load_encoder(tokenizer_json),
        Tokenizer.from_buffer(tokenizer_json),
        generate_mixed_texts(500),
    )


@settings(max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_bpe_matches_sentencepiece(merges, library, texts):
    assert merges.encode(texts, check_every=len(texts)).to_pylist() == library.encode(
        texts
    )


def test_bpe_handles_mixed_texts_and_repeated_characters(merges, library):
    texts = [
        *generate_mixed_texts(20_000),
        *(char * count for char in " a=中" for count in range(1, 70)),
    ]
    ids = merges.encode(texts, check_every=len(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert merges.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_incorrect_merge_raises_encoding_mismatch(model_path):
    corrupted_model = BpeModel(Path(model_path).read_bytes())
    del corrupted_model._costs[" the"]
    with pytest.raises(EncodingMismatchError):
        corrupted_model.encode(["a", "b", "the"], check_every=2)


def test_detects_encoding_mismatch_anywhere_in_batch(spark, tmp_path):
    # Train a toy model whose "<sep>" token cannot be produced by BPE merges.
    SentencePieceTrainer.train(
        sentence_iterator=iter(["one two three"]),
        model_prefix=str(tmp_path / "tiny"),
        model_type="bpe",
        vocab_size=275,
        byte_fallback=True,
        user_defined_symbols=["<sep>"],
        minloglevel=2,
    )
    texts_df = spark.createDataFrame(
        [("one",), ("one<sep>two",), ("two",)], "text string"
    )
    with pytest.raises(PythonException, match="EncodingMismatchError"):
        encode_texts(texts_df.coalesce(1), str(tmp_path / "tiny.model")).collect()


def test_edge_case_documents_round_trip(spark, model_path, library):
    rows = [*edge_case_rows(), (1, generate_text(random.Random(2), 500, "east"))]
    encodings = [library.encode(text or "") for _, text in rows]
    expected = [
        (row[0], ids, library.decode(ids) if ids else "")
        for row, ids in zip(rows, encodings)
    ]

    round_trip_df = encode_texts(documents(spark, rows), model_path, decode=True)
    assert collect_and_check_passthrough(
        round_trip_df, "doc_id", "ids", "decoded"
    ) == sort_rows(expected)
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows), model_path), model_path
    )
    expected_texts = [(doc_id, text) for doc_id, _, text in expected]
    assert collect_and_check_passthrough(decoded_df, "doc_id", "decoded") == sort_rows(
        expected_texts
    )


def test_handles_null_empty_and_invalid_token_ids(spark, model_path, library):
    id_lists = [None, [], [1, *library.encode("hi"), 2], [5, None], [-1], [32_000]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n long, ids array<int>"
    ).coalesce(1)
    decoded = dict(collect_tuples(decode_ids(ids_df, model_path)))
    assert list(decoded.values()) == ["", "", "hi", None, None, None]
    assert encode_texts(documents(spark, []), model_path).isEmpty()
