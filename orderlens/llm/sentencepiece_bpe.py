"""Encode and decode text with SentencePiece BPE models.

Encoding starts from single characters. A priority queue holds the adjacent symbol pairs that form
a vocabulary piece, and the highest-scoring pair is merged until the queue is empty.
Out-of-vocabulary characters fall back to their UTF-8 bytes. The sentencepiece library is used to
load the model, normalise text, decode, and validate the token ids of every text.
"""

from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from orderlens.llm.batches import as_strings, flatten, with_computed_columns
from orderlens.llm.tokenization import CachedWordEncoder, read_tokenizer
from orderlens.schema import INT, TEXT, schema_of

# SentencePiece's space marker. Replaced by a plain, single-byte space in both pieces and texts.
_SPACE_MARK = "▁"


class EncodingMismatchError(RuntimeError):
    """Raised when token ids differ from sentencepiece's, e.g. if the model is not plain BPE."""


class BpeModel:
    """A BPE model with byte fallback, loaded from a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model needs byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(processor.vocab_size())
            if not any(check(token_id) for check in special_checks)
        }
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }

        # It is safe to split between characters that are never adjacent in a vocabulary piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._separable[left, right] = False
        self._encoder = CachedWordEncoder(
            self._word_starts, lambda words: map(self._merge, words)
        )

    def encode(self, texts: Sequence[str], check_every: int = 1) -> pa.ListArray:
        """Encode texts, validating the first and every ``check_every``-th against sentencepiece."""
        normalized = map(self._library.normalize, texts)
        ids = self._encoder.encode(
            [text.replace(_SPACE_MARK, " ").encode() for text in normalized]
        )
        expected = self._library.encode(list(texts[::check_every]), num_threads=1)
        if not ids[::check_every].equals(pa.array(expected, ids.type)):
            raise EncodingMismatchError(
                "The merged ids differ from the sentencepiece library's"
            )
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, returning null if it contains a null or out-of-vocabulary id."""
        ids, offsets = flatten(id_lists)
        in_vocab = (ids >= 0) & (ids < self._library.vocab_size())

        def decode_slice(start: int, end: int) -> str | None:
            if not in_vocab[start:end].all():
                return None
            return (
                self._library.decode(ids[start:end].astype(int).tolist())
                if end > start
                else ""
            )

        return pa.array(
            [decode_slice(start, end) for start, end in pairwise(offsets)], pa.string()
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data), bool)
        starts[1:] = self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return starts

    def _merge(self, word: str) -> list[int]:
        """Encode a word by applying BPE merges, highest score first and leftmost on ties."""
        costs, size = self._costs, len(word)
        # Symbols are substrings in a doubly linked list: start offset to end offset, and back.
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        pairs = enumerate(map(add, word, word[1:]))
        heap = [
            (costs[pair], start, start + 2) for start, pair in pairs if pair in costs
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = end_of[start]
            if not middle or end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, 0, start
            if start and (pair := word[start_of[start] : end]) in costs:
                heappush(heap, (costs[pair], start_of[start], end))
            if end < size and (pair := word[start : end_of[end]]) in costs:
                heappush(heap, (costs[pair], start, end_of[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = word[start : end_of[start]], end_of[start]
            if symbol in costs:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids


def encode_texts(
    documents: DataFrame, model_path: str, check_every: int = 1, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS. Null or empty text has no ids.

    By default every text is validated against sentencepiece, and a mismatch fails the job. For a
    trusted model, set ``check_every`` to validate only every n-th text in a batch. If ``decode``
    is true, the ids are also decoded into a ``decoded`` column in the same pass.

    Each text is encoded independently and in full, so duplicate rows and null document ids have no
    effect. Empty input gives empty output. Other columns are preserved unless their names collide
    with the output columns.
    """
    if check_every < 1:
        raise ValueError("check_every must be at least 1")
    model = read_tokenizer(documents.sparkSession, model_path)
    output_schema = schema_of(
        ids=ArrayType(INT), **({"decoded": TEXT} if decode else {})
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = _load_model(model).encode(as_strings(texts), check_every)
        return [ids, _load_model(model).decode(ids)] if decode else [ids]

    return with_computed_columns(
        documents, ["text"], encode_batch, output_schema, dropping=["text"]
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``ids`` column with its ``decoded`` text.

    A null or empty list decodes to an empty string. A list containing a null or out-of-vocabulary
    id decodes to null.
    """
    model = read_tokenizer(encoded.sparkSession, model_path)

    def decode_batch(ids: pa.ListArray) -> list[pa.Array]:
        return [_load_model(model).decode(ids)]

    return with_computed_columns(
        encoded, ["ids"], decode_batch, schema_of(decoded=TEXT), dropping=["ids"]
    )


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> BpeModel:
    return BpeModel(model)
