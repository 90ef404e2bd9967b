"""Tokenize text with a word-level cache to avoid re-encoding repeated words.

A small set of words makes up most of any corpus. Texts are split at boundaries the tokenizer never
merges across, and each Python worker caches the token ids of the words it has seen.
"""

import os
import string
import zlib
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlens import files
from orderlens.llm.batches import as_strings, flatten

# Maximum cached word length in bytes. Each worker's Arrow table can cache over a million words.
_LONGEST_REMEMBERED = 32
_MEMORY_BYTES = 48 * 1024**2
_MAX_CHUNKS = 256
_WORDS_AT_ONCE = 2_000
_IDS = pa.list_(pa.int32())

_BLANK = 1
_NEWLINE = 2
_VISIBLE = 4
_LETTER = 8
_STOP = 16
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \t\r\n")] |= _BLANK
_BYTE_KINDS[ord("\n")] |= _NEWLINE
_BYTE_KINDS[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_KINDS[list(b",.;:!?")] |= _STOP
# UTF-8 lead bytes of characters that are neither Unicode whitespace nor a special token's "<".
_BYTE_KINDS[
    [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
] |= _VISIBLE


class CachedWordEncoder:
    """Encodes texts using a size-bounded cache of token ids per word.

    ``word_starts`` returns a mask of the UTF-8 bytes before which text can be split, using at most
    one byte of lookahead. ``encode_words`` returns the token ids of each word.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[list[int]]],
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._known = pa.schema({"word": pa.large_binary(), "ids": _IDS}).empty_table()

    def encode(self, texts: Sequence[bytes], end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, appending ``end_id`` if provided."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.append(self._word_starts(np.frombuffer(data, np.uint8)), True)
        # Ignore splits before a text's last byte, where lookahead may have read the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        ids, id_offsets = flatten(self._ids_of(words.dictionary).take(words.indices))

        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding only the cache misses."""
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = words.take(miss_indices)
        batches = (
            misses[start : start + _WORDS_AT_ONCE]
            for start in range(0, len(misses), _WORDS_AT_ONCE)
        )
        ids = [
            pa.array(self._encode_words(as_strings(batch)), _IDS) for batch in batches
        ]
        new_entries = pa.table({"word": misses, "ids": pa.chunked_array(ids, _IDS)})
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(misses), _LONGEST_REMEMBERED)
            )
        )

        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return (
            pa.chunked_array([*cached_ids.chunks, *ids], _IDS)
            .combine_chunks()
            .take(order)
        )

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        if cache.nbytes > _MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            cache = cache[: len(cache) * 3 // 4]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URL. Executors receive it in the task closure."""
    return files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> CachedWordEncoder:
    """Build an encoder from a ``tokenizers`` JSON definition. No special tokens are added.

    Splitting on word boundaries works for standard byte-level and word-level BPE. The split is
    validated on probe strings covering character combinations around a boundary. If the token ids
    differ, the encoder falls back to encoding whole texts.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            word.ids
            for word in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    fragments = ["of", "The", " ", "\n", "\t", ".", "'s", "é", "1"]
    probes = [f"a{x}{y}{z}b" for x, y, z in product(fragments, repeat=3)]
    probes += [
        f"a{sep}{token}{sep}b" for token in added_tokens for sep in ("", " ", "\n\n")
    ]
    encoder = CachedWordEncoder(_word_starts, encode_words)
    if encoder.encode([probe.encode() for probe in probes]).to_pylist() == encode_words(
        probes
    ):
        return encoder
    return CachedWordEncoder(lambda data: np.zeros(len(data), bool), encode_words)


def id_checksums(id_lists: pa.ListArray) -> pa.Array:
    """Return the CRC-32 of each id list, serialised as little-endian 32-bit integers."""
    ids, offsets = flatten(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark splits at the last whitespace before a word, after a newline, and before punctuation."""
    byte_classes = _BYTE_KINDS.take(data)
    current = byte_classes[:-1]
    following = byte_classes[1:]
    before_word = following & _VISIBLE > 0
    starts = np.zeros(len(data), bool)
    starts[:-1] = (current & _BLANK > 0) & before_word
    starts[1:] |= (current & _NEWLINE > 0) & before_word
    starts[1:] |= (current & _LETTER > 0) & (following & _STOP > 0)
    return starts
