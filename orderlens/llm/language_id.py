"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so a few lookups give the bitmask of
all languages that contain an n-gram. The predicted language is the one with the most hits, after
correcting for expected false positives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    Batches,
    as_strings,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from orderlens.llm.documents import unique_column_name
from orderlens.schema import BOOLEAN, DOUBLE, LONG, TEXT, schema_of
from orderlens.workspace import materialize, scratch_scope

UNDETERMINED = "und"
# Unrelated languages that use the same alphabet share up to about 40% of their n-grams.
MIN_SCORE = 0.5
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_BLOCK_CHARACTERS = 2**17
# Odd multipliers: one for the n-gram hash, and one for each Bloom filter hash function.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SLOT_FACTORS = np.array([0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i`` of ``masks[p, slot]`` is for language ``8 * p + i``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false-positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.masks
        ]
        fill_ratios = np.ravel(set_bits)[: len(self.languages)] / self.masks.shape[1]
        return fill_ratios ** len(_SLOT_FACTORS)

    def identify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its corrected n-gram hit rate."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        hits, ngram_counts = self._count_hits(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates + 1e-12
        )
        scores = scores.clip(0, 1)
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(ngram_counts > 0, predictions, UNDETERMINED), scores.max(axis=1)

    def _count_hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        hits = np.zeros((len(texts), len(self.masks), 8), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for text_indices, hashes in _iter_ngram_hashes(texts):
            first = text_indices[0]
            count = text_indices[-1] - text_indices[0] + 1
            slots = _bloom_filter_slots(hashes, self.masks.shape[1])
            row_offsets = (text_indices - first) * 256
            for plane_index, plane in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(plane.take(slots))
                histogram = np.bincount(
                    row_offsets + hit_masks, minlength=count * 256
                ).reshape(count, 256)
                hits[first : first + count, plane_index] += histogram @ _BITS_OF_BYTE
            ngram_counts[first : first + count] += histogram.sum(axis=1)
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], ngram_counts


def train_language_filters(
    labelled: DataFrame,
    min_frequency: float = 1e-5,
    max_frequency_ratio: float = 8,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Train filters on the full ``text`` of every row with a ``lang``, including duplicate rows.

    An n-gram is added to a language's filter if its relative frequency is at least
    ``min_frequency`` and it is at most ``max_frequency_ratio`` times as frequent in any other
    language. This stops quotations and mislabelled rows from saturating the filters as the corpus
    grows, and at most ``1 / min_frequency`` hashes per language are collected to the driver. Each
    filter has ``2 ** slot_bits`` slots.

    Languages are ordered by descending n-gram count. Those whose texts have no letters are skipped.
    """
    with scratch_scope(labelled.sparkSession):
        counts = materialize(_count_ngrams(labelled))
        totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("total"))
        ranked = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(ranked) > MAX_LANGUAGES:
            raise ValueError(
                f"There are labels for more than {MAX_LANGUAGES} languages"
            )
        languages = [row.lang for row in ranked]
        masks = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
        if not languages:
            return LanguageFilters((), masks)

        lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        frequency = F.col("occurrences") / F.get(
            F.lit([row.total for row in ranked]), lang_index
        )
        selected_ngrams = (
            counts.select("ngram", lang_index.alias("number"), frequency.alias("share"))
            .filter(F.col("share") >= min_frequency)
            .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
            .filter(F.col("highest") <= max_frequency_ratio * F.col("share"))
            .select("ngram", "number")
            .toArrow()
        )
    plane, bit = np.divmod(selected_ngrams["number"].to_numpy(), 8)
    for slots in _bloom_filter_slots(
        selected_ngrams["ngram"].to_numpy().astype(np.uint32), masks.shape[1]
    ):
        np.bitwise_or.at(masks, (plane, slots), (1 << bit).astype(np.uint8))
    return LanguageFilters(tuple(languages), masks)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    filters contain no languages. Ties go to the language with more training text. Texts are not
    truncated, identical texts get identical results, and empty input returns an empty result.
    Existing ``lang_pred`` and ``score`` columns are replaced, and all others are preserved.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(values) for values in filters.identify(as_strings(texts))]

    return with_computed_columns(
        documents, ["text"], predict, schema_of(lang_pred=TEXT, score=DOUBLE)
    )


def keep_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to documents that are not predicted as ``und`` and score at least ``min_score``."""
    flag_col = unique_column_name(documents, "is_known")

    def is_known_language(texts: pa.Array) -> list[pa.Array]:
        languages, scores = filters.identify(as_strings(texts))
        return [pa.array((languages != UNDETERMINED) & (scores >= min_score))]

    flagged = with_computed_columns(
        documents, ["text"], is_known_language, schema_of(**{flag_col: BOOLEAN})
    )
    return flagged.filter(F.col(flag_col)).drop(flag_col)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    schema = schema_of(lang=TEXT, ngram=LONG, occurrences=LONG)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                hashes = np.empty(0, np.uint32)
                counts = np.empty(0)
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], "text"
                ):
                    block_counts = [
                        np.unique_counts(h)
                        for _, h in _iter_ngram_hashes(as_strings(chunk["text"]))
                    ]
                    hashes, counts = map(
                        np.concatenate, zip((hashes, counts), *block_counts)
                    )
                    hashes, inverse_indices = np.unique_inverse(hashes)
                    counts = np.bincount(inverse_indices, counts)
                columns = [hashes.astype(np.int64), counts.astype(np.int64)]
                yield pa.record_batch(
                    [pa.repeat(lang, len(hashes)), *columns], schema.names
                )

    examples = labelled.select(
        F.col("lang").cast(TEXT), F.col("text").cast(TEXT)
    ).dropna()
    partial_counts = map_batches(examples.toDF("lang", "text"), count_per_batch, schema)
    return partial_counts.groupBy("lang", "ngram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of text indices and n-gram hashes, one block at a time.

    N-grams span three or more characters of an alphabetic word, including its boundaries.
    """
    padded_text = f" {'  '.join(texts)}" + " " * _LONGEST_NGRAM
    ends = np.cumsum([len(text) + 2 for text in texts])
    for start in range(0, ends[-1], _BLOCK_CHARACTERS):
        size = min(_BLOCK_CHARACTERS, ends[-1] - start)
        block = padded_text[start : start + size + _LONGEST_NGRAM - 1].encode(
            "utf-32-le"
        )
        code_points = _lowercase_letter_table().take(np.frombuffer(block, np.uint32))
        lengths = np.diff(ends.clip(start, start + size), prepend=start)
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

        hashes = code_points[:size] * _HASH_FACTOR + code_points[1 : size + 1]
        in_word = np.ones(size, bool)
        for offset in range(2, _LONGEST_NGRAM):
            hashes = (hashes ^ hashes >> 15) * _HASH_FACTOR + code_points[
                offset : size + offset
            ]
            in_word &= code_points[offset - 1 : size + offset - 1] != 0
            if len(positions := np.flatnonzero(in_word)):
                yield text_indices.take(positions), hashes.take(positions)


def _bloom_filter_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Return one row of slot indices per hash function; ``num_slots`` must be a power of two."""
    return _SLOT_FACTORS[:, None] * hashes >> 33 - num_slots.bit_length()


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.copy().view("U1")
    for code_point in np.flatnonzero(np.strings.isupper(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table * np.strings.isalpha(characters)
