"""Tests for language identification on held-out texts in synthetic languages."""

import random

import pytest

from orderlens.llm import language_id
from orderlens.llm.language_id import (
    identify_languages,
    keep_known_languages,
    train_language_filters,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_and_check_passthrough,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def gibberish(rng, num_words):
    return " ".join("".join(rng.choices("qwxhfαβγδε", k=7)) for _ in range(num_words))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, 60, lang), lang) for lang in [*SYLLABLES, "north"] * 50]
    mislabelled_row = (generate_text(rng, 60, "south"), "north")
    invalid_rows = [
        (None, "north"),
        ("", "silent"),
        ("12 34", "digits"),
        (gibberish(rng, 99), None),
    ]
    return make_labelled_df(spark, [*rows, mislabelled_row, *invalid_rows])


@pytest.fixture(scope="module")
def filters(training):
    return train_language_filters(training)


def test_identifies_language_of_held_out_texts(filters):
    assert filters.languages[0] == "north" and set(filters.languages) == set(SYLLABLES)
    rng = random.Random(2)
    expected = list(SYLLABLES) * 100
    languages, scores = filters.identify(
        [generate_text(rng, 5, lang).upper() for lang in expected]
    )
    assert languages.tolist() == expected and scores.min() > 0.9


def test_scores_are_corrected_for_false_positives(training):
    rng = random.Random(3)
    small_filters = train_language_filters(training, slot_bits=10)
    assert small_filters.false_positive_rates.max() > 0.2
    _, (unknown_score, known_score) = small_filters.identify(
        [gibberish(rng, 3000), generate_text(rng, 3000)]
    )
    assert unknown_score < 0.06 and known_score > 0.98


def test_supports_more_than_eight_languages(spark):
    texts = {f"lang {letter}": f"{letter * 5} {letter}" for letter in "abcdefghijk"}
    filters = train_language_filters(
        make_labelled_df(spark, [row[::-1] for row in texts.items()])
    )
    assert filters.identify(list(texts.values()))[0].tolist() == list(texts)


def test_prediction_uses_full_text_and_is_independent_of_batching(
    spark, filters, monkeypatch
):
    rng = random.Random(4)
    rows = [
        *edge_case_rows(),
        (1, f"{generate_text(rng, 30_000)} {generate_text(rng, 50_000, 'east')}"),
        (2, "ζ"),
    ]
    predictions = identify_languages(documents(spark, rows), filters)
    actual = collect_and_check_passthrough(
        predictions, "doc_id", "text", "lang_pred", "score"
    )

    monkeypatch.setattr(language_id, "_BLOCK_CHARACTERS", 1009)
    unbatched = [
        [value.item() for value in filters.identify([text or ""])] for _, text in rows
    ]
    assert actual == sort_rows((*row, *result) for row, result in zip(rows, unbatched))
    assert unbatched[-2][0] == "east" and unbatched[-1] == ["north", 0]
    for _, text, lang, score in actual:
        assert (lang != "und") == any(map(str.isalpha, text or "")) and 0 <= score <= 1


def test_drops_texts_in_unknown_languages(spark, filters):
    rng = random.Random(5)
    expected = [(n, generate_text(rng, 20, lang)) for n, lang in enumerate(SYLLABLES)]
    rows = [*expected, (7, gibberish(rng, 20)), (8, "1 2 3"), (9, None)]
    filtered = keep_known_languages(documents(spark, rows), filters)
    assert collect_and_check_passthrough(filtered, "doc_id", "text") == expected


def test_drops_sample_language_excluded_from_training(spark, medium_dir):
    samples = spark.read.parquet(f"{medium_dir}/documents.parquet")
    filtered = keep_known_languages(
        samples, train_language_filters(samples.filter("lang != 'de'"))
    )
    before, after = (
        dict(collect_tuples(df.groupBy("lang").count())) for df in (samples, filtered)
    )
    assert after.get("de", 0) < 0.05 * before.pop("de")
    assert all(after[lang] >= 0.99 * count for lang, count in before.items())


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_language_filters(make_labelled_df(spark, []))
    predictions = identify_languages(documents(spark, [(1, "words")]), filters)
    assert collect_tuples(predictions, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(documents(spark, []), filters).isEmpty()
