"""Tests for language ID on held-out text in synthetic languages, including two similar pairs."""

import numpy as np
import pyarrow as pa
import pytest

from loanmart.llm.language_id import train_language_model, with_language
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

SCHEMA = "lang string, text string"
EXAMPLES = [
    (lang, generator.text(30, seed))
    for lang, generator in LANGUAGES.items()
    for seed in range(60)
]
UNUSABLE = [(None, "unlabelled words"), ("zz", None), ("zz", "123 ...")]


@pytest.fixture(scope="module")
def model(spark):
    train_df = table(spark, EXAMPLES + UNUSABLE, SCHEMA)
    return train_language_model(with_clashing_columns(train_df), max_examples=50)


def test_model_groups_languages_by_family(model):
    assert model.between.contestants == ("germanic", "other", "romance")
    langs_by_family = {
        family: classifier.contestants for family, classifier in model.within.items()
    }
    assert langs_by_family == {
        "germanic": ("en", "nl"),
        "other": ("xx",),
        "romance": ("es", "pt"),
    }


@pytest.mark.parametrize(("words", "accuracy"), [(5, 0.95), (40, 1)])
def test_held_out_accuracy_meets_threshold(spark, model, words, accuracy):
    rows = [
        (lang, generator.text(words, -n))
        for lang, generator in LANGUAGES.items()
        for n in range(1, 61)
    ]
    predictions = with_language(table(spark, rows, SCHEMA), model).collect()
    assert np.mean([row.lang == row.lang_pred for row in predictions]) >= accuracy
    assert all(0 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂"] * 2
    predictions = with_language(
        with_clashing_columns(make_numbered_docs(spark, texts)), model
    ).collect()
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [
        (row.lang_pred, row.score) == ("und", 0) for row in predictions
    ] == has_no_letters
    assert has_clashing_columns_intact(predictions)


def test_long_text_is_scored_in_full_without_affecting_rest_of_batch(model):
    long_text = LANGUAGES["es"].text(70_000, 1) + LANGUAGES["nl"].text(300_000, 1)
    batch_result = model.predict(pa.array(["the", long_text, "que"])).to_pylist()
    assert batch_result[1]["lang_pred"] == "nl"
    single_result = model.predict(pa.array(["que"])).to_pylist()
    assert batch_result[2]["score"] == pytest.approx(
        single_result[0]["score"], abs=1e-5
    )


def test_training_ignores_example_order_and_duplicates(spark, model):
    train_df = table(spark, EXAMPLES[::-1] + EXAMPLES[:1] * 150, SCHEMA).repartition(3)
    retrained = train_language_model(train_df, max_examples=50)
    assert np.array_equal(retrained.between.weights, model.between.weights)
    assert np.array_equal(
        retrained.within["romance"].weights, model.within["romance"].weights
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), (EXAMPLES[:1], ("en", 1))]
)
def test_model_with_at_most_one_language_predicts_constant_label(spark, rows, answer):
    model = train_language_model(table(spark, rows, SCHEMA))
    assert with_language(make_numbered_docs(spark, ["words"]), model).collect() == [
        (0, "words", *answer)
    ]
    assert with_language(make_numbered_docs(spark, []), model).collect() == []
