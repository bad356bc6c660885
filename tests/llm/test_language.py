"""Tests for language identification, including accuracy on held-out texts."""

import random

import pytest

from tests.comparing import to_row_multiset
from tests.llm.texts import DOCUMENT_SCHEMA, SYLLABLES, generate_text
from varve.llm.language import (
    LanguageModel,
    identify_languages,
    filter_identified,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"


def labelled(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, rng.randint(5, 200), lang))
        for lang in [*SYLLABLES] * rows_per_language
    ]


@pytest.fixture
def model(frame) -> LanguageModel:
    invalid_rows = [(None, "no label"), ("north", None), ("digits", "12 34")]
    return train_language_model(frame(LABELLED_SCHEMA, *labelled(1, 30), *invalid_rows))


def test_identifies_held_out_texts_case_insensitively(frame, model):
    rows = labelled(2, 100) + [
        (lang, f"{text.upper()}!!") for lang, text in labelled(3, 20)
    ]
    predictions = identify_languages(frame(LABELLED_SCHEMA, *rows), model)
    assert list(model.dictionaries) == sorted(SYLLABLES)
    assert predictions.filter(
        "lang = lang_pred AND NOT rejected AND score <= 1"
    ).count() == len(rows)


def test_handles_edge_case_texts(frame, model):
    rng = random.Random(4)
    mostly_south = f"{generate_text(rng, 5_000)} {generate_text(rng, 200_000, 'south')}"
    unknown_language_text = "".join(rng.choices("αβγδεζηθ ", k=2_000))
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "12 ½ \u0301 …"),
        (3, mostly_south),
        (4, unknown_language_text),
    ]
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "'old' AS score", "'mine' AS found"
    )
    predictions = identify_languages(documents, model)
    assert predictions.columns == [
        "doc_id",
        "text",
        "found",
        "lang_pred",
        "score",
        "rejected",
    ]
    undetermined = predictions.filter("lang_pred = 'und' AND score = 0")
    assert to_row_multiset(undetermined, "doc_id") == {(1,): 1, (2,): 2, (None,): 1}
    assert to_row_multiset(predictions.filter("NOT rejected"), "lang_pred") == {
        ("south",): 1
    }
    assert to_row_multiset(filter_identified(documents, model)) == {
        (3, mostly_south, "old", "mine"): 1
    }
    assert identify_languages(frame(DOCUMENT_SCHEMA), model).isEmpty()


def test_model_is_size_limited_and_deterministic(frame):
    training_df = frame(LABELLED_SCHEMA, *labelled(5, 200), *[("north", "skja")] * 500)
    first, second = (
        train_language_model(df, 20, 1_000)
        for df in (training_df, training_df.repartition(7))
    )
    assert first.dictionaries == second.dictionaries
    assert all(900 < len(content) <= 1_000 for content in first.dictionaries.values())


def test_predict_handles_empty_model_single_language_and_ties(frame):
    text = generate_text(random.Random(6), 50)
    content = text.encode()
    assert (
        train_language_model(frame(LABELLED_SCHEMA)).predict([text])[0]["lang"].as_py()
        == "und"
    )
    assert LanguageModel({"only": content}).predict([text])[0]["margin"].as_py() > 0.5
    tie = LanguageModel({"b": content, "a": content}).predict([text])
    assert tie.to_pylist() == [{"lang": "a", "margin": 0}]
