"""Test held-out accuracy on synthetic languages, where related alphabets differ by one letter."""

import numpy as np
import pytest

from contrail.llm import language
from contrail.llm.language import (
    OneVsOneClassifier,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.texts import documents, random_text
from tests.rows import collect_sorted

ALPHABETS = {
    "nl": "aeiknrstj",
    "de": "aeiknrstü",
    "sv": "aeiknrstå",
    "es": "aodlcmuñ",
    "pt": "aodlcmuã",
    "unlisted": "абвгдежз",
}


def make_corpus(first_id, docs_per_language):
    languages = list(ALPHABETS) * docs_per_language
    return [
        (n, random_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "de"), (None, "123", "xx"), (None, "no label", None)]
    rows = make_corpus(0, 60) + make_corpus(0, 1) * 20 + invalid_rows
    return train_language_model(documents(spark, rows), examples_per_language=40)


def test_classifiers_form_hierarchy_by_language_family(model):
    assert {
        name: classifier.labels for name, classifier in model.tournaments.items()
    } == {
        "": ["germanic", "romance", "only unlisted"],
        "germanic": ["de", "nl", "sv"],
        "romance": ["es", "pt"],
        "only unlisted": ["unlisted"],
    }


def test_classifies_held_out_texts(spark, model):
    predictions = with_language(
        documents(spark, make_corpus(1000, 30)), model
    ).collect()
    assert len(predictions) == 180
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{random_text(1, 2000, ALPHABETS['es'])} {random_text(2, 250_000, ALPHABETS['sv'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ²"),
        (4, mixed_text),
        (None, "где"),
        (None, "где"),
    ]
    actual = collect_sorted(
        with_language(documents(spark, rows), model), "doc_id", "lang_pred", "score"
    )
    assert actual[2:5] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [actual[n][1] for n in (0, 1, 5)] == ["unlisted", "unlisted", "sv"]
    assert collect_sorted(with_language(documents(spark, []), model)) == []


def test_features_include_ngrams_across_block_boundaries(monkeypatch):
    expected = language.features(random_text(1, 300))
    monkeypatch.setattr(language, "_BLOCK_BYTES", 7)
    assert (language.features(random_text(1, 300)) == expected).all()


def test_single_language_and_empty_training_sets(spark):
    assert train_language_model(documents(spark, [(1, "abc", "en")])).predict(
        "xyz"
    ) == ("en", 1)
    assert train_language_model(documents(spark, [])).predict("xyz") == ("und", 0)


def test_linear_svm_converges_to_gradient_descent_optimum():
    vectors = np.array(
        [language.features(text) for _, text, _ in make_corpus(0, 4)], np.float64
    )
    labels = np.array([1, 1, 1, -1, -1, -1] * 4)
    weights = np.zeros(vectors.shape[1])
    for _ in range(3000):
        hinge_loss = np.maximum(1 - labels * (vectors @ weights), 0)
        weights -= 0.02 * (weights - 2 * (labels * hinge_loss) @ vectors)
    assert np.allclose(
        language.fit_linear_svm(vectors, labels, 1.0, epochs=100), weights, atol=1e-4
    )


def test_one_vs_one_tie_resolves_to_first_label():
    tied_classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.array([[1.0], [-1.0], [1.0]])
    )
    assert tied_classifier.winner(np.ones(1))[0] == "a"
    assert tied_classifier.winner(np.zeros(1)) == ("a", 0.5)


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = documents(
        spark, [*make_corpus(1000, 5), (1, None), (2, "?"), (3, "字字字")]
    )
    assert (
        collect_sorted(filter_by_language(docs_df, model, ["de"]), "lang")
        == [("de",)] * 5
    )
    assert filter_by_language(docs_df, model).count() == 30
    for incompatible_model, languages in [
        (model, ["de", "zh"]),
        (language.LanguageModel({}, {}), None),
    ]:
        with pytest.raises(ValueError, match="can't keep"):
            filter_by_language(docs_df, incompatible_model, languages)
