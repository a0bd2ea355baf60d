"""Tests for language identification: model probabilities, held-out accuracy and rejection."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparing import parametrize_folders
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tripmart.llm import kneser_ney
from tripmart.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    Ngrams,
    compute_cross_entropies,
)
from tripmart.llm.languages import train_language_identifier
from tripmart.llm.queries import language_predictions

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": "an er th in on re ou st",
    "xb": "ä ung sch ei ver en ge ich",
    "xc": "ко на ст ро ли ве да по",
}


def make_labelled_documents():
    return [
        (seed, generate_text(seed, 120, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]


def reference_cross_entropy(training_texts, text, order):
    """Compute interpolated Kneser-Ney cross-entropy using plain dictionaries. Assumes lowercase words."""

    def extract_ngrams(words):
        padded = " " * (order - 1) + words + " "
        return [padded[start : start + order] for start in range(len(words) + 1)]

    counts = {
        order: Counter(
            gram for words in training_texts for gram in extract_ngrams(words)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    def probability(gram):
        if not gram:
            return 1 / ALPHABET_SIZE
        gram_counts = counts[len(gram)]
        n1, n2 = (max(1, list(gram_counts.values()).count(count)) for count in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if not (
            context_counts := [
                count for other, count in gram_counts.items() if other[:-1] == gram[:-1]
            ]
        ):
            return probability(gram[1:])
        return (
            max(gram_counts[gram] - discount, 0)
            + discount * len(context_counts) * probability(gram[1:])
        ) / sum(context_counts)

    return -np.mean(np.log2([probability(gram) for gram in extract_ngrams(text)]))


@pytest.mark.parametrize("order", [1, 3, 5])
@pytest.mark.parametrize("stretch", [1, 3, 8, 1000])
def test_cross_entropy_matches_reference(monkeypatch, order, stretch):
    monkeypatch.setattr(kneser_ney, "_STRETCH", stretch)
    training_texts = ["the cat sat on the mat", "that hat is the cats", "a"]
    texts = ["the hat", "zebra ж", "a", ""]
    entropies = compute_cross_entropies(
        texts, [CharacterModel.fit(Ngrams.of(training_texts, order))], order
    ).ravel()
    assert entropies == pytest.approx(
        [reference_cross_entropy(training_texts, text, order) for text in texts],
        rel=1e-5,
    )


def test_ignores_case_digits_and_punctuation():
    model = CharacterModel.fit(Ngrams.of([generate_text(1, 200)], 5))
    assert (
        len(
            set(
                compute_cross_entropies(
                    ["aner thin", " ANER, 42\nThin!!"], [model], 5
                ).ravel()
            )
        )
        == 1
    )


def test_classifies_edge_case_texts_and_rejects_unknown_languages(spark):
    invalid_rows = [
        (None, None, "xa"),
        (1, "123", "digits"),
        (2, generate_text(3, 50), None),
    ]
    identifier = train_language_identifier(
        with_conflicting_columns(
            create_df(
                spark, make_labelled_documents() * 2 + invalid_rows, LABELLED_SCHEMA
            )
        )
    )
    assert identifier.languages == sorted(SYLLABLES)

    expected_langs = {
        generate_text(99 + size, size, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for size in (4, 30, 900)
    }
    unknown_lang_texts = [
        generate_text(1, 80, "ki mu wa zo pi fy"),
        generate_text(1, 80, "λο γο σα"),
    ]
    mixed_lang_text = generate_text(1, 300, SYLLABLES["xb"]) + generate_text(
        1, 9000, SYLLABLES["xc"]
    )
    texts = [
        *expected_langs,
        *unknown_lang_texts,
        mixed_lang_text,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        "12 !?",
    ]
    predictions = identifier.identify(
        with_conflicting_columns(create_df(spark, [(None, text) for text in texts]))
    ).collect()
    by_text = {row.text: row for row in predictions}

    assert Counter(row.text for row in predictions) == Counter(texts)
    assert all(
        (by_text[text].lang_pred, by_text[text].rejected) == (lang, False)
        for text, lang in expected_langs.items()
    )
    assert (
        all(by_text[text].rejected for text in unknown_lang_texts)
        and by_text[mixed_lang_text].lang_pred == "xc"
    )
    for row in predictions:
        assert 0 <= row.score <= 1 and row.draw == "mine"
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in SYLLABLES or (
            row.lang_pred,
            row.score,
            row.rejected,
        ) == ("und", 0, True)


def test_sample_size_limits_model_size(spark):
    docs = make_labelled_documents()
    identifier = train_language_identifier(
        create_df(spark, docs, LABELLED_SCHEMA), sample_chars=3
    )
    assert max(len(model.grams) for model in identifier.models.value) <= 5 * max(
        len(text) for _, text, _ in docs
    )


def test_trains_on_one_text_per_language_and_breaks_ties_alphabetically(spark):
    docs_df = create_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], LABELLED_SCHEMA
    )
    assert {
        (row.lang_pred, row.rejected)
        for row in train_language_identifier(docs_df).identify(docs_df).collect()
    } == {("aa", False)}


def test_predicts_undetermined_without_training_labels(spark):
    identifier = train_language_identifier(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        identifier.identify(create_df(spark, [(1, "words")])).first().lang_pred == "und"
    )
    assert identifier.identify(create_df(spark, [])).isEmpty()


@parametrize_folders("sf0.01")
def test_held_out_documents_are_identified_and_kept(spark, folder):
    labels = dict(read_table_rows(folder, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
