"""Test language identification on held-out documents and segmentation of mixed-language text."""

from itertools import pairwise, product

import numpy as np
import pytest

from adcadence.llm.jobs import document_languages
from adcadence.llm.language_id import viterbi_decode, fit_language_model
from tests.llm.corpus import make_corpus_df, generate_words, read_sample_rows, text

# Alphabets for four synthetic languages.
ALPHABETS = {
    "aa": "ptkaeiou",
    "bb": "mnrlaeiouß",
    "cc": "абвгдежз",
    "dd": "कखगघचज\u093f",
}


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    return text(
        [
            ALPHABETS[language][0] + word
            for word in generate_words(seed, num_words, ALPHABETS[language])
        ]
    )


@pytest.fixture(scope="module")
def identify(spark):
    train_docs = [
        (seed, generate_language_text(language, seed, 200), language)
        for language in ALPHABETS
        for seed in range(5)
    ]
    train_docs += [
        train_docs[0],
        (None, None, "aa"),
        (7, "", "bb"),
        (8, generate_language_text("aa", 8, 500), None),
    ]
    model = fit_language_model(make_corpus_df(spark, "documents", train_docs))

    def predict(*texts: str | None) -> list:
        docs_df = make_corpus_df(spark, "documents", list(enumerate(texts)))
        return [
            row[1]
            for row in sorted(
                docs_df.select("doc_id", model.identify("text")).collect()
            )
        ]

    return predict


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_segments_mixed_text_at_language_boundaries(identify):
    segment_specs = [("bb", 30), ("aa", 60), ("cc", 1), ("aa", 5), ("dd", 4)]
    segments = [
        (language, generate_language_text(language, 100 + num_words, num_words))
        for language, num_words in segment_specs
    ]
    mixed_text = "😀 " + ", 12 ".join(segment for _, segment in segments) + "!"
    (prediction,) = identify(mixed_text)
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(0.65))


def test_single_loanword_does_not_split_span(identify):
    (prediction,) = identify(
        f"{generate_language_text('aa', 50, 20)} marmelnar {generate_language_text('aa', 51, 20)}"
    )
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_handles_edge_case_texts(identify):
    long_text = (
        generate_language_text("aa", 60, 20_000)
        + " "
        + generate_language_text("bb", 61, 30_000).upper().replace("SS", "ß")
    )
    *no_word_preds, unknown_script_pred, long_text_pred = identify(
        None, "", "12 ?", "\u0301", "ελλη", long_text
    )
    assert all(tuple(prediction) == ("und", 0, []) for prediction in no_word_preds)
    assert unknown_script_pred.lang in ALPHABETS and unknown_script_pred.score < 0.9
    assert (long_text_pred.lang, len(long_text_pred.spans)) == ("bb", 2)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_corpus_df(spark, "documents", [(1, "some words", None)])
    prediction = docs_df.select(fit_language_model(docs_df).identify("text")).first()[0]
    assert (prediction.lang, prediction.score) == ("und", 0)


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(1).normal(size=(18, 3))
    lengths = np.array([5, 0, 7, 1, 5])
    paths = np.split(
        viterbi_decode(scores, np.arange(18), lengths, 0.8), lengths.cumsum()[:-1]
    )
    for sequence_scores, path in zip(np.split(scores, lengths.cumsum()[:-1]), paths):
        path_scores = {
            labels: sequence_scores[np.arange(len(sequence_scores)), list(labels)].sum()
            - 0.8 * sum(previous != current for previous, current in pairwise(labels))
            for labels in product(range(3), repeat=len(sequence_scores))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)
