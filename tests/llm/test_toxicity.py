"""Tests that the two toxicity language models are normalised and generalise to unseen documents.

All toxic words and texts defined here are synthetic.
"""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adcadence.llm.jobs import toxicity_scores
from adcadence.llm.kneser_ney import DISCOUNT, extract_bigrams, build_models
from adcadence.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import (
    make_corpus_df,
    generate_words,
    read_sample_rows,
    text,
    write_corpus,
)
from tests.support import collect_sorted_rows

TOXIC_WORDS = ["blorfhead", "snarkwit", "gribble"]
VOCABULARY = generate_words("vocabulary", 150)


def make_document(seed: int, toxic: bool, length: int = 80) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length) + rng.choices(
        TOXIC_WORDS, k=toxic * length // 25
    )
    return text(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(doc_id, make_document(doc_id, doc_id % 5 == 0)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs += [docs[0], (300, None), (301, ""), (None, "no id"), (302, "unlabelled")]
    labels += [labels[1], (0, 0), (300, 1), (301, 1), (None, 1), (302, None), (999, 1)]
    return fit_toxicity(
        make_corpus_df(spark, "documents", docs),
        make_corpus_df(spark, "labels", labels),
    )


def test_sample_held_out_f1_exceeds_threshold(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs = [(doc_id, make_document(doc_id, doc_id % 3 == 0)) for doc_id in range(120)]
    results = []
    for flip_labels in (False, True):
        labels = [
            (
                doc_id,
                int(
                    (doc_id % 3 == 0)
                    != (flip_labels and zlib.crc32(b"%d" % doc_id) % 4 == 2)
                ),
            )
            for doc_id, _ in docs
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        results.append(collect_sorted_rows(toxicity_scores(spark, corpus_dir)))
    assert results[0] == results[1]


def test_conditional_probabilities_sum_to_one(model):
    models = model.models
    all_words = np.concatenate([models.words, models.stems << 32 | 1, [2**62 + 1]])
    for previous_word in [*models.words[:20], 12345]:
        probabilities = models.chances(
            np.full(len(all_words), previous_word), all_words
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-4)


def test_models_reduce_to_standard_kneser_ney_without_class_evidence():
    _, _, (a, b) = extract_bigrams(pa.array(["a b"]))
    counts = {
        "negative": [1, 3],
        "positive": [1, 2],
        "predecessors": [1, 2],
        "followed": [5, 2],
    }
    unigrams = pa.table({"word": [a, b], **counts})
    bigrams = pa.table({"previous": [a], "word": [b], "negative": [2], "positive": [1]})
    discounted_prob = (3 - DISCOUNT) / 5
    expected = discounted_prob + (1 - discounted_prob) * (2 - DISCOUNT) / (1 + 2 + 1)
    probabilities = build_models(unigrams, bigrams).chances(
        np.array([a]), np.array([b])
    )
    assert probabilities[0] == pytest.approx([expected, expected])


def test_handles_edge_case_texts_and_unseen_word_forms(spark, model):
    clean_texts = [
        None,
        "",
        "?!",
        "wholly unknown words",
        make_document(1001, False, 200_000),
    ]
    toxic_texts = [
        make_document(1002, True).upper(),
        "you blorfheads",
        make_document(1003, False, 50_000) + " gribble" * 3000,
    ]
    rows = list(enumerate(clean_texts + toxic_texts)) + [(None, "plain"), (0, None)]
    docs_df = make_corpus_df(spark, "documents", rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (0,),
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
    ]
    assert collect_sorted_rows(
        docs_df.filter("doc_id < 3").select(model.score("text")).distinct()
    ) == [(0.0,)]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_documents_without_toxic_labels(spark, labels):
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(doc_id, make_document(doc_id, True)) for doc_id in range(4)],
    )
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_corpus_df(spark, "labels", labels))
        ).count()
        == 4
    )
