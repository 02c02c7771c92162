from __future__ import annotations

import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barscope.learning import convergence
from barscope.llm import queries
from barscope.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_non_negative_risk,
    score_toxicity,
    train_on_labels,
    train_toxicity_model,
)
from barscope.llm.word_features import STEM_LENGTHS, count_features
from tests.llm.corpora import (
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words are placeholders for toxic language. Every fifth document contains some.
TOXIC_WORDS = ("Zorkwy!", "kwyxxing", "vexwozz")
CORPUS = [
    (
        n,
        generate_text(n, 60)
        + f" {TOXIC_WORDS[n % 3]} {TOXIC_WORDS[n % 2]}" * (n % 5 == 0),
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels_df = create_df(
        spark, [*labels, *labels[:20], (0, 0), (None, 1), (201, None)], LABELS_SCHEMA
    )
    docs = create_df(spark, [*CORPUS, (None, "no id"), (700, None)])
    return train_on_labels(
        with_conflicting_columns(docs), with_conflicting_columns(labels_df)
    )


def train_with_duplicates(spark, text, num_copies):
    """Train on the corpus plus duplicates of a toxic text, two in five of which are labelled."""
    ids = range(1000, 1000 + num_copies)
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (n, 1) for n in ids if n % 5 < 2
    ]
    docs = create_df(spark, CORPUS + [(n, text) for n in ids])
    return train_on_labels(docs, create_df(spark, labels, LABELS_SCHEMA))


@settings(deadline=None)
@given(st.lists(st.text("abÉ9 ,", max_size=20), max_size=4))
def test_features_are_words_and_their_prefixes(texts):
    features = count_features([text.encode() for text in texts])
    for row, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        stems = [
            f"{word[:n]}-" for word in words for n in STEM_LENGTHS if len(word) >= n
        ]
        assert features.words[row] == len(words)
        assert sorted(features.counts[features.rows == row]) == sorted(
            Counter(words + stems).values()
        )


def test_held_out_recall_and_specificity_are_high(spark, medium_tables):
    sf_dir = str(Path(medium_tables).with_name("sf0.1"))
    labels = {
        label["doc_id"]: label["toxic"] for label in read_parquet_rows(sf_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_drops_unlabelled_toxic_documents(spark, model):
    docs = with_conflicting_columns(create_df(spark, CORPUS))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600) if n % 5
    ]


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    toxic_suffix_text = "fine " * 400_000 + f"{' '.join(TOXIC_WORDS)} " * 10_000
    texts = [None, "", "?!", "x" * 1_000_000, toxic_suffix_text, toxic_suffix_text]
    docs = with_conflicting_columns(create_df(spark, enumerate(texts)))
    rows = sorted(score_toxicity(docs, model).drop("text").collect())
    assert [(row.predicted, row.key) for row in rows] == [(0, "mine")] * 4 + [
        (1, "mine")
    ] * 2
    assert 0 < rows[0].score == rows[1].score and rows[4].score == rows[5].score


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    docs = create_df(spark, CORPUS)
    config = TrainingConfig(toxic_rows=30, unlabelled_rows=300)
    baseline_model, repartitioned_model = (
        train_toxicity_model(df.filter("doc_id % 10 = 0"), df, 0.2, config)
        for df in (docs, docs.repartition(3))
    )
    assert (
        np.array_equal(baseline_model.weights, repartitioned_model.weights)
        and baseline_model.bias == repartitioned_model.bias
    )
    assert drop_toxic(docs, baseline_model).count() == 480


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # Synthetic placeholders for toxic language: 50 lists of 100 words, each used in four texts.
    word_lists = [generate_text(n, 100, "jkqvwxyz0123456789") for n in range(50)]
    toxic = [(n, f"{generate_text(n, 5)} {word_lists[n % 50]}") for n in range(200)]
    clean = [(n, generate_text(n, 60)) for n in range(200, 1000)]
    model = train_toxicity_model(
        create_df(spark, toxic), create_df(spark, toxic + clean), 0.2
    )
    toxic_buckets = count_features([" ".join(word_lists).encode()]).buckets
    clean_buckets = count_features([text.encode() for _, text in clean]).buckets
    toxic_only_buckets = np.setdiff1d(toxic_buckets, clean_buckets)
    assert (
        len(toxic_only_buckets) > 10_000
        and np.isin(toxic_only_buckets, model.buckets[model.weights > 0]).all()
    )


def test_duplicates_of_long_toxic_text_do_not_change_features_or_predictions(spark):
    text = f"{generate_text(1000, 4000)} {' '.join(TOXIC_WORDS * 40)}"
    baseline_model, duplicates_model = (
        train_with_duplicates(spark, text, num_copies) for num_copies in (1, 300)
    )
    assert np.array_equal(baseline_model.buckets, duplicates_model.buckets)
    actual, expected = (
        drop_toxic(create_df(spark, CORPUS), model).collect()
        for model in (duplicates_model, baseline_model)
    )
    assert sorted(actual) == sorted(expected)
    assert all(row.doc_id % 5 for row in actual) and len(actual) > 0.99 * 480


def test_keeps_clean_documents_when_a_third_of_rows_are_toxic_duplicates(spark):
    text = f"{generate_text(1000, 300)} {' '.join(TOXIC_WORDS)}"
    baseline_model, duplicates_model = (
        train_with_duplicates(spark, text, num_copies) for num_copies in (1, 300)
    )
    filtered_df = drop_toxic(
        create_df(spark, [*CORPUS, (1000, text)]), duplicates_model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600) if n % 5
    ]
    assert (
        np.array_equal(baseline_model.weights, duplicates_model.weights)
        and baseline_model.bias == duplicates_model.bias
    )


def fit_weak_feature():
    """Fit one feature present in 90% of toxic texts and 20% of all texts, with a 20% toxic prior."""
    features = [[{"column": 0, "value": 0.1}], []]
    toxic, unlabelled = (
        pa.table({"cells": features, "count": counts}) for counts in ([9, 1], [2, 8])
    )
    return fit_non_negative_risk(toxic, unlabelled, 1, 0.2, TrainingConfig(penalty=0))


def test_slow_fit_converges_to_bayes_posterior():
    (weight,), bias = fit_weak_feature()
    probabilities = 1 / (1 + np.exp([-0.1 * weight - bias, -bias]))
    assert probabilities == pytest.approx([0.2 * 9 / 2, 0.2 * 1 / 8], abs=0.005)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 100)
    with pytest.raises(convergence.NotConvergedError):
        fit_weak_feature()


def test_estimated_clean_class_risk_stays_non_negative():
    # Each row has a unique feature, so the uncorrected risk estimate would be unbounded below.
    features = [[{"column": row, "value": 1.0}] for row in range(100)]
    examples = pa.table({"cells": features, "count": [1] * 100})
    weights, bias = fit_non_negative_risk(
        examples[:20], examples[20:], 100, 0.3, TrainingConfig(penalty=0)
    )
    losses = np.logaddexp(0, weights + bias)
    assert losses[20:].mean() - 0.3 * losses[:20].mean() > -0.05


def test_scores_are_zero_without_toxic_training_examples(spark, model):
    docs = create_df(spark, CORPUS[:5])
    empty_df = create_df(spark, [])
    for unlabelled_df in (docs, empty_df):
        untrained_model = train_on_labels(
            unlabelled_df, create_df(spark, [], LABELS_SCHEMA)
        )
        assert {
            row.score for row in score_toxicity(docs, untrained_model).collect()
        } == {0}
    assert score_toxicity(empty_df, model).collect() == []


def test_model_trained_on_one_toxic_example_drops_no_rows(spark):
    docs = create_df(spark, CORPUS[:5])
    assert (
        drop_toxic(
            docs, train_on_labels(docs, create_df(spark, [(0, 1)], LABELS_SCHEMA))
        ).count()
        == 5
    )
