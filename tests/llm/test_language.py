from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barscope.llm import language, queries
from barscope.llm.language import NgramHasher, identify_languages, train_language_model
from tests.llm.corpora import (
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
GREEK_LETTERS = "αβγδεζηθικλμ"


def count_hashed_features(hasher, texts) -> Counter:
    feature_counts = Counter()
    for rows, buckets, counts in hasher.counts(texts):
        feature_counts.update(
            dict(zip(zip(rows.tolist(), buckets.tolist()), counts.tolist()))
        )
    return feature_counts


def collect_predictions(docs, model) -> list:
    predictions_df = (
        identify_languages(docs, model).orderBy("doc_id").select("lang_pred", "score")
    )
    return list(map(tuple, predictions_df.collect()))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 50), "la") for n in range(5)]
    rows += [(n, generate_text(n, 50, GREEK_LETTERS), "el") for n in range(5)]
    rows += [(None, None, "xx"), (9, "123", "yy"), (9, generate_text(9, 50), None)]
    return train_language_model(
        with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA))
    )


@given(st.lists(st.text("abÄß😀 ", max_size=12), max_size=4), st.integers(1, 9))
def test_each_ngram_is_counted_once_for_any_window_size(texts, window_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "WINDOW", window_size)
        feature_counts = count_hashed_features(NgramHasher(3, 40), texts)
    assert feature_counts == count_hashed_features(NgramHasher(3, 40), texts)
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(
            n for (feature_row, _), n in feature_counts.items() if feature_row == row
        ) == sorted(expected.values())


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(medium_tables, "documents")
    }
    rows = queries.predicted_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.96
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_score_is_naive_bayes_posterior(spark):
    docs = create_df(
        spark, [(1, "aa", "x"), (1, "aa", "x"), (2, "b", "y")], LABELLED_SCHEMA
    )
    model = train_language_model(docs, NgramHasher(longest=1, bits=4), smoothing=1)
    # Padded "a" has two spaces. Training counts (16 buckets): x has 4 spaces and 4 "a", y 2 spaces.
    joint_x = 2 / 3 * (5 / 24) ** 3
    joint_y = 1 / 3 * (3 / 19) ** 2 / 19
    assert collect_predictions(create_df(spark, [(1, "A")]), model) == [
        ("x", pytest.approx(joint_x / (joint_x + joint_y)))
    ]


def test_texts_without_letters_are_skipped_in_training_and_undetermined(spark, model):
    assert model.languages == ["el", "la"]
    docs = create_df(
        spark, [(None, None), (1, ""), (2, " 12 ... 😀"), (2, " 12 ... 😀")]
    )
    assert collect_predictions(docs, model) == [("und", 0.0)] * 4


def test_classifies_long_text_in_full_and_preserves_other_columns(spark, model):
    text = generate_text(1, 20_000) + f" {generate_text(2, 1000, GREEK_LETTERS)}" * 400
    docs = with_conflicting_columns(create_df(spark, [(1, text)]))
    (row,) = identify_languages(docs, model).drop("text").collect()
    assert (row.lang_pred, row.score, row.key) == ("el", 1.0, "mine")


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = create_df(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    assert collect_predictions(docs, train_language_model(docs)) == [("a", 0.5)] * 2


def test_empty_tables(spark, model):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    assert collect_predictions(empty_df, model) == []
    assert collect_predictions(
        create_df(spark, [(1, "text")]), train_language_model(empty_df)
    ) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    docs = create_df(spark, [(n, "a", str(n)) for n in range(5)], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="room for 4 languages"):
        train_language_model(docs, NgramHasher(bits=22))
