"""Toxicity scoring with a classifier trained on confirmed toxic texts and unlabelled texts.

The classifier minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). Unlabelled text is treated as clean, and the loss due to its
toxic fraction (the class prior) is then subtracted. No negative labels are required.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.learning.convergence import require_convergence
from barscope.llm.blocks import (
    batch_by_size,
    map_texts,
    lengths_to_offsets,
    iter_rows,
    utf8,
)
from barscope.llm.groups import Groups
from barscope.llm.word_features import BUCKETS, count_features
from barscope.storage.scratch import materialize

THRESHOLD = 0.5

# Smoothing term added to the word count so that one word cannot dominate a very short text.
EXTRA_WORDS = 50

# The square root of a count has a standard deviation of about 0.5, so this subtracts 1.5 sigma.
COUNT_MARGIN = 0.75

# A feature below this fraction of the top feature's evidence would incur 400 times its L2 penalty.
# These are mostly common words, which would bloat the sample without contributing to scores.
MIN_EVIDENCE = 0.05

# The risk oscillates between steps, so convergence is checked over windows of this many steps.
STRETCH_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Feature selection uses counts over all texts and keeps every feature with enough evidence.
    Weights are fitted on a seeded sample of at most ``toxic_rows`` and ``unlabelled_rows`` distinct
    texts, each reduced to its selected features. Training starts at ``learning_rate`` and stops
    when the risk varies by less than ``tolerance``.
    """

    toxic_rows: int = 10_000
    unlabelled_rows: int = 30_000
    penalty: float = 2e-5
    learning_rate: float = 0.1
    tolerance: float = 1e-6
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the sorted hash ``buckets`` of words and word prefixes."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def terms(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted features in sparse COO format as (rows, columns, values).

        Each feature is the square root of its count per 100 words.
        """
        rows, buckets, counts, word_counts = count_features(texts, self.buckets)
        columns = np.searchsorted(self.buckets, buckets)
        term_freqs = 100 * counts / (word_counts[rows] + EXTRA_WORDS)
        return rows, columns, np.sqrt(term_freqs) * self.weights[columns]

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null or empty text is treated as having no features."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            rows, _, values = self.terms(texts)
            return pa.array(_sigmoid(np.bincount(rows, values, len(texts)) + self.bias))

        return map_texts(score_batch, text, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` for each ``text``, and ``predicted``: 1 if the score is at least 0.5, else 0.

    Rows are scored independently. Input columns are preserved, except that any with those two
    names are overwritten.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving all columns."""
    return docs.filter(model.score("text") < THRESHOLD)


def train_on_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train with the documents labelled 1 in ``labels`` (``doc_id``, ``toxic``) as positives.

    All of ``docs`` forms the unlabelled set, and the class prior is the toxic fraction of the
    distinct labelled texts. Null ids, null labels and labels with no matching document are ignored.
    If an id or text has conflicting labels, 1 takes precedence.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
    )
    toxic_ids = Groups(
        doc_labels.filter("is_toxic").selectExpr("doc_id AS key", "1 AS members")
    )
    texts = docs.select("doc_id", "text")
    toxic = (
        toxic_ids.attach_to(texts, "doc_id").filter("group IS NOT NULL").drop("group")
    )
    return train_toxicity_model(
        materialize(toxic), texts, _class_prior(texts, doc_labels), config
    )


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of both inputs; ``prior`` is the toxic fraction of ``unlabelled``.

    Null text is treated as empty, and duplicate texts within an input count once. If either input
    is empty, or no feature distinguishes the toxic texts, the model scores every text as 0.
    """
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie strictly between 0 and 1")
    toxic_count, toxic_doc_freqs = _document_frequencies(toxic, None)
    candidates = np.flatnonzero(toxic_doc_freqs).astype(np.int32)
    unlabelled_count, unlabelled_doc_freqs = _document_frequencies(
        unlabelled, candidates
    )
    empty_model = ToxicityModel(candidates[:0], np.empty(0), -np.inf)
    if not toxic_count or not unlabelled_count:
        return empty_model

    # A feature exclusive to toxic texts has a lift of 1 / prior. Scale each feature by a
    # conservative estimate of its fraction of that lift, so weak features are penalised more.
    sqrt_freqs = np.sqrt(toxic_doc_freqs[candidates])
    expected = (unlabelled_doc_freqs[candidates] + 0.5) * toxic_count / unlabelled_count
    evidence = (
        ((sqrt_freqs - COUNT_MARGIN) ** 2 / expected - 1) / (1 / prior - 1)
    ).clip(0, 1)
    evidence[evidence < MIN_EVIDENCE * evidence.max(initial=0)] = 0
    selected = np.flatnonzero(evidence)
    if not len(selected):
        return empty_model
    model = ToxicityModel(
        candidates[selected], evidence[selected] / evidence.max(), 0.0
    )

    samples = (
        _sample(toxic, config.toxic_rows, model, config.seed),
        _sample(unlabelled, config.unlabelled_rows, model, config.seed),
    )
    weights, bias = fit_non_negative_risk(*samples, len(selected), prior, config)
    return replace(model, weights=model.weights * weights, bias=bias)


def fit_non_negative_risk(
    toxic: pa.Table,
    unlabelled: pa.Table,
    num_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam on sparse feature vectors (``cells``) weighted by ``count``.

    The risk on clean text is estimated as the mean loss on unlabelled rows minus ``prior`` times
    the mean loss on toxic rows. A negative estimate indicates overfitting, so that step performs
    gradient ascent on it instead. Weights are clipped to be non-negative so that benign words
    cannot cancel out toxic ones.

    Training stops when the penalised risk varies by less than the tolerance over a window of
    ``STRETCH_STEPS`` steps, and raises ``NotConvergedError`` if it never does. The learning rate is
    halved after each window that fails to reduce the mean risk.
    """
    combined = pa.concat_tables([toxic, unlabelled])
    examples = combined["cells"].combine_chunks()
    counts = combined["count"].to_numpy()
    num_rows = len(combined)
    rows = np.repeat(np.arange(num_rows), examples.value_lengths())
    columns, values = (field.to_numpy() for field in examples.flatten().flatten())
    columns = columns.astype(np.intp)
    values = values.astype(np.float64)
    toxic_counts = np.where(np.arange(num_rows) < len(toxic), counts, 0)
    toxic_weights = prior * toxic_counts / toxic_counts.sum()
    clean_weights = (counts - toxic_counts) / (
        counts - toxic_counts
    ).sum() - toxic_weights

    parameters, moment1, moment2 = np.zeros((3, num_features + 1))
    learning_rate = config.learning_rate
    risks = []
    previous_risk = np.inf
    for epoch in itertools.count(1):
        logits = (
            np.bincount(rows, values * parameters[columns], num_rows) + parameters[-1]
        )
        losses = np.logaddexp(0, logits)
        clean_risk = np.sum(clean_weights * losses)
        l2_penalty = config.penalty / 2 * np.sum(parameters[:-1] ** 2)
        risks.append(
            np.sum(toxic_weights * (losses - logits)) + max(clean_risk, 0) + l2_penalty
        )
        if len(risks) == STRETCH_STEPS:
            if np.ptp(risks) < config.tolerance:
                return parameters[:-1], float(parameters[-1])
            if np.mean(risks) > previous_risk - config.tolerance:
                learning_rate /= 2
            risks, previous_risk = [], np.mean(risks)
        require_convergence("the toxicity classifier", epoch)

        probabilities = _sigmoid(logits)
        if clean_risk >= 0:
            logit_grads = clean_weights * probabilities + toxic_weights * (
                probabilities - 1
            )
        else:
            logit_grads = -clean_weights * probabilities
        weight_grads = np.bincount(columns, values * logit_grads[rows], num_features)
        gradient = np.append(
            weight_grads + config.penalty * parameters[:-1], logit_grads.sum()
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        update = (
            moment1 / (1 - 0.9**epoch) / (np.sqrt(moment2 / (1 - 0.999**epoch)) + 1e-3)
        )
        parameters = parameters - learning_rate * update
        parameters[:-1] = parameters[:-1].clip(0)


def _class_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the Laplace-smoothed fraction of distinct labelled texts that are toxic."""
    labelled = (
        docs.select("doc_id", _digest("text").alias("digest"))
        .distinct()
        .join(labels, "doc_id")
    )
    text_labels = labelled.groupBy("digest").agg(
        F.bool_or("is_toxic").alias("is_toxic")
    )
    toxic_count, total_count = text_labels.agg(
        F.count_if("is_toxic"), F.count("*")
    ).first()
    return (toxic_count + 1) / (total_count + 2)


def _document_frequencies(
    docs: DataFrame, buckets: np.ndarray | None
) -> tuple[int, np.ndarray]:
    """Return the number of distinct texts and each bucket's document frequency among them.

    Counts of 1 are reported as 0. Each of a text's n duplicates is weighted 1 / n, which avoids
    shuffling the texts to deduplicate them.
    """
    broadcast_buckets = docs.sparkSession.sparkContext.broadcast(buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the number of texts.
        totals = np.zeros(BUCKETS + 1)
        for block in batch_by_size(iter_rows(batches), lambda row: len(row[0]) + 1):
            texts, weights = zip(*block)
            features = count_features(texts, broadcast_buckets.value)
            np.add.at(totals, features.buckets, np.array(weights)[features.rows])
            totals[-1] += sum(weights)
        indices = np.flatnonzero(totals).astype(np.int32)
        yield pa.record_batch({"cell": indices, "count": totals[indices]})

    text_counts = docs.groupBy(_digest("text").alias("key")).agg(
        F.count("*").alias("members")
    )
    with_counts = Groups(text_counts.filter("members > 1")).attach_to(
        docs.select("text"), _digest("text")
    )
    weight = (1 / F.coalesce("group.members", F.lit(1))).alias("share")
    partial_counts = with_counts.select(utf8("text"), weight).mapInArrow(
        count_partition, "cell int, count double"
    )
    rounded_total = F.round(F.sum("count")).cast("long").alias("count")
    aggregated = (
        partial_counts.groupBy("cell").agg(rounded_total).filter("count > 1").toArrow()
    )
    totals = np.zeros(BUCKETS + 1, np.int64)
    totals[aggregated["cell"].to_numpy()] = aggregated["count"].to_numpy()
    return int(totals[-1]), totals[:-1]


def _sample(
    docs: DataFrame, max_texts: int, model: ToxicityModel, seed: int
) -> pa.Table:
    """Sample up to ``max_texts`` distinct texts and extract their features.

    Returns the distinct feature vectors (``cells``) with their counts, in deterministic order.
    """

    def extract_features(texts: list[bytes]) -> pa.Array:
        rows, columns, values = model.terms(texts)
        fields = [columns.astype(np.int32), values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    sample_key = F.xxhash64(utf8("text"), F.lit(seed)).alias("draw")
    (cutoff,) = (
        docs.select(sample_key)
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
        .agg(F.max("draw"))
        .first()
    )
    features = map_texts(
        extract_features, "text", "array<struct<column: int, value: float>>"
    )
    sampled = (
        docs.filter(sample_key <= cutoff)
        .select(sample_key, features.alias("cells"))
        .distinct()
    )
    aggregated = sampled.groupBy("cells").agg(
        F.count("*").alias("count"), F.min("draw").alias("draw")
    )
    return aggregated.toArrow().sort_by("draw")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(utf8(text_col), 256))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
