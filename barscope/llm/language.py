"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.blocks import (
    HASH_MULTIPLIER,
    batch_by_size,
    map_texts,
    lengths_to_offsets,
    iter_rows,
    utf8,
)

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")

# Limit on languages times buckets. Bounds the collected counts and caps the broadcast at 64 MB.
MAX_MODEL_CELLS = 1 << 24

# Number of characters hashed at a time, regardless of text length.
WINDOW = 1 << 16


@dataclass(frozen=True)
class NgramHasher:
    """Counts the lower-cased n-grams of up to ``longest`` characters in ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def counts(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix in (rows, buckets, counts) chunks, each sorted by row."""
        padded = [f" {text.lower()} " for text in texts]
        stream = "".join(padded)
        offsets = lengths_to_offsets([len(text) for text in padded])
        for start in range(0, len(stream), WINDOW):
            window = stream[start : start + WINDOW + self.longest - 1]
            code_points = np.frombuffer(window.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            lengths = np.diff(offsets.clip(start, start + len(window)))
            rows = np.repeat(
                np.arange(len(texts), dtype=np.uint64) << self.bits, lengths
            )

            cells = []
            hashes = np.ones(min(WINDOW, len(code_points)), np.uint64)
            for shift in range(min(self.longest, len(code_points))):
                count = min(WINDOW, len(code_points) - shift)
                hashes = (
                    hashes[:count] + code_points[shift : shift + count]
                ) * HASH_MULTIPLIER
                within_text = rows[:count] == rows[shift : shift + count]
                cells.append((rows[:count] | hashes >> (64 - self.bits))[within_text])
            unique_cells, counts = np.unique(
                np.concatenate(cells).view(np.int64), return_counts=True
            )
            yield unique_cells >> self.bits, unique_cells & (
                (1 << self.bits) - 1
            ), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log-prior and per-bucket log-probabilities for each language."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Each task builds a partial count matrix and Spark sums them, so no sampling is needed and only
    the totals are collected to the driver. Duplicate rows count once per occurrence.
    """
    num_buckets = 1 << hasher.bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    labelled = docs.filter(F.col("lang").isNotNull())
    languages = sorted(
        row[0] for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{num_buckets} buckets leave room for {max_languages} languages; hash to fewer bits"
        )
    lang_ids = {language: lang_id for lang_id, language in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the document count.
        totals = np.zeros((len(lang_ids), num_buckets + 1), np.int64)
        pairs = iter_rows(batches)
        decoded = (
            (lang_ids[lang], text.decode(errors="replace")) for lang, text in pairs
        )
        valid_rows = (row for row in decoded if LETTER.search(row[1]))
        for block in batch_by_size(valid_rows, lambda row: len(row[1])):
            row_offsets = np.array([lang_id for lang_id, _ in block]) * (
                num_buckets + 1
            )
            np.add.at(totals.ravel(), row_offsets + num_buckets, 1)
            for rows, buckets, counts in hasher.counts([text for _, text in block]):
                np.add.at(totals.ravel(), row_offsets[rows] + buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals.ravel()[cells]})

    partial_counts = labelled.select("lang", utf8("text")).mapInArrow(
        count_ngrams, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros((len(languages), num_buckets + 1))
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    observed_ids = np.flatnonzero(totals[:, num_buckets])
    doc_counts = totals[observed_ids, num_buckets]
    ngram_counts = totals[observed_ids, :num_buckets] + smoothing
    return LanguageModel(
        hasher,
        [languages[lang_id] for lang_id in observed_ids],
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model was
    trained on no rows. Ties are broken by language in code point order. Rows are classified
    independently. Input columns are preserved, except that those two are overwritten if present.
    """
    hasher = model.hasher
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(block: list[bytes]) -> pa.Array:
        texts = [text.decode(errors="replace") for text in block]
        lang_ids = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        valid_indices = [row for row, text in enumerate(texts) if LETTER.search(text)]
        if valid_indices and len(log_priors):
            valid_texts = [texts[row] for row in valid_indices]
            log_joint = (
                _compute_log_likelihoods(valid_texts, hasher, log_probs_bc.value)
                + log_priors
            )
            lang_ids[valid_indices] = log_joint.argmax(axis=1)
            scores[valid_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(lang_ids), scores], ["lang", "score"]
        )

    prediction = map_texts(predict, "text", "lang string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _compute_log_likelihoods(
    texts: Sequence[str], hasher: NgramHasher, log_probs: np.ndarray
) -> np.ndarray:
    """Multiply the texts' sparse n-gram count matrix by the transpose of ``log_probs``."""
    log_likelihoods = np.zeros((len(texts), len(log_probs)))
    for rows, buckets, counts in hasher.counts(texts):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for lang_id, weights in enumerate(log_probs):
            log_likelihoods[rows[starts], lang_id] += np.add.reduceat(
                weights[buckets] * counts, starts
            )
    return log_likelihoods
