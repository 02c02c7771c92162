"""From raw documents to token ids: filter, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py CORPUS_FOLDER TARGET

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra columns of any name. Any value may be null, texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from barscope.llm import exact_dedup, mixing, queries, simhash, toxicity
from barscope.session import build_session
from barscope.storage.files import TemporaryFolder
from barscope.storage.scratch import (
    CountedRows,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the confirmed toxic documents.

    Null text is scored as empty, a score of exactly 0.5 is dropped, and duplicate rows are kept
    or dropped together. If there are no toxic training examples, all rows are kept.
    """
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace.

    Keeps the longest, breaking ties by smallest id (nulls last). Identical rows collapse to one.
    Null, empty and blank texts count as duplicates of each other.
    """
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates.

    Keeps the smallest id (nulls last). Identical rows collapse to one. Null, empty and blank texts
    have fingerprint zero, which is clustered like any other fingerprint.
    """
    return simhash.drop_near_copies(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Null is a separate source, and null and empty texts have zero words. Duplicate rows count as
    separate documents, and a seeded hash of the id breaks ties between documents of equal size.
    """
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_copies=queries.MAX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null or empty text has no ids. Every input row, including duplicates, yields one output row.
    """
    return queries.round_trip_tokens(docs)


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the output written to ``target``.

    Intermediate results are written to the shared folder as Parquet, so executor loss never reruns
    an earlier stage. Each is released as soon as the next is written, so the folder holds at most
    two copies of the corpus. Without a ``target``, the final output stays in the shared folder.
    """
    target = target or f"{create_scratch_folder(spark, 'corpus')}/tokens"
    *intermediate_stages, final_stage = STAGES
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup:
        for stage in intermediate_stages:
            folder = TemporaryFolder(
                spark, get_shared_folder(spark), "barscope-documents"
            )
            docs = _write_stage_output(stage, docs, sf_dir, f"{folder.path}/rows")
            cleanup.close()
            cleanup.callback(folder.release)
        return _write_stage_output(final_stage, docs, sf_dir, target)


def _write_stage_output(
    stage: Stage, docs: DataFrame, sf_dir: str, path: str
) -> DataFrame:
    """Write the stage's output to a new folder, release its scratch space and log the row count."""
    (name, transform), spark = stage, docs.sparkSession
    with scratch_scope():
        result = CountedRows(transform(spark, docs, sf_dir))
        result.rows.write.parquet(path)
    logger.info("the %s stage left %d rows", name, result.count)
    return spark.read.schema(result.rows.schema).parquet(path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("target", help="new folder for the token ids")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session("barscope-corpus"), args.corpus, args.target)


if __name__ == "__main__":
    main()
