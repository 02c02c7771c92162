from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from barscope.storage import scratch
from barscope.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(n, 100) for n in range(120)} | {
        120: generate_text(120, 3000),
        121: None,
    }
    # Synthetic words are placeholders for toxic language.
    toxic = {n: f"{generate_text(n, 100)} zorkwy kwyxx zorkwy" for n in range(200, 230)}
    exact_duplicates = {300: clean[0], 301: clean[1].replace(" ", "", 1), 302: ""}
    near_duplicates = {400: clean[2].upper(), 401: f"{clean[120]} more"}
    texts = clean | toxic | exact_duplicates | near_duplicates
    rows = [(n, text, None, "a" if n % 3 else None, None) for n, text in texts.items()]
    labels = [(n, int(n in toxic)) for n in texts if n % 2]
    pq.write_table(table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet")

    docs = input_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)
    )
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert id_counts_by_stage[0] == Counter(
        [*clean, *exact_duplicates, *near_duplicates, 5]
    )
    assert id_counts_by_stage[1] == Counter([*clean, *near_duplicates])
    assert id_counts_by_stage[2] == Counter(list(clean))
    word_counts = {n: len((text or "").split()) for n, text in clean.items()}
    source_a_words = sum(
        word_counts[n] * copies for n, copies in id_counts_by_stage[3].items() if n % 3
    )
    assert (
        abs(source_a_words - sum(word_counts.values()) / 3) <= 100
        and max(id_counts_by_stage[3].values()) == 2
    )
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    for row in docs.collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        )
        assert row.n_tokens == len(row.token_ids)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    pq.write_table(table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet")
    pq.write_table(table([], LABELS_SCHEMA), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_shared_folder_retains_only_current_stage_input(
    spark, tmp_path, monkeypatch, caplog
):
    session = spark.newSession()
    shared_dir = tmp_path / "shared"
    dataset_counts = []
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.barscope.test.shared")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(shared_dir))

    def drop_one_row(spark, docs, sf_dir):
        dataset_counts.append(len(list(shared_dir.glob("*/rows"))))
        return materialize(docs).filter(f"doc_id != {len(dataset_counts)}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_one_row) for name in "abcd"]
    )
    pq.write_table(
        table([(n,) for n in range(6)], DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    with caplog.at_level("INFO", corpus_pipeline.logger.name):
        result = corpus_pipeline.run(session, str(tmp_path), str(tmp_path / "result"))

    assert sorted(row.doc_id for row in result.collect()) == [0, 5]
    assert dataset_counts == [0, 1, 1, 1] and not list(shared_dir.glob("*"))
    assert "the d stage left 2 rows" in caplog.messages
