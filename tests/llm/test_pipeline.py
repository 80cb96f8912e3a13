"""The corpus pipeline, stage by stage. The texts, the rude word and the address are made up for the tests."""

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from cuadre.sources import workspace
from tests.llm.corpus import generate_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_source(spark, source_dir, rows, labels):
    documents_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    with_clashing_columns(documents_df).write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, document_ids):
    rng = random.Random(0)
    clean = {doc_id: generate_text(rng, 60) for doc_id in range(100)} | {
        100: None,
        101: "",
        102: generate_text(rng, 20_000),
    }
    toxic = {
        doc_id: f"{generate_text(rng, 30)} zorkblug {generate_text(rng, 30)}"
        for doc_id in range(200, 241)
    }
    unique_text = generate_text(rng, 80)
    injected = {
        300: clean[0] + " more",
        301: f"{unique_text}#{clean[1]}",
        302: "write to someone@mail.example",
    }
    rows = [*(clean | toxic | injected).items(), (5, clean[5]), (None, "no id")]
    source = write_source(
        spark,
        tmp_path,
        rows,
        [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 240)],
    )

    deduplicated = clean | {301: injected[301], 302: injected[302]}
    masked = deduplicated | {301: f"{unique_text}#", 302: "write to <EMAIL>"}
    expected = [
        clean | injected | {None: "no id"},
        deduplicated,
        deduplicated | {301: f"{unique_text}#"},
        masked,
    ]
    documents_df = spark.read.parquet(f"{source}/documents.parquet")
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected):
        stage(spark, documents_df, source).write.parquet(f"{source}/{name}")
        input_df = documents_df
        documents_df = spark.read.parquet(f"{source}/{name}")
        assert (
            documents_df.dtypes == input_df.dtypes
            and dict(documents_df.select("doc_id", "text").collect()) == texts
        ), name
    assert documents_df.filter("NOT n_chars <=> length(text)").isEmpty()

    token_ids_by_doc = defaultdict(list)
    for row in (
        corpus_pipeline.pack_sequences(spark, documents_df, source)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u2").tolist()
    assert token_ids_by_doc == {
        doc_id: document_ids(text) for doc_id, text in masked.items()
    }


def test_run_removes_intermediate_tables_from_shared_folder(
    spark, tmp_path, monkeypatch, document_ids
):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    text = generate_text(random.Random(1), 60)
    packed_df = corpus_pipeline.run(
        spark, write_source(spark, tmp_path, [(1, text), (2, text)], [])
    )
    tables = {file.parent.name for file in (tmp_path / "shared").rglob("*.parquet")}
    assert [name.rpartition("-")[0] for name in tables] == ["packing"]
    assert packed_df.groupBy("doc_id").sum("length").collect() == [
        (1, len(document_ids(text)))
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [])).collect()
        == []
    )
