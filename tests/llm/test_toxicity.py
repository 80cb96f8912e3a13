"""Tests for the toxicity classifier. Nonsense words stand in for toxic phrases."""

import random

import numpy as np
import pytest

from cuadre.llm.ftrl import FtrlSettings
from cuadre.llm.queries import toxicity_scores
from cuadre.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_dirty_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ftrl_update_matches_manual_calculation():
    learner = FtrlSettings(alpha=0.5, beta=1.0, l1=0.6, l2=0.0)
    state = np.zeros((2, 3))
    learner.learn(state, np.array([0, 1]), np.array([2.0, 1.0]), label=1)
    assert state.tolist() == [[-1.0, -0.5, 0.0], [1.0, 0.25, 0.0]]
    assert learner.weights(*state) == pytest.approx([0.1, 0.0, 0.0])


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, sample_tables):
    source = sample_tables("sf0.1")
    scores = (
        toxicity_scores(spark, source)
        .join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id")
        .toPandas()
    )
    held_out = scores[scores.held_out]
    assert (
        scores.score.between(0, 1).all() and 0.15 < len(held_out) / len(scores) < 0.25
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


def test_skip_gram_is_learned_across_shards_and_detected_at_end_of_long_text(spark):
    rng = random.Random(0)

    def make_text(first, last):
        return f"{generate_text(rng, 10)} {first} {generate_text(rng, 1)} {last} {generate_text(rng, 10)}"

    texts = {
        n: make_text("zork", "blug") if n % 4 == 0 else make_text("blug", "zork")
        for n in range(400)
    }
    labels_df = spark.createDataFrame(
        [*make_dirty_rows({n: int(n % 4 == 0) for n in texts}), (900, 1), (901, 7)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        create_documents_df(spark, make_dirty_rows(texts)),
        labels_df,
        300,
        learner=FtrlSettings(shard_examples=100),
    )
    assert len(model.weights) < 20

    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "blug new zork", generate_text(rng, 50_000)]),
        (None, "plain"),
        (None, "plain"),
    ]
    unseen_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (100, "¡ZORK new Blug!"),
            (101, generate_text(rng, 50_000) + " zork new blug"),
        ],
    )
    filtered_df = drop_toxic(unseen_df, model)
    assert (
        filtered_df.columns == unseen_df.columns
        and [row[:2] for row in filtered_df.collect()] == clean_rows
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, 0), (2, None)], False), ([(1, 1), (2, 1)], True)],
)
def test_handles_single_class_or_empty_labels(spark, labels, is_toxic):
    documents_df = create_documents_df(spark, [(1, ""), (2, None)])
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert [
        row.score >= 0.5 for row in score_toxicity(documents_df, model).collect()
    ] == [is_toxic] * 2
    assert score_toxicity(documents_df.limit(0), model).collect() == []
