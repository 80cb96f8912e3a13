"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are hashed to 64 bits, because in a small hash space every long clean text would collide with a toxic term.
A feature is selected if it is markedly more frequent in toxic examples than in clean ones, and its value is the log
of that ratio (Wang and Manning, "Baselines and Bigrams", ACL 2012). L1 regularization keeps the model sparse enough
to broadcast cheaply, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.arrays import find_sorted
from cuadre.llm.ftrl import FtrlSettings, sigmoid
from cuadre.llm.inputs import get_document_texts, deduplicate_by_id
from cuadre.llm.scratch import bounded_sample, most_frequent, save, totals
from cuadre.llm.text_features import is_pair, text_features
from cuadre.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    prepare_workers,
)
from cuadre.sources.workspace import discard, eager_shuffle_cleanup

MIN_PAIR_EXAMPLES = 3
MIN_LOG_RATIO = 1.0
SMOOTHING_EXAMPLES = 2.0
PAIR_VALUE = 0.3
BIAS_VALUE = 3.0


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null or empty text is scored using only the bias."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features, weights, bias = broadcast_model.value
            return pa.array(
                [
                    sigmoid(bias + weights[indices].sum())
                    for indices in _lookup_feature_indices(features, texts)
                ],
                "double",
            )

        return toxicity(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_features: int = 2_000_000,
    learner: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on documents whose `labels.toxic` is 0 or 1; other labels are ignored.

    Larger inputs are downsampled to `max_examples` by id hash. Only the `max_features` features that occur in the
    most toxic examples are considered. These two limits bound all data that is collected or broadcast.
    If there are no toxic examples, the model classifies every text as clean.
    """
    texts = get_document_texts(documents)
    valid_labels = deduplicate_by_id(labels, "doc_id", "toxic").select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("label IN (0, 1)").join(
        texts, "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", valid_labels.count(), max_examples
    )
    examples = save(texts.join(F.broadcast(sampled_labels), "doc_id"), "examples")
    num_toxic, num_clean = totals(examples, F.sum("label"), F.sum(1 - F.col("label")))
    if not num_toxic:
        discard(examples)
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), -float(np.log(num_clean + 2))
        )

    features, toxic_counts = _select_toxic_features(
        examples.filter("label = 1"), max_features
    )
    clean_counts = _count_examples_per_feature(examples.filter("label = 0"), features)
    smoothing = SMOOTHING_EXAMPLES / (num_toxic + num_clean)
    log_ratios = np.log(
        (toxic_counts / num_toxic + smoothing)
        / (clean_counts / max(num_clean, 1) + smoothing)
    )
    features = features[log_ratios >= MIN_LOG_RATIO]
    log_ratios = log_ratios[log_ratios >= MIN_LOG_RATIO]
    feature_values = np.append(
        np.where(is_pair(features), PAIR_VALUE, 1.0) * log_ratios, BIAS_VALUE
    )

    encoded = save(_with_coordinates(examples, features), "encoded-examples")
    weights = learner.fit(encoded, feature_values) * feature_values
    discard(examples, encoded)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` per row. Rows are scored independently, even with null or duplicate ids."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession, F.col("text")).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) < threshold
    )


def _lookup_feature_indices(
    features: np.ndarray, texts: pa.StringArray
) -> Iterator[np.ndarray]:
    """For each text, yield the indices of its features in the sorted `features` array, skipping unknown ones."""
    for text in texts.fill_null("").to_pylist():
        indices, found = find_sorted(features, text_features(text))
        yield indices[found]


def _select_toxic_features(
    toxic_examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate features and their document frequencies in the toxic examples."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        return np.unique(
            np.concatenate(list(map(text_features, batch["text"].to_pylist()))),
            return_counts=True,
        )

    partial_counts = map_batches(
        toxic_examples.select("text"), count_features, "feature long, examples long"
    )
    total_counts = partial_counts.groupBy("feature").agg(
        F.sum("examples").alias("examples")
    )
    candidates = save(
        total_counts.filter(
            (F.col("feature") % 2 == 0) | (F.col("examples") >= MIN_PAIR_EXAMPLES)
        ),
        "features",
    )
    features, counts = (
        most_frequent(candidates, "examples", max_features)
        .toArrow()
        .sort_by("feature")
        .columns
    )
    discard(candidates)
    return features.to_numpy(), counts.to_numpy()


def _count_examples_per_feature(
    examples: DataFrame, features: np.ndarray
) -> np.ndarray:
    """Count the examples that contain each feature."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def count_known_features(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(len(broadcast_features.value), np.int64)
        for batch in batches:
            np.add.at(
                counts,
                np.concatenate(
                    list(
                        _lookup_feature_indices(broadcast_features.value, batch["text"])
                    )
                ),
                1,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        examples.select("text"), count_known_features, "place int, examples long"
    )
    with eager_shuffle_cleanup(examples.sparkSession):
        indices, total_counts = map(
            np.asarray,
            partial_counts.groupBy("place").sum("examples").toArrow().columns,
        )
    broadcast_features.unpersist()
    return np.bincount(indices, total_counts, len(features))


def _with_coordinates(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode examples as feature indices for the learner. The index after the last feature is the bias term."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def encode(batch: pa.RecordBatch) -> Columns:
        coordinates = [
            np.append(indices, len(broadcast_features.value))
            for indices in _lookup_feature_indices(
                broadcast_features.value, batch["text"]
            )
        ]
        return batch["doc_id"], batch["label"], coordinates

    return map_batches(
        examples, encode, "doc_id long, label int, coordinates array<long>"
    )
