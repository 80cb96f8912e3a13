"""Logistic regression by FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013).

Examples are hash-partitioned into shards of bounded size. In each epoch, every shard trains online from the same state,
and the shard states are then averaged per coordinate (McDonald et al., iterative parameter mixing, NAACL 2010).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import columns_to_numpy
from cuadre.llm.workers import Columns, map_groups


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    epochs: int = 3
    shard_examples: int = 25_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators `z` and `n`. A weight is exactly 0 where `|z| <= l1`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, coordinates: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with one example. Its rows are `z` and `n`, the sum of squared gradients."""
        z, n = state[:, coordinates]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, coordinates] = z + gradient - sigma * weights, n + gradient**2

    def fit(self, examples: DataFrame, values: np.ndarray) -> np.ndarray:
        """Fit weights to examples (`doc_id`, `label`, `coordinates`). `values` has each coordinate's feature value."""
        num_shards = examples.count() // self.shard_examples + 1
        state = np.zeros((2, len(values)))
        for epoch in range(self.epochs):
            hashed = examples.withColumn("draw", F.xxhash64(F.lit(epoch), "doc_id"))
            self._run_epoch(
                hashed.withColumn("shard", F.pmod("draw", F.lit(num_shards))),
                values,
                state,
            )
        return self.weights(*state)

    def _run_epoch(
        self, sharded: DataFrame, values: np.ndarray, state: np.ndarray
    ) -> None:
        broadcast = sharded.sparkSession.sparkContext.broadcast((values, state))

        def train_shard(shard: pa.RecordBatch) -> Columns:
            feature_values, initial_state = broadcast.value
            local_state = initial_state.copy()
            for label, coordinates in zip(
                *columns_to_numpy(shard.sort_by("draw"), "label", "coordinates")
            ):
                self.learn(local_state, coordinates, feature_values[coordinates], label)
            changed = np.flatnonzero((local_state != initial_state).any(axis=0))
            return changed, *local_state[:, changed]

        updates = map_groups(
            sharded,
            ["shard"],
            train_shard,
            "coordinate int, pull double, squares double",
        )
        coordinates, *means = map(
            np.asarray,
            updates.groupBy("coordinate").avg("pull", "squares").toArrow().columns,
        )
        state[:, coordinates] = means
        broadcast.unpersist()


def sigmoid(margin: float) -> float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * math.tanh(margin / 2)
