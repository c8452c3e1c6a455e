"""A factorisation machine (Rendle, 2010) for binary classification, trained on Spark by parameter mixing.

Each feature has a linear weight and a latent factor vector, and a pairwise interaction is the inner product of two
such vectors. The sum over all pairs equals (square of sums - sum of squares) / 2, so it takes linear time.

Training examples stay on the executors in shards of bounded size. In each round, every shard runs stochastic
gradient descent (SGD) from the same model, and Spark averages the parameter updates (McDonald et al., 2010).
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from flockroll.llm.arrays import sizes_to_offsets, concat_ranges, sigmoid
from flockroll.llm.tables import Batches, lent, checkpoint_and_clean_shuffle

VALUES_PER_SHARD = 1 << 19
# Updates are summed as fixed-point integers in this unit, so the result is independent of summation order.
CHANGE_UNIT = 2.0**-32
INITIAL_FACTOR_SCALE = 0.01


class SparseRows(NamedTuple):
    """A CSR matrix: the ``features`` and ``values`` of row ``n`` start at ``offsets[n]``. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in that order."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[positions], self.values[positions]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``rank`` is the latent dimension; the learning ``rate`` decays to zero over all steps."""

    rank: int = 8
    rounds: int = 4
    steps_per_round: int = 150
    examples_per_step: int = 16
    rate: float = 0.3
    penalty: float = 0.002


@dataclass
class Machine:
    """A factorisation machine. ``parameters`` has one column per feature: its weight, then its latent factors."""

    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        squares = np.add.reduceat(terms[1:] ** 2, rows.offsets[:-1], axis=1)
        return terms, sums, sigmoid(sums[0] + sum(sums[1:] ** 2 - squares) / 2)

    def scores(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[2]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the parameters."""
        terms, sums, scores = self._forward(rows)
        sizes = np.diff(rows.offsets)
        grads = np.repeat(sums, sizes, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat((scores - labels) / len(labels), sizes) * rows.values
        return np.stack(
            [
                np.bincount(rows.features, grad, self.parameters.shape[1])
                for grad in grads
            ]
        )

    def descend(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        training: TrainingConfig,
        round_no: int,
    ) -> "Machine":
        """Run one round of mini-batch SGD on ``rows`` and return the updated copy of the model."""
        model = Machine(self.parameters.copy())
        rng = np.random.default_rng(round_no)
        minibatches = np.resize(
            rng.permutation(len(labels)),
            (training.steps_per_round, training.examples_per_step),
        )
        for step, batch_indices in enumerate(minibatches, round_no * len(minibatches)):
            learning_rate = training.rate * (
                1 - step / (training.rounds * len(minibatches))
            )
            gradient = model.gradient(rows.take(batch_indices), labels[batch_indices])
            model.parameters -= learning_rate * (
                gradient + training.penalty * model.parameters
            )
        return model


def _shard_examples(examples: DataFrame, values_per_shard: int) -> DataFrame:
    """Group examples into one row per shard. Assignment and order are deterministic regardless of cluster size."""
    num_shards = ceil(
        (examples.agg(F.sum(size("features"))).first()[0] or 1) / values_per_shard
    )
    id_hash = xxhash64("example_id")
    partitioned = examples.withColumn(
        "shard", pmod(id_hash, lit(num_shards))
    ).repartition(num_shards, "shard")
    sorted_examples = sort_array(
        collect_list(struct(id_hash.alias("lot"), "label", "features", "values"))
    )
    return checkpoint_and_clean_shuffle(
        partitioned.groupBy("shard").agg(sorted_examples.alias("examples"))
    )


def _compute_shard_updates(
    start: Broadcast, training: TrainingConfig, round_no: int, batches: Batches
) -> Batches:
    for shard in (shard for batch in batches for shard in batch["examples"]):
        _, labels, features, values = shard.values.flatten()
        offsets = sizes_to_offsets(features.value_lengths().to_numpy())
        rows = SparseRows(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        local_model = start.value.descend(rows, labels.to_numpy(), training, round_no)
        updates = np.rint(
            (local_model.parameters - start.value.parameters) / CHANGE_UNIT
        ).astype(np.int64)
        columns = {f"change_{i}": update for i, update in enumerate(updates)}
        yield pa.record_batch({"feature": np.arange(updates.shape[1])} | columns)


def fit_factorization_machine(
    examples: DataFrame,
    num_features: int,
    training: TrainingConfig = TrainingConfig(),
    values_per_shard: int = VALUES_PER_SHARD,
) -> Machine:
    """Fit a factorisation machine to ``examples`` (``example_id``, ``label``, ``features``, ``values``).

    Only the model passes through the driver, and training is deterministic for a given set of examples. If
    ``examples`` is empty, all parameters are zero and every score is 0.5.
    """
    shards = _shard_examples(checkpoint_and_clean_shuffle(examples), values_per_shard)
    model = Machine(np.zeros((1 + training.rank, num_features)))
    if not (num_shards := shards.count()):
        return model
    model.parameters[1:] = np.random.default_rng(0).normal(
        0, INITIAL_FACTOR_SCALE, (training.rank, num_features)
    )
    update_cols = [f"change_{i}" for i in range(1 + training.rank)]
    schema = ", ".join(f"{name} bigint" for name in ["feature", *update_cols])
    for round_no in range(training.rounds):
        with lent(examples.sparkSession, model) as broadcast_model:
            updates = shards.mapInArrow(
                partial(_compute_shard_updates, broadcast_model, training, round_no),
                schema,
            )
            totals = checkpoint_and_clean_shuffle(
                updates.groupBy("feature").agg(
                    *(F.sum(name).alias(name) for name in update_cols)
                )
            )
        totals = totals.toArrow().sort_by("feature")
        model.parameters += np.stack(
            [totals[name].to_numpy() for name in update_cols]
        ) * (CHANGE_UNIT / num_shards)
    return model
