"""Logistic regression on hashed features, fitted on a bounded sample and applied to every row."""

import math
import zlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from toolscape.llm.tasks import with_computed
from toolscape.sources.scratch import materialize, scratch_scope, store

# A sparse feature vector: the indices and values of a row's non-zero features.
Features = tuple[np.ndarray, np.ndarray]

# Default limit on the feature values held in memory during training, regardless of text length.
MAX_FEATURE_VALUES = 6_000_000
_MAX_STEPS = 5000
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression model with one weight per feature and an intercept."""

    weights: np.ndarray
    bias: float

    def probability(self, features: Features) -> float:
        indices, values = features
        return 0.5 + 0.5 * math.tanh(
            (self.bias + float((self.weights[indices] * values).sum())) / 2
        )


def constant_scorer(dimension: int, probability: float) -> LinearScorer:
    """Return an intercept-only scorer that always predicts ``probability``."""
    return LinearScorer(
        np.zeros(dimension, np.float32), math.log(probability / (1 - probability))
    )


def hashed(name: str, dimension: int) -> int:
    """Hash a feature name to an index that is stable across processes."""
    return zlib.crc32(name.encode()) % dimension


def sample_distinct(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` distinct rows with the lowest hashes, adding the hash as ``draw``.

    Only the sampled rows are shuffled in full.
    """
    hashed_df = df.withColumn("draw", xxhash64(*df.columns))
    hashes = store(hashed_df.select("draw").distinct())
    # Hashes are uniform, so this prefilter limits the final task's input to a small multiple of max_rows.
    lowest_hashes = hashes.rows.filter(
        col("draw") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(hashes.row_count, 1)
    )
    cutoff = lowest_hashes.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    return hashed_df.filter(col("draw") <= cutoff).dropDuplicates(["draw"])


def fit_scorer(
    sample: DataFrame,
    source: Column,
    featurise: Callable[..., Features],
    start: LinearScorer,
    penalty: float,
    max_values: int = MAX_FEATURE_VALUES,
    fit_bias: bool = True,
) -> LinearScorer:
    """Fit a scorer to the probabilities in the ``target`` column of a sample from ``sample_distinct``.

    Features are extracted from ``source`` on the executors. An L2 ``penalty`` regularises the weights towards
    those of ``start``, as does a weak penalty on the intercept, so an empty sample yields ``start``.
    Complete examples are collected in ``draw`` order until they total ``max_values`` feature values.
    """
    with scratch_scope(sample.sparkSession):
        featurised = with_computed(
            sample, source, featurise, "places array<int>, values array<float>"
        )
        examples = _collect_within_budget(
            materialize(featurised.select("draw", "target", "places", "values")),
            max_values,
        )
    targets = examples["target"].to_numpy().astype(float)
    rows = np.repeat(
        np.arange(len(targets)), pc.list_value_length(examples["places"]).to_numpy()
    )
    active_indices, columns = np.unique(
        pc.list_flatten(examples["places"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(examples["values"]).to_numpy()
    base_margins = (
        np.bincount(rows, start.weights[active_indices][columns] * values, len(targets))
        + start.bias
    )
    penalties = np.append(np.full(len(active_indices), penalty), 0.01)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(rows, params[columns] * values, len(targets))
            + params[-1]
            + base_margins
        )
        errors = 0.5 + 0.5 * np.tanh(margins / 2) - targets
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, len(active_indices)),
            errors.sum() * fit_bias,
        )
        loss = (np.logaddexp(0, margins) - targets * margins).sum() + (
            penalties * params**2
        ).sum() / 2
        return loss, gradient + penalties * params

    solution = minimise(compute_loss, np.zeros(len(active_indices) + 1))
    weights = start.weights.astype(np.float32)
    weights[active_indices] += solution[:-1]
    return LinearScorer(weights, start.bias + float(solution[-1]))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient * step).sum() <= 1e-6 * (1 + loss):
            return params
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient * step
        ).sum():
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise RuntimeError(f"The fit did not settle within {_MAX_STEPS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_delta).sum())
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= (step * grad_delta).sum() / (grad_delta * grad_delta).sum()
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta * direction).sum() / (step * grad_delta).sum()
        ) * step
    return direction


def _collect_within_budget(examples: DataFrame, max_values: int) -> pa.Table:
    """Collect complete examples in ``draw`` order, up to and including the one that reaches ``max_values``."""
    sizes_by_hash = examples.select("draw", size("places")).toArrow().sort_by("draw")
    hashes, sizes = (column.to_numpy() for column in sizes_by_hash.columns)
    cutoff = max(hashes[sizes.cumsum() - sizes < max_values].tolist(), default=None)
    return examples.filter(col("draw") <= cutoff).toArrow().sort_by("draw")
