"""Utilities shared by both classifiers: bounded sampling of labelled texts, a linear SVM and calibrated scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import chunk_batches
from weirhouse.llm.corpus import doc_id, texts, sanitized_text
from weirhouse.operators.joins import join_lookup

# A training example as (feature indices, feature values). Dense examples use a slice for the indices.
Example = tuple[np.ndarray | slice, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int = 8_000
    text_bytes: int = 20 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a uniform, deterministic sample of documents with a ``label`` and return their full texts and labels.

    Null ids and labels are ignored. Any nonzero label is positive, and an id with conflicting labels is positive.
    Duplicate rows are removed. Texts that exceed the remaining byte budget are skipped.
    """
    labels_by_doc = (
        labels.filter("label IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.expr("bool_or(int(label) != 0) AS label"))
    )
    texts_df = (
        texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    candidates_df = join_lookup(
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("size")),
        labels_by_doc,
        ["doc_id"],
    )
    label_by_hash = {}
    remaining_bytes = limits.text_bytes
    for row_hash, size, label in (
        candidates_df.drop("doc_id")
        .distinct()
        .orderBy("draw")
        .limit(limits.rows)
        .collect()
    ):
        if size <= remaining_bytes:
            label_by_hash[row_hash], remaining_bytes = label, remaining_bytes - size
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_hash), pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(hashes_df), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    is_positive = np.array(
        [label_by_hash[row_hash] for row_hash in sample["draw"].to_pylist()], bool
    )
    sample = sample["text"].combine_chunks()
    # Arrow's pool would otherwise retain the memory of the sample's intermediate copies, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    return sample, is_positive


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 20_000,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Uses shrinking: examples that satisfy the optimality conditions are skipped until the active set converges. Stops
    when no example in the full set has a projected gradient above ``tolerance``. Raises ``ArithmeticError`` if it has
    not converged after ``max_passes``.
    """
    signs = np.where(labels, 1.0, -1.0).tolist()
    duals = [0.0] * len(examples)
    weights = np.zeros(num_features)
    squared_norms = [max(float(values @ values), 1e-12) for _, values in examples]
    shuffle = np.random.default_rng(0).permutation
    active = range(len(examples))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for row in shuffle(active).tolist():
            indices, values = examples[row]
            gradient = signs[row] * float(weights[indices] @ values) - 1
            new_dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if new_dual != duals[row]:
                weights[indices] += (new_dual - duals[row]) * signs[row] * values
                duals[row], max_violation = new_dual, max(max_violation, abs(gradient))
                next_active.append(row)
        if max_violation <= tolerance and len(active) == len(examples):
            return weights
        active = range(len(examples)) if max_violation <= tolerance else next_active
    raise ArithmeticError(f"The SVM has not converged after {max_passes} passes")


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling, which calibrates margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Sigmoid":
        """Fit to smoothed targets using damped Newton steps. With empty input, every probability is 0.5."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        features, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(
            2
        )

        def log_loss(weights: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, features @ weights) - targets * (features @ weights)
            )

        while True:
            probabilities = cls(*params)(margins)
            hessian = features.T * (
                probabilities * (1 - probabilities)
            ) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
            next_params = min(
                (params + step / 2**halvings for halvings in range(12)), key=log_loss
            )
            if not log_loss(next_params) < log_loss(params) - 1e-9:
                return cls(*params.tolist())
            params = next_params

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.intercept)))


def score_column(
    score_texts: Callable[[pa.Array], np.ndarray], chunk_bytes: int
) -> Column:
    """Return a column that applies ``score_texts`` to each row's full ``text``, in chunks of about ``chunk_bytes``."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        chunks = chunk_batches(pa.table({"text": column}).to_batches(), chunk_bytes)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_texts(chunk["text"]) for chunk in chunks)]
            )
        )

    return score(sanitized_text())
