"""NBSVM quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: word unigrams and bigrams, plus 1- to 3-grams of word *shapes*,
which help a small training set generalize to unseen words. Each binary feature is scaled by its log-count ratio
between the two classes, and a linear model with hinge loss is fitted to the scaled vectors.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from weirhouse.llm.arrays import (
    WordSpans,
    chunk_batches,
    sum_lists,
    hash_ngrams,
    get_parent_indices,
    find_run_offsets,
    splitmix64,
    split_words,
)
from weirhouse.llm.training import (
    SampleLimits,
    Sigmoid,
    fit_linear_svm,
    collect_labelled_sample,
    score_column,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_BIAS_INDEX = 0
_CHUNK_BYTES = 1 << 17
_NUM_FOLDS = 3
# Byte classes used for word shapes; all remaining bytes fall into one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: per-feature log-count ratios and weights, and a sigmoid that maps margins to probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    sigmoid: Sigmoid

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        cost: float = 10.0,
    ) -> "QualityModel":
        """Fit the model on a sample, capped by ``limits``, of the documents whose ``doc_id`` has a ``label``.

        ``cost`` is the SVM's misclassification penalty. Probabilities are calibrated on cross-validated margins. If the
        labels are empty or contain only one class, every text gets the smoothed class prior.
        """
        sample, is_positive = collect_labelled_sample(docs, labels, limits)
        feature_sets = []
        for chunk in chunk_batches([pa.record_batch({"text": sample})], _CHUNK_BYTES):
            features, offsets = _extract_features(chunk["text"])
            feature_sets += [features[start:stop] for start, stop in pairwise(offsets)]
        margins = np.zeros(len(feature_sets))
        fold_ids = np.argsort(np.argsort(is_positive, kind="stable")) % _NUM_FOLDS
        for fold in range(
            _NUM_FOLDS
            if min(is_positive.sum(), (~is_positive).sum()) >= _NUM_FOLDS
            else 0
        ):
            is_train = fold_ids != fold
            ratios, weights = _fit_nbsvm(
                [feature_sets[row] for row in np.flatnonzero(is_train)],
                is_positive[is_train],
                cost,
            )
            margins[~is_train] = [
                weights[feature_sets[row]]
                @ _normalize_features(feature_sets[row], ratios)
                for row in np.flatnonzero(~is_train)
            ]
        ratios, weights = _fit_nbsvm(feature_sets, is_positive, cost)
        if not margins.any() and is_positive.any() and not is_positive.all():
            margins = np.array(
                [
                    weights[features] @ _normalize_features(features, ratios)
                    for features in feature_sets
                ]
            )
        return cls(
            ratios, weights.astype(np.float32), Sigmoid.fit(margins, is_positive)
        )

    def score(self) -> Column:
        """Return a column with the probability of label 1 for each row's ``text``.

        Texts are never truncated, and null is treated as empty. No other column is read, so null or duplicate ids and
        rows are allowed, and identical texts get identical scores.
        """
        return score_column(self.probabilities, _CHUNK_BYTES)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a chunk."""
        features, offsets = _extract_features(texts)
        ratios = self.ratios[features].astype(np.float64)
        norms = np.sqrt(sum_lists(ratios * ratios, offsets, np.float64))
        return self.sigmoid(
            sum_lists(ratios * self.weights[features], offsets, np.float64) / norms
        )


def log_count_ratios(
    feature_sets: list[np.ndarray], is_positive: np.ndarray, width: int = _NUM_FEATURES
) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio, or 0 if it occurs in fewer than two texts.

    The two smoothing pseudocounts are split by class size, so rare features are not biased towards the minority class.
    """
    counts = np.zeros((2, width), np.float32)
    for features, label in zip(feature_sets, is_positive.astype(int)):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 2 / totals.sum()
    return np.where(counts.sum(axis=0) > 1, np.log(positive_freq / negative_freq), 0)


def _fit_nbsvm(
    feature_sets: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    ratios = log_count_ratios(feature_sets, is_positive)
    ratios[_BIAS_INDEX] = 1
    return ratios, fit_linear_svm(
        [
            (features, _normalize_features(features, ratios))
            for features in feature_sets
        ],
        is_positive,
        _NUM_FEATURES,
        cost,
    )


def _normalize_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalized so that long and short texts carry equal weight."""
    values = ratios[features]
    return values / np.linalg.norm(values)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, with offsets. Every text has a bias and a length feature."""
    words = split_words(texts)
    row_offsets = np.arange(len(texts) + 1)
    hashes = words.hashes()
    shapes = _hash_word_shapes(words, hashes)
    feature_groups = [hash_ngrams(hashes, words.offsets, width) for width in (1, 2)]
    feature_groups += [hash_ngrams(shapes, words.offsets, width) for width in (1, 2, 3)]
    feature_groups += [
        (splitmix64(~np.frexp(np.diff(words.offsets))[1]), row_offsets),
        (np.full(len(texts), _BIAS_INDEX), row_offsets),
    ]
    key_type = np.uint32 if len(texts) < 1 << (32 - _FEATURE_BITS) else np.uint64
    keys = [
        get_parent_indices(offsets).astype(key_type) << _FEATURE_BITS
        | (ngrams % _NUM_FEATURES).astype(key_type)
        for ngrams, offsets in feature_groups
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_offsets(keys)[:-1]]
    return (keys % _NUM_FEATURES).astype(np.int32), np.searchsorted(
        keys, (row_offsets << _FEATURE_BITS).astype(key_type)
    )


def _hash_word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its byte classes, its log2 length bucket, and whether it repeats the previous word."""
    class_bits = np.full(256, 1 << len(_BYTE_CLASSES), np.uint8)
    class_bits[list(b" \t\n\v\f\r")] = 0
    for class_index, class_bytes in enumerate(_BYTE_CLASSES):
        class_bits[list(class_bytes)] = 1 << class_index
    class_masks = np.bitwise_or.reduceat(class_bits[words.data], words.starts).astype(
        np.int64
    )
    is_repeat = np.zeros(len(hashes) + 1, np.int64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    return splitmix64(
        class_masks << 8 | np.frexp(words.ends - words.starts)[1] << 1 | is_repeat[:-1]
    )
