"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: hashed unigrams and bigrams of its words and word shapes.
Each feature is scaled by its log-count ratio between good and bad texts, and a linear hinge-loss model
is fitted to the resulting vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import is_run_start, rebatch_by_text_size, text_slices
from ratecast.llm.frames import (
    make_arrow_udf,
    valid_utf8_text,
    doc_id,
    materialize_and_clean_shuffle,
)
from ratecast.llm.words import Words, ngram_hashes
from ratecast.session import map_batches

_FEATURE_BITS = 20
_N_FEATURES = 2**_FEATURE_BITS

# Each label row holds two numbers, so a broadcast table of this many rows takes about 50 MB.
_MAX_BROADCAST_LABELS = 2**20

# A word shape keeps punctuation and collapses each run of lowercase letters, uppercase letters or digits to one character.
_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\pN+": "0",
}

# A text on the SVM margin scores 0.05 or 0.95.
_LOG_ODDS_AT_MARGIN = 3.0


@dataclass(frozen=True)
class FitSettings:
    """Training settings for the quality classifier.

    ``cost`` trades off hinge loss against the weight norm, and ``smoothing`` is added to every feature count.

    Log-count ratios are computed from all labelled texts. The SVM is fitted to a pseudo-random sample of
    at most ``max_examples`` ids with one text each, or fewer if the sample would exceed about
    ``max_example_bytes``.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    max_examples: int = 20_000
    max_example_bytes: int = 32 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """NBSVM model that scales binary features by ``ratios``, L2-normalizes them, and applies ``weights`` and ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
    ) -> QualityClassifier:
        """Train on the texts whose ``doc_id`` has a ``label``: 1 for good and 0 for bad.

        Null ids and other label values are ignored. Multiple labels for an id are resolved by majority
        vote, and ties are dropped. With no labelled texts, the model scores everything 0.5.
        """
        texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
        valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        doc_labels = valid_labels.groupBy(doc_id()).agg(F.avg("label").alias("mean"))
        doc_labels = materialize_and_clean_shuffle(
            doc_labels.filter("mean != 0.5").selectExpr(
                "doc_id", "mean > 0.5 AS is_good"
            )
        )
        label_lookup = (
            F.broadcast(doc_labels)
            if doc_labels.count() <= _MAX_BROADCAST_LABELS
            else doc_labels.hint("shuffle_hash")
        )
        counts, n_texts, n_bytes = _count_features(texts.join(label_lookup, "doc_id"))
        feature_probs = (counts + settings.smoothing) / (
            counts + settings.smoothing
        ).sum(axis=1, keepdims=True)
        ratios = (
            np.log(feature_probs[1] / feature_probs[0]) * counts.any(axis=0)
        ).astype(np.float32)

        n_examples = min(
            settings.max_examples,
            settings.max_example_bytes * n_texts // max(n_bytes, 1) + 1,
        )
        sort_key = F.xxhash64(F.lit(settings.seed), "doc_id")
        sampled_texts = texts.join(
            F.broadcast(doc_labels.orderBy(sort_key).limit(n_examples)), "doc_id"
        )
        train_df = sampled_texts.groupBy("doc_id", "is_good").agg(
            F.min("text").alias("text")
        )
        coefficients = _fit_sample(
            train_df.repartition(1).sortWithinPartitions("doc_id"), ratios, settings
        )
        return cls(ratios, coefficients[:-1], float(coefficients[-1]))

    def score(self, column: str = "text") -> Column:
        """Return a score from 0 to 1, where 0.5 or more means good. Null and empty texts are scored by the bias alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [
                    [],
                    *(
                        self._margins(texts[row_slice])
                        for row_slice in text_slices(texts)
                    ),
                ]
            )
            return pa.array((1 + np.tanh(_LOG_ODDS_AT_MARGIN * margins / 2)) / 2)

        return make_arrow_udf(score_batch, "double")(valid_utf8_text(column))

    def _margins(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = _extract_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        return (
            np.bincount(text_indices, values * self.weights[features], len(texts))
            / np.maximum(norms, 1e-9)
            + self.bias
        )


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    n_weights: int,
    cost: float,
    seed: int = 0,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Return the weights that minimize half their squared norm plus ``cost`` times the total hinge loss.

    Each example is a sparse vector of distinct indices and their values, multiplied by the sign of its
    label. Each step solves the dual problem exactly for one example's multiplier. Examples that stay
    fixed at a bound are dropped from the active set (shrinking). Training stops when a full pass finds
    no projected gradient above ``tolerance``.
    """
    weights = np.zeros(n_weights)
    alphas = [0.0] * len(examples)
    squared_norms = [float(values @ values) for _, values in examples]
    rng = np.random.default_rng(seed)
    active = range(len(examples))
    while True:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            indices, values = examples[i]
            gradient = float(weights[indices] @ values) - 1
            old_alpha = alphas[i]
            alphas[i] = new_alpha = min(
                max(old_alpha - gradient / squared_norms[i], 0.0), cost
            )
            if new_alpha != old_alpha:
                weights[indices] += (new_alpha - old_alpha) * values
                max_gradient = max(max_gradient, abs(gradient))
                next_active.append(i)
        if max_gradient <= tolerance and len(active) == len(examples):
            return weights
        active = next_active if max_gradient > tolerance else range(len(examples))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    word_hashes = words._replace(vocabulary=pc.utf8_lower(words.vocabulary)).hashes()
    shape_hashes = Words(
        shapes.indices.to_numpy()[words.codes], words.bounds, shapes.dictionary
    ).hashes(seed=1)

    text_indices = words.text_numbers()
    is_same_text = text_indices[1:] == text_indices[:-1]
    # Give a word a different shape hash when it repeats the previous word.
    shape_hashes[1:] += is_same_text & (word_hashes[1:] == word_hashes[:-1])
    pairs = []
    for hashes in (word_hashes, shape_hashes):
        for row_indices, ngrams in (
            (text_indices, hashes),
            (text_indices[1:][is_same_text], ngram_hashes(hashes, 2)[is_same_text]),
        ):
            pairs.append(
                row_indices << _FEATURE_BITS | ngrams.view(np.int64) & (_N_FEATURES - 1)
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[is_run_start(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (_N_FEATURES - 1)


def _count_features(labelled_df: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return each feature's document frequency per class (bad, good), the text count and the total size in bytes."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _N_FEATURES + 2, np.int64)
        for batch in rebatch_by_text_size(batches):
            text_indices, features = _extract_features(batch["text"])
            np.add.at(
                totals,
                batch["is_good"].to_numpy(zero_copy_only=False)[text_indices]
                * _N_FEATURES
                + features,
                1,
            )
            totals[-2:] += len(batch), pc.sum(pc.binary_length(batch["text"])).as_py()
        yield _to_sparse_batch(totals)

    partial_counts = map_batches(
        labelled_df.select("text", "is_good"),
        count_partition,
        "position bigint, value bigint",
    )
    totals = _collect_dense_vector(
        partial_counts.groupBy("position").agg(F.sum("value").alias("value")),
        2 * _N_FEATURES + 2,
    )
    return totals[:-2].reshape(2, -1), int(totals[-2]), int(totals[-1])


def _fit_sample(
    train_df: DataFrame, ratios: np.ndarray, settings: FitSettings
) -> np.ndarray:
    """Fit the SVM in one task on a single-partition sample, and return the weights followed by the bias."""

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in rebatch_by_text_size(batches):
            text_indices, features = _extract_features(batch["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            for is_good, (start, end) in zip(
                batch["is_good"].to_pylist(), pairwise(offsets)
            ):
                values = ratios[features[start:end]]
                values = np.append(values / max(np.linalg.norm(values), 1e-9), 1) * (
                    1 if is_good else -1
                )
                indices = np.append(features[start:end], _N_FEATURES)
                examples.append((indices.astype(np.int32), values.astype(np.float32)))
        yield _to_sparse_batch(
            fit_linear_svm(examples, _N_FEATURES + 1, settings.cost, settings.seed)
        )

    coefficients_df = map_batches(
        train_df, fit_partition, "position bigint, value double"
    )
    return _collect_dense_vector(coefficients_df, _N_FEATURES + 1).astype(np.float32)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    (indices,) = vector.nonzero()
    return pa.record_batch({"position": indices, "value": vector[indices]})


def _collect_dense_vector(sparse_df: DataFrame, length: int) -> np.ndarray:
    """Collect sparse entries into a dense vector on the driver. Its size is fixed by the number of hashed features."""
    table = sparse_df.toArrow()
    vector = np.zeros(length)
    vector[table["position"].to_numpy()] = table["value"].to_numpy()
    return vector
