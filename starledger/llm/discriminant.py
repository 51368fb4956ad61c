"""Quality classification using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics.

High-quality texts cluster in feature space, while low-quality texts deviate in many directions. One Gaussian
per class, each with its own covariance, can model this; a linear decision boundary cannot.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.llm.batches import (
    Columns,
    to_list_array,
    from_binary,
    map_batches,
    map_texts,
    offsets_to_run_ids,
)
from starledger.llm.words import NON_NEWLINE, TokenizedTexts
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>[\\]^_`{|}~",
}
STATISTICS = (
    "length",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. ``whitening`` is the covariance's inverse Cholesky factor, precomputed for all tasks."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, statistics: DataFrame) -> DataFrame:
        """Replace ``statistics`` with log_odds and score, the probability of the good class."""
        passthrough_fields = [
            field for field in statistics.schema if field.name != "statistics"
        ]

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                features = _to_matrix(batch["statistics"])
                log_odds = (
                    self.prior_log_odds
                    + self.good.log_density(features)
                    - self.bad.log_density(features)
                )
                yield *batch.drop_columns("statistics").columns, log_odds, np.exp(
                    -np.logaddexp(0, -log_odds)
                )

        return map_batches(
            statistics,
            score_batches,
            StructType(passthrough_fields)
            .add("log_odds", "double")
            .add("score", "double"),
        )


def classify_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Train on all labels (doc_id, quality) and return doc_id, log_odds and score for docs (doc_id, text).

    Scores depend only on the text, with null treated as empty. Labels with a null id or a value other than
    0 or 1 are ignored, as are conflicting labels; duplicates count once. If either class has no examples,
    every score is the smoothed fraction of good labels. Long texts are not truncated. The output has one
    row per row of docs, including duplicates, and other columns are ignored.
    """
    statistics = materialize(compute_document_statistics(docs.select("doc_id", "text")))
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    return fit_discriminant(
        skew_aware_join(statistics, consistent_labels, ["doc_id"]), pooling, shrinkage
    ).score(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of ``STATISTICS``: log-scaled lengths and arcsine-square-root proportions."""
    return map_texts(docs, _compute_text_statistics, "statistics array<double>")


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QuadraticDiscriminant:
    """Fit on all rows (statistics, label), collecting only the per-class Gram matrices to the driver.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards its own
    diagonal by ``shrinkage``. A variance floor keeps it positive definite even with a single example.
    """
    n_features = len(STATISTICS)
    gram_matrices = _compute_gram_matrices(examples)
    counts = gram_matrices[:, 0, 0]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(n_features), np.eye(n_features))
        return QuadraticDiscriminant(standard_normal, standard_normal, prior_log_odds)

    means = gram_matrices[:, 0, 1:] / counts[:, None]
    covariances = (
        gram_matrices[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    blended = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    shrunk = (1 - shrinkage) * blended + np.eye(n_features) * (
        shrinkage * blended + _VARIANCE_FLOOR
    )
    return QuadraticDiscriminant(
        *map(Gaussian, means, np.linalg.inv(np.linalg.cholesky(shrunk))), prior_log_odds
    )


def _compute_gram_matrices(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) with itself for each label."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            features, labels = (
                np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield np.flatnonzero(sums), sums[sums != 0]

    partial_sums = map_batches(
        examples.select("statistics", "label"),
        aggregate_partition,
        "cell long, value double",
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    lines = TokenizedTexts(texts, NON_NEWLINE)
    byte_offsets, data = from_binary(texts.fill_null(""), np.uint8)
    n_bytes = np.diff(byte_offsets)
    word_text_ids = offsets_to_run_ids(words.offsets)
    unigrams, _, trigrams = words.sequence_hashes(3)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def count_duplicates(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        keys = np.sort(text_ids << 44 | (hashes >> 20).view(np.int64))
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(texts))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    statistics = [
        np.log1p(words.counts),
        np.log((n_bytes + 1) / (words.counts + 1)),
        np.log((words.counts + 1) / (lines.counts + 1)),
        *(
            arcsine_ratio(
                count_per_text(byte_classes == index + 1, byte_offsets), n_bytes
            )
            for index in range(len(_CHARACTER_CLASSES))
        ),
        arcsine_ratio(count_per_text(words.lengths <= 3, words.offsets), words.counts),
        arcsine_ratio(
            count_per_text(
                (unigrams[1:] == unigrams[:-1])
                & (word_text_ids[1:] == word_text_ids[:-1]),
                words.offsets,
            ),
            words.counts,
        ),
        arcsine_ratio(count_duplicates(unigrams, word_text_ids), words.counts),
        arcsine_ratio(count_duplicates(trigrams, word_text_ids), words.counts),
        arcsine_ratio(
            count_duplicates(lines.hashes(), offsets_to_run_ids(lines.offsets)),
            lines.counts,
        ),
    ]
    return [
        to_list_array(
            np.arange(len(texts) + 1) * len(statistics),
            np.stack(statistics, axis=1).ravel(),
        )
    ]
