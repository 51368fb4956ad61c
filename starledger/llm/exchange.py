"""Exchange clustering (Kneser and Ney, 1993) computations for the class bigram model of Brown et al. (1992).

Up to a constant, the log likelihood is the sum of n log n over the class bigram counts, minus twice
that sum over the class unigram counts. Each word is reassigned to the class with the largest gain.

A word's *context* is a count vector: preceding classes, following classes, and finally self-transitions
(the word following itself), which are excluded from the first two parts.
"""

from collections.abc import Sequence

import numpy as np

# Reserved classes that words are never reassigned to: end of text, and words too rare to cluster.
END, RARE = 0, 1
FIXED_CLASSES = 2

# A word whose count is below this fraction of the mean class count has little effect on the class it joins.
_RARE_WORD_SHARE = 4e-3
_MAX_CLASS_GROWTH = 8
_TRIAL_BATCH_SIZE = 1 << 11


def log_likelihood(bigram_counts: np.ndarray) -> float:
    return _n_log_n(bigram_counts).sum() - 2 * _n_log_n(bigram_counts.sum(axis=1)).sum()


def find_best_classes(
    bigram_counts: np.ndarray,
    classes: np.ndarray,
    contexts: np.ndarray,
    excluded_classes: Sequence[int] = (),
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each word, holding all other assignments fixed.

    Frequent words are evaluated against every class, infrequent words only against the best first-order candidate.
    Each evaluation is exact. A word moves only if the likelihood improves, and ties go to the lowest class id.
    Empty classes are skipped: every word would prefer a singleton class, so all would move there at once.
    ``excluded_classes`` accept no new words either, though their current words may stay or leave.
    """
    n_classes = len(bigram_counts)
    class_counts = bigram_counts.sum(axis=1) + 1
    pmi = np.log(
        (bigram_counts + 1)
        / (np.outer(class_counts, class_counts) / class_counts.sum() + 1)
    )
    # Round to integers so that the result does not depend on summation order.
    approx_gains = contexts @ np.rint(
        np.concatenate([pmi, pmi.T, [np.diag(pmi)]]) * 1024
    )
    is_eligible = (np.arange(n_classes) >= FIXED_CLASSES) & (class_counts > 1)
    is_eligible[list(excluded_classes)] = False
    candidate_mask = np.outer(
        contexts[:, n_classes:].sum(axis=1) >= _RARE_WORD_SHARE * class_counts.mean(),
        is_eligible,
    )
    candidate_mask[
        np.arange(len(classes)),
        np.where(is_eligible, approx_gains, -np.inf).argmax(axis=1),
    ] = is_eligible.any()
    candidate_mask[np.arange(len(classes)), classes] = False
    movable_words = np.flatnonzero(candidate_mask.any(axis=1))
    candidate_mask[movable_words, classes[movable_words]] = True

    gains, (words, targets) = np.full(candidate_mask.shape, -np.inf), np.nonzero(
        candidate_mask
    )
    for start in range(0, len(words), _TRIAL_BATCH_SIZE):
        batch_words = words[start : start + _TRIAL_BATCH_SIZE]
        batch_targets = targets[start : start + _TRIAL_BATCH_SIZE]
        gains[batch_words, batch_targets] = _compute_likelihood_gains(
            bigram_counts, classes[batch_words], batch_targets, contexts[batch_words]
        )
    gains = gains[movable_words]
    best_classes = classes.copy()
    improved = ~np.isclose(
        gains.max(axis=1),
        gains[np.arange(len(movable_words)), classes[movable_words]],
        rtol=1e-10,
    )
    best_classes[movable_words[improved]] = gains[improved].argmax(axis=1)
    return best_classes


def find_overgrown_classes(old_counts: np.ndarray, new_counts: np.ndarray) -> list[int]:
    """Return the classes that grew by more than a factor of ``_MAX_CLASS_GROWTH`` between two bigram count matrices."""
    return np.flatnonzero(
        new_counts.sum(axis=1) > _MAX_CLASS_GROWTH * old_counts.sum(axis=1)
    ).tolist()


def _compute_likelihood_gains(
    bigram_counts: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    contexts: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain of adding each word to its target class after removing it from its source."""
    trial = np.arange(len(source))
    n_classes = len(bigram_counts)
    left_counts = contexts[:, :n_classes]
    right_counts = contexts[:, n_classes:-1]
    self_counts = contexts[:, -1]
    word_counts = right_counts.sum(axis=1) + self_counts
    is_same_class = source == target
    row = bigram_counts[target] - is_same_class[:, None] * right_counts
    column = bigram_counts.T[target] - is_same_class[:, None] * left_counts
    row[trial, source] -= left_counts[trial, target] + is_same_class * self_counts
    column[trial, source] -= right_counts[trial, target] + is_same_class * self_counts

    def compute_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increments) - _n_log_n(counts)

    def sum_deltas(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        cells = np.nonzero(increments)
        return np.bincount(
            cells[0], compute_delta(counts[cells], increments[cells]), len(source)
        )

    diagonal = row[trial, target]
    incoming = left_counts[trial, target]
    outgoing = right_counts[trial, target]
    diagonal_correction = (
        compute_delta(diagonal, incoming + outgoing + self_counts)
        - compute_delta(diagonal, incoming)
        - compute_delta(diagonal, outgoing)
    )
    target_counts = bigram_counts.sum(axis=1)[target] - is_same_class * word_counts
    return (
        sum_deltas(row, right_counts)
        + sum_deltas(column, left_counts)
        + diagonal_correction
        - 2 * compute_delta(target_counts, word_counts)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
