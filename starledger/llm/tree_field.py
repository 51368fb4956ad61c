"""A tree-structured conditional random field, with exact sum-product inference and maximum likelihood training.

Each node is in one of three states. A *frame* encloses the article, *content* is the article or a part of it,
and *clutter* contains none of it. A node's state is coupled to its parent's by a potential that is log-linear in
the node's features. Clutter nodes have only clutter descendants, and content nodes have no frame descendants.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starledger.llm.batches import find_run_starts

FRAME, CONTENT, CLUTTER = range(3)
# The (parent state, child state) transitions with learned weights. Clutter to clutter has a fixed potential of 1.
TRANSITIONS = (
    (FRAME, FRAME),
    (FRAME, CONTENT),
    (FRAME, CLUTTER),
    (CONTENT, CONTENT),
    (CONTENT, CLUTTER),
)
_FROM, _TO = map(list, zip(*TRANSITIONS))


@dataclass(frozen=True)
class Trees:
    """The nodes of a forest. A root has depth 0, is its own ``parent``, and is scored as a child of a virtual frame."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray


def compute_log_potentials(trees: Trees, weights: np.ndarray) -> np.ndarray:
    """Return log potentials indexed by (parent state, node state, node). A leaf cannot be a frame."""
    potentials = np.full((3, 3, len(trees.parent)), -np.inf)
    potentials[_FROM, _TO] = (trees.features @ weights.astype(trees.features.dtype)).T
    potentials[CLUTTER, CLUTTER] = 0
    potentials[
        FRAME, FRAME, np.bincount(trees.parent, trees.depth, len(trees.parent)) == 0
    ] = -np.inf
    return potentials


def sum_product(trees: Trees, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the joint parent-child marginals, shaped like the potentials, and the log partition function.

    Messages are passed upward and then downward, one level at a time across all trees.
    """
    by_depth = np.argsort(trees.depth.astype(np.int16), kind="stable")
    roots, *levels = np.split(by_depth, find_run_starts(trees.depth[by_depth])[1:])
    child_messages = np.zeros(potentials.shape[1:])
    conditionals = np.empty_like(potentials)

    def compute_upward_messages(nodes: np.ndarray) -> np.ndarray:
        log_joint = potentials[:, :, nodes] + child_messages[:, nodes]
        log_max = log_joint.max(axis=1, keepdims=True)
        unnormalized = np.exp(log_joint - log_max)
        total = unnormalized.sum(axis=1, keepdims=True)
        conditionals[:, :, nodes] = unnormalized / total
        return (np.log(total) + log_max)[:, 0]

    for nodes in reversed(levels):
        for incoming, message in zip(child_messages, compute_upward_messages(nodes)):
            np.add.at(incoming, trees.parent[nodes], message)
    log_partition = compute_upward_messages(roots)[FRAME].sum()

    parent_marginals = np.zeros_like(child_messages)
    marginals = np.zeros_like(child_messages)
    parent_marginals[FRAME, roots], marginals[:, roots] = (
        1,
        conditionals[FRAME][:, roots],
    )
    for nodes in levels:
        parent_marginals[:, nodes] = marginals[:, trees.parent[nodes]]
        marginals[:, nodes] = (
            parent_marginals[:, None, nodes] * conditionals[:, :, nodes]
        ).sum(axis=0)
    return parent_marginals[:, None] * conditionals, log_partition


def compute_content_marginals(trees: Trees, weights: np.ndarray) -> np.ndarray:
    return sum_product(trees, compute_log_potentials(trees, weights))[0][
        :, CONTENT
    ].sum(axis=0)


def negative_log_likelihood(
    trees: Trees, states: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss for the true states and its gradient (expected minus observed features)."""
    parent_states = np.where(trees.depth > 0, states[trees.parent], FRAME)
    nodes = np.arange(len(states))
    potentials = compute_log_potentials(trees, weights)
    residuals, log_partition = sum_product(trees, potentials)
    residuals[parent_states, states, nodes] -= 1
    gradient = residuals[_FROM, _TO].astype(trees.features.dtype) @ trees.features
    return log_partition - potentials[parent_states, states, nodes].sum(), gradient.T


def fit_weights(
    trees: Trees, states: np.ndarray, penalty: float, tolerance: float
) -> np.ndarray:
    """Fit the MAP weights under a Gaussian prior with precision ``penalty``. The problem is convex."""
    # Precondition by decorrelating the features, which converges in several times fewer iterations.
    n_features = trees.features.shape[1]
    curvature = (trees.features.T @ trees.features).astype(
        float
    ) / 200 + penalty * np.eye(n_features)
    basis = np.linalg.inv(np.linalg.cholesky(curvature)).T

    def objective(coordinates: np.ndarray) -> tuple[float, np.ndarray]:
        weights = basis @ coordinates
        loss, gradient = negative_log_likelihood(trees, states, weights)
        return loss + penalty * np.vdot(weights, weights) / 2, basis.T @ (
            gradient + penalty * weights
        )

    return basis @ _minimize_lbfgs(
        objective, np.zeros((n_features, len(TRANSITIONS))), tolerance
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative improvement is within ``tolerance`` for three consecutive steps.

    A single small improvement can occur far from the minimum, at a point that depends on the machine's rounding.
    """
    (loss, gradient), history, stalled_steps = objective(point), deque(maxlen=30), 0
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / (np.linalg.norm(gradient) + 1), gradient)
        )
        direction = (
            direction * np.vdot(step, grad_diff) / (np.vdot(grad_diff, grad_diff) or 1)
        )
        for step, grad_diff in history:
            direction = (
                direction
                + (
                    alphas.pop()
                    - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
                )
                * step
            )

        while (trial := objective(point + direction))[0] > loss + 1e-4 * np.vdot(
            gradient, direction
        ):
            direction = direction / 2
        stalled_steps = stalled_steps + 1 if loss - trial[0] <= tolerance * loss else 0
        # Non-positive curvature means rounding error dominates the step, so it cannot yield another search direction.
        if stalled_steps == 3 or np.vdot(direction, trial[1] - gradient) <= 0:
            return point + direction
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
