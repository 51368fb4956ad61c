"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` is +1 on the eigenvectors above the shift and -1 on those below, so it
gives the projector onto either subspace. This splits the problem into two independent subproblems.
"""

import numpy as np

EPSILON = np.finfo(float).eps
_MAX_STEPS = 12
_MAX_SHIFTS = 32


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Only subspaces containing one of them are split further. Repeated eigenvalues get an arbitrary orthonormal
    basis of their eigenspace, which is deterministic for a given matrix.
    """
    eigenvalues, eigenvectors = [], []
    stack = [(matrix, np.eye(len(matrix)))] if len(matrix) else []
    while stack and len(eigenvalues) < k:
        block, basis = stack.pop()
        mean_eigenvalue = np.trace(block) / len(block)
        centered = block - mean_eigenvalue * np.eye(len(block))
        if np.linalg.norm(centered) <= len(block) * EPSILON * np.linalg.norm(block):
            eigenvalues += [mean_eigenvalue] * len(block)
            eigenvectors += list(basis.T)
        else:
            stack += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in _split_invariant_subspaces(centered)
            ]
    n_found = min(k, len(eigenvalues))
    return (
        np.array(eigenvalues[:n_found]),
        np.reshape(eigenvectors[:n_found], (n_found, len(matrix))).T,
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a symmetric matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    ``bound`` tracks the smallest singular value from 2 ** -52 up to 1, which takes six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    bound = EPSILON
    for _ in range(_MAX_STEPS):
        gamma = np.cbrt(4 * (1 - bound**2) / bound**4)
        a = np.sqrt(1 + gamma) + np.sqrt(
            2 - gamma + 2 * (2 - bound**2) / (bound**2 * np.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = _symmetrize(
            b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        )
        bound = min(bound * (a + b * bound**2) / (1 + c * bound**2), 1.0)
        if (
            bound > 1 - 10 * EPSILON
            and np.linalg.norm(factor - previous) ** 3 <= 4 * EPSILON
        ):
            break
    return factor


def _split_invariant_subspaces(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift, for a nonzero traceless matrix.

    The median of the diagonal tends to bisect the spectrum. If it hits an eigenvalue, other shifts are tried.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    identity = np.eye(size)
    rng = np.random.default_rng(0)
    for shift in (
        np.median(np.diag(matrix)),
        *rng.uniform(-1, 1, _MAX_SHIFTS) * scale / size,
    ):
        projector = (polar_factor(matrix - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if (
            np.linalg.norm(lower_basis.T @ matrix @ upper_basis)
            <= 10 * np.sqrt(size) * EPSILON * scale
        ):
            return lower_basis, upper_basis
    raise ArithmeticError(
        "no shift splits the spectrum; the matrix must be symmetric and finite"
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
