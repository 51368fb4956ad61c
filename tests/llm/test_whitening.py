import math

import numpy as np
import pytest

from starledger.llm.queries import whitened_embeddings
from starledger.llm.spectral import leading_eigenpairs, polar_factor
from starledger.llm.tables import read_table
from starledger.llm.whitening import whiten
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

SPECTRA = {
    "spread": np.linspace(-3, 9, 40),
    "graded": 10.0 ** -np.arange(15),
    "clustered": 1 + 1e-13 * np.arange(12),
    "repeated": np.repeat([0.0, 2, 5], 5),
    "rank one": np.eye(9)[0],
    "huge": np.array([1e80, 3e79, 1]),
    "zero": np.zeros(3),
    "single": np.array([7.0]),
}


def make_orthogonal_matrix(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name, rotated):
    spectrum, size = SPECTRA[name], len(SPECTRA[name])
    basis = make_orthogonal_matrix(size) if rotated else np.eye(size)
    matrix = basis * spectrum @ basis.T
    tolerance = 1e-13 * np.abs(spectrum).max()
    eigenvalues, eigenvectors = leading_eigenpairs((matrix + matrix.T) / 2, size)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() <= 1e-13


def test_polar_factor_maps_eigenvalues_to_their_signs():
    basis = make_orthogonal_matrix(4)
    spectrum = np.array([5, 1e-6, -1e-3, -2])
    assert polar_factor(basis * spectrum @ basis.T) == pytest.approx(
        basis * np.sign(spectrum) @ basis.T, abs=1e-11
    )


@pytest.mark.parametrize("far_from_zero", [False, True])
def test_whitened_embeddings_match_numpy_reference(
    spark, corpus_dir, generated_dir, far_from_zero
):
    rows = collect_sorted_rows(
        read_table(spark, generated_dir, "embeddings"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [*vector, 2.0**50] if far_from_zero else vector)
        for vec_id, vector in rows
    ]
    rows += [rows[0], (None, rows[1][1]), *((-i, rows[2][1]) for i in range(1, 200))]
    invalid_rows = [
        (9001, None),
        *(
            (9002, [value, *rows[0][1][1:]])
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]

    points = np.array(
        [[math.floor(256 * entry) for entry in vector] for _, vector in rows], object
    )
    distinct_points = np.array(list(set(map(tuple, points))), object)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    centred = ((n * distinct_points - sums) / n).astype(float)
    scaled_deviations = n * points - sums
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    eigenvectors *= np.sign(eigenvectors.max(axis=0) + eigenvectors.min(axis=0))
    whitened = (
        (scaled_deviations / n).astype(float)
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    expected = [
        (
            vec_id,
            component,
            n,
            (deviation**2).sum(),
            float(coordinates[component - 1]),
            float(eigenvalues[-component] / eigenvalues.sum()),
            0.0,
        )
        for (vec_id, _), deviation, coordinates in zip(
            rows, scaled_deviations, whitened
        )
        for component in range(1, 5)
    ]
    result = whitened_embeddings(spark, corpus_dir([], embeddings=rows + invalid_rows))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[], None], []),
        ([[0.5, 1.0], [0.501, 1.0]], []),
        (
            [[], [1 / 64, 0.0, 3 / 256]],
            [(0, 1, 2, 25, -1.0, 1.0, 0.0), (1, 1, 2, 25, 1.0, 1.0, 0.0)],
        ),
        (
            [[-1e9], [1e9]],
            [(0, 1, 2, None, -1.0, 1.0, 0.0), (1, 1, 2, None, 1.0, 1.0, 0.0)],
        ),
    ],
    ids=[
        "no rows",
        "no entries",
        "one point",
        "a line of unequal lengths",
        "a deviation beyond a long",
    ],
)
def test_drops_zero_variance_components(spark, corpus_dir, vectors, expected):
    assert_rows_equal(
        whitened_embeddings(spark, corpus_dir([], embeddings=list(enumerate(vectors)))),
        expected,
    )


def test_full_whitening_gives_identity_covariance_and_preserves_schema(spark):
    rng = np.random.default_rng(1)
    points = 1e6 + rng.normal(size=(400, 48)) * np.logspace(
        0, -3, 48
    ) @ make_orthogonal_matrix(48)
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(
            enumerate(points.tolist()), "no int, embedding array<double>"
        )
    )
    result = whiten(embeddings_df)
    assert result.dtypes == embeddings_df.dtypes
    whitened = np.array(
        [vector for _, vector in collect_sorted_rows(result, "no", "embedding")]
    )
    assert whitened.T @ whitened / 400 == pytest.approx(np.eye(48), abs=1e-8)
