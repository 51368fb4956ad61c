"""PCA whitening of embeddings: zero mean, unit variance and no correlation along the principal components.

The mean and covariance are computed in two passes. Only these aggregates are collected to the driver, regardless
of the number of vectors. ``spectral`` decomposes the covariance matrix, and the resulting transform is broadcast.

All functions read vectors from the ``embedding`` column. Vectors shorter than the longest, including empty ones,
are treated as zero-padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from starledger.llm.batches import Columns, to_list_array, map_batches
from starledger.llm.spectral import EPSILON, leading_eigenpairs

# Limits both the collected covariance matrix and the broadcast transform to 128 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """Count, mean and covariance. The mean is split as ``origin + offset`` to avoid rounding error far from zero."""

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. ``components`` are unit columns by descending variance, with largest entries positive."""

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, df: DataFrame) -> DataFrame:
        """Whiten ``embedding`` in the rows that pass ``filter_finite_vectors``, preserving all other columns.

        Elements beyond the fitted dimensions are ignored. No shuffle is required.
        """
        scaled = self.components / np.sqrt(self.variances)
        broadcast_transform = df.sparkSession.sparkContext.broadcast(
            (self.origin, self.offset, scaled)
        )
        whitened_field = StructField("embedding", ArrayType(DoubleType()))

        def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            origin, offset, matrix = broadcast_transform.value
            for batch in batches:
                projected = (
                    _as_matrix(batch["embedding"], len(origin)) - origin - offset
                ) @ matrix
                embeddings = to_list_array(
                    np.arange(len(batch) + 1) * matrix.shape[1], projected.ravel()
                )
                yield [
                    embeddings if name == "embedding" else batch[name]
                    for name in batch.column_names
                ]

        schema = StructType(
            [
                whitened_field if field.name == "embedding" else field
                for field in df.schema
            ]
        )
        return map_batches(filter_finite_vectors(df), whiten_batches, schema)

    def identity_error(self, df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        covariance = compute_moments(self.apply(df.select("embedding"))).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(df: DataFrame, n_components: int = MAX_DIMENSIONS) -> DataFrame:
    """Fit a whitening transform on ``df`` and apply it to the same rows."""
    return fit_whitening(df, n_components).apply(df)


def fit_whitening(df: DataFrame, n_components: int = MAX_DIMENSIONS) -> Whitening:
    """Fit on all rows that pass ``filter_finite_vectors``, including duplicates. Other columns are ignored.

    Directions with numerically zero variance cannot be whitened and are dropped, so fewer than two distinct
    vectors yield no components. Components with equal variance are ordered deterministically.
    """
    moments = compute_moments(filter_finite_vectors(df.select("embedding")))
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    has_variance = variances > len(components) * EPSILON * variances.max(initial=0)
    variances = variances[has_variance]
    components = components[:, has_variance]
    signs = np.where(
        components.max(axis=0, initial=0) >= -components.min(axis=0, initial=0), 1, -1
    )
    explained_ratio = variances / np.trace(moments.covariance)
    return Whitening(
        moments.count,
        moments.origin,
        moments.offset,
        components * signs,
        variances,
        explained_ratio,
    )


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose vector is not null and has no null, infinite or NaN elements."""
    return df.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def compute_moments(df: DataFrame) -> Moments:
    """Compute the population moments (divisor n) of finite vectors, centring them before taking products."""
    dimension = F.coalesce("dimension", F.lit(0)).alias("dimension")
    entries = df.select(
        F.posexplode_outer("embedding").alias("dimension", "entry")
    ).groupBy(dimension)
    totals = entries.agg(
        F.count("*").alias("vectors"),
        F.sum(F.col("entry").cast("double")).alias("total"),
    )
    by_dimension = totals.orderBy("dimension").take(MAX_DIMENSIONS + 1)
    if len(by_dimension) > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of more than {MAX_DIMENSIONS} dimensions cannot be whitened"
        )
    count = by_dimension[0].vectors if by_dimension else 0
    origin = np.array(
        [row.total / count for row in by_dimension if row.total is not None]
    )
    size = len(origin) + 1

    def accumulate_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = np.insert(
                _as_matrix(batch["embedding"], len(origin)) - origin, 0, 1, axis=1
            )
            gram += centred.T @ centred
        cells = np.flatnonzero(np.triu(gram))
        yield cells, gram.ravel()[cells]

    partial_sums = map_batches(
        df.select("embedding"), accumulate_gram_matrix, "cell int, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), size * size
    ).reshape(size, size)
    products = (upper + np.triu(upper, 1).T) / max(count, 1)
    offset = products[0, 1:]
    return Moments(count, origin, offset, products[1:, 1:] - np.outer(offset, offset))


def scaled_squared_distance(train_df: DataFrame, count: int) -> Column:
    """Return an integer vector's squared distance from the mean of ``count`` training vectors, times ``count`` squared.

    The result is an exact integer, or null if it overflows a long.
    """
    entries = train_df.select(F.posexplode("embedding").alias("dimension", "entry"))
    totals = sorted(
        entries.groupBy("dimension")
        .agg(F.sum(F.col("entry").cast("decimal(28,0)")))
        .collect()
    )
    # Split each sum into quotient and remainder so intermediates don't overflow just because the mean is large.
    means = F.from_json(
        F.lit(str([list(divmod(int(total), count)) for _, total in totals])),
        "array<array<long>>",
    )

    def scaled_difference(entry: Column, mean: Column) -> Column:
        diff = F.try_subtract(F.coalesce(entry, F.lit(0)), mean[0])
        return F.try_subtract(F.try_multiply(diff, F.lit(count)), mean[1])

    def add_square(acc: Column, diff: Column) -> Column:
        return F.try_add(acc, F.try_multiply(diff, diff))

    return F.aggregate(
        F.zip_with("embedding", means, scaled_difference),
        F.lit(0).cast("long"),
        add_square,
    )


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
