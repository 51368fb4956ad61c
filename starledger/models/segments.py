"""K-means segmentation of products by star rating distribution."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.operators.snapshots import get_latest_snapshots, filter_observed_counts
from starledger.schemas import STAR_COLUMNS, STARS
from starledger.sources.scratch import materialize

_MAX_CONCURRENT_FITS = 8


def cluster_rating_distributions(
    history: DataFrame, num_segments: int = 4, num_restarts: int = 16
) -> DataFrame:
    """Cluster products by the ``shares`` of their latest observed counts; segment 0 has the lowest mean rating.

    k-means can converge to a poor local optimum, so it is fitted to all products with several seeds. The
    lowest-cost fit is then refined until at most 0.5% of the products would be reassigned.
    """
    latest = (
        get_latest_snapshots(filter_observed_counts(history))
        .withColumn("total", ratings.total())
        .filter(F.col("total") > 0)
    )
    distributions = materialize(
        latest.select(
            "merchandise", *((F.col(c) / F.col("total")).alias(c) for c in STAR_COLUMNS)
        )
    )
    shares = F.array(*STAR_COLUMNS).alias("shares")
    k = distributions.select(shares).distinct().limit(num_segments).count()
    if k < 2:
        return distributions.select("merchandise", shares, F.lit(0).alias("segment"))

    num_products, stddev = distributions.agg(
        F.count("*"), F.sqrt(reduce(add, map(F.var_pop, STAR_COLUMNS)))
    ).first()
    features = distributions.select(array_to_vector(shares).alias("features")).persist()

    def fit_kmeans(seed: int) -> tuple[float, np.ndarray]:
        # An initialisation step may add only one new centroid, and the fit fails with fewer than k.
        model = KMeans(
            k=k, seed=seed, initSteps=k + 1, maxIter=100, tol=stddev / 1000
        ).fit(features)
        return model.summary.trainingCost, np.array(model.clusterCenters())

    try:
        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            _, centroids = min(
                pool.map(fit_kmeans, range(num_restarts)), key=lambda result: result[0]
            )
    finally:
        features.unpersist()

    while True:
        new_centroids = _compute_centroids(distributions, _nearest_centroid(centroids))
        if (
            len(new_centroids) == len(centroids)
            and distributions.filter(
                _nearest_centroid(centroids) != _nearest_centroid(new_centroids)
            ).count()
            <= num_products / 200
        ):
            return distributions.select(
                "merchandise",
                shares,
                _nearest_centroid(centroids[np.argsort(new_centroids @ STARS)]).alias(
                    "segment"
                ),
            )
        centroids = new_centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to a row's rating shares."""
    distances = [
        F.struct(
            reduce(
                add,
                (
                    (F.col(name) - value) ** 2
                    for name, value in zip(STAR_COLUMNS, centroid)
                ),
            ),
            F.lit(index),
        )
        for index, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*distances))["col2"]


def _compute_centroids(distributions: DataFrame, cluster_id: Column) -> np.ndarray:
    """Return the mean rating shares of each cluster, ordered by cluster ID."""
    rows = sorted(
        distributions.groupBy(cluster_id)
        .agg(F.array(*map(F.avg, STAR_COLUMNS)))
        .collect()
    )
    return np.array([centroid for _, centroid in rows])
