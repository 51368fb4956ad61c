"""Heuristic scoring of critical reviews for fake review detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.functions.text import fingerprint, is_named, wording
from starledger.operators.reviews import filter_one_to_three_stars
from starledger.operators.skew import skew_aware_join
from starledger.operators.snapshots import (
    product_date_window,
    get_daily_snapshots,
    filter_observed_counts,
)
from starledger.schemas import (
    CRITICAL_STARS,
    REVIEW_CONTENT_COLUMNS,
    REVIEW_POSITION_KEY,
)
from starledger.sources.scratch import materialize

# Each weight is the score produced by that signal alone at its maximum value.
SIGNAL_WEIGHTS = {
    "copied_text": 0.9,
    "author_spree": 0.6,
    "review_burst": 0.5,
    "rating_surge": 0.3,
}

_MIN_COPY_LENGTH = 60
_BURST_WINDOW_DAYS = 3
_BASELINE_WINDOW_DAYS = 45


def compute_suspicion_scores(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Return four signals and a combined ``suspicion`` score, all in [0, 1], per distinct stored critical review.

    - ``copied_text``: the same long text was also posted under other customer names.
    - ``author_spree``: the author wrote other reviews within three days.
    - ``review_burst``: the product received far more reviews than usual around that date.
    - ``rating_surge``: the product's count for that star rating grew far faster than usual around that date.

    There are no labelled fake reviews, so no model is trained. The signals are combined as independent
    evidence (noisy-OR). The score ranks reviews for manual inspection; it is not a calibrated probability.
    A review that the shop displays twice, or under several variants, is not penalised for its own duplicates.
    """
    normalised_text = F.col("wording")
    critical_reviews = materialize(
        filter_one_to_three_stars(reviews)
        .withColumn("wording", wording(F.col("comment")))
        .select(
            *REVIEW_POSITION_KEY,
            "review_date",
            "customer",
            F.xxhash64(*REVIEW_CONTENT_COLUMNS[1:]).alias("review"),
            F.when(
                F.length(normalised_text) >= _MIN_COPY_LENGTH,
                fingerprint(normalised_text),
            ).alias("text"),
        )
        .distinct()
    )
    reviews_with_author = critical_reviews.filter(is_named(F.col("customer")))
    scored = critical_reviews
    for signal_scores in (
        _score_copied_texts(reviews_with_author),
        _score_author_sprees(reviews_with_author),
        _score_review_bursts(critical_reviews),
        _score_rating_surges(history),
    ):
        scored = skew_aware_join(
            scored, signal_scores, signal_scores.columns[:-1], "left"
        )

    score_complement = F.lit(1.0)
    for signal, weight in SIGNAL_WEIGHTS.items():
        score_complement *= 1 - weight * F.col(signal)
    return scored.fillna(0.0, subset=list(SIGNAL_WEIGHTS)).select(
        *REVIEW_POSITION_KEY,
        "review_date",
        "customer",
        *SIGNAL_WEIGHTS,
        (1 - score_complement).alias("suspicion"),
    )


def _saturate(value: Column, half_at: float) -> Column:
    """Map a value to [0, 1] with exponential saturation: 0 for non-positive values and 0.5 at ``half_at``."""
    return 1 - F.pow(0.5, F.greatest(value, F.lit(0)) / half_at)


def _poisson_anomaly_score(observed: Column, expected: Column) -> Column:
    """Score, from 0 to 1, how far a count exceeds its expected value plus two Poisson standard deviations."""
    return _saturate((observed - expected) / F.sqrt(expected + 1) - 2, half_at=2)


def _score_copied_texts(reviews_with_author: DataFrame) -> DataFrame:
    author_counts = (
        reviews_with_author.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count_distinct("customer").alias("names"))
    )
    return author_counts.filter(F.col("names") > 1).select(
        "text", _saturate(F.col("names") - 1, 1.5).alias("copied_text")
    )


def _count_daily_reviews(reviews: DataFrame, key: str) -> DataFrame:
    dated_reviews = reviews.filter(F.col("review_date").isNotNull())
    daily_counts = dated_reviews.groupBy(key, "review_date").agg(
        F.count_distinct("review").alias("reviews")
    )
    return daily_counts.withColumn(
        "near", F.sum("reviews").over(_centered_date_window(_BURST_WINDOW_DAYS, key))
    )


def _centered_date_window(days: int, *keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(-days, days)
    )


def _score_author_sprees(reviews_with_author: DataFrame) -> DataFrame:
    daily_counts = _count_daily_reviews(reviews_with_author, "customer").filter(
        F.col("near") > 1
    )
    return daily_counts.select(
        "customer", "review_date", _saturate(F.col("near") - 1, 2).alias("author_spree")
    )


def _score_review_bursts(reviews: DataFrame) -> DataFrame:
    baseline_window = _centered_date_window(_BASELINE_WINDOW_DAYS, "merchandise")
    burst_days = 2 * _BURST_WINDOW_DAYS + 1
    # Only the latest reviews are stored, so compute the baseline rate over the date range they cover.
    covered_days = F.datediff(
        F.max("review_date").over(baseline_window),
        F.min("review_date").over(baseline_window),
    )
    expected = (
        (F.sum("reviews").over(baseline_window) - F.col("near"))
        * burst_days
        / F.greatest(covered_days, F.lit(burst_days))
    )
    daily_scores = _count_daily_reviews(reviews, "merchandise").withColumn(
        "review_burst", _poisson_anomaly_score(F.col("near"), expected)
    )
    return daily_scores.filter(F.col("review_burst") > 0).select(
        "merchandise", "review_date", "review_burst"
    )


def _score_rating_surges(history: DataFrame) -> DataFrame:
    elapsed_days = F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(product_date_window())
    )
    count_columns = {star: f"star_{star}" for star in CRITICAL_STARS}
    daily_rates = get_daily_snapshots(filter_observed_counts(history)).select(
        "merchandise",
        F.col("snapshot_date").alias("review_date"),
        *(
            (
                F.greatest(F.col(c) - F.lag(c).over(product_date_window()), F.lit(0))
                / elapsed_days
            ).alias(c)
            for c in count_columns.values()
        ),
    )
    full_history_window = product_date_window("review_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    surge_scores = [
        _poisson_anomaly_score(
            F.max(c).over(_centered_date_window(1, "merchandise")),
            2 * F.avg(c).over(full_history_window),
        )
        for c in count_columns.values()
    ]
    daily_scores = daily_rates.withColumn(
        "surges", F.map_from_arrays(F.lit(list(count_columns)), F.array(*surge_scores))
    )
    scores_by_star = daily_scores.select(
        "merchandise",
        "review_date",
        F.explode("surges").alias("rating", "rating_surge"),
    )
    return scores_by_star.filter(F.col("rating_surge") > 0)
