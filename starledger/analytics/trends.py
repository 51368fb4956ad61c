"""Time-series analysis of product ratings.

All windows run over daily rows, so partition size is bounded by the number of days regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.operators.reviews import deduplicate_reviews
from starledger.operators.skew import top_n_per_group
from starledger.operators.snapshots import (
    DAY_KEY,
    product_date_window,
    get_daily_snapshots,
    filter_observed_counts,
    with_averages,
)
from starledger.schemas import STAR_COLUMNS, STARS


def compute_snapshot_deltas(history: DataFrame) -> DataFrame:
    """Compute rating count deltas since the previous daily snapshot and the mean of the new ratings."""
    delta_cols = [f"delta_{star}" for star in STARS]
    deltas = get_daily_snapshots(history).select(
        *DAY_KEY,
        F.datediff(
            "snapshot_date", F.lag("snapshot_date").over(product_date_window())
        ).alias("days"),
        *(
            (F.col(count_col) - F.lag(count_col).over(product_date_window())).alias(
                delta_col
            )
            for count_col, delta_col in zip(STAR_COLUMNS, delta_cols)
        ),
    )
    incoming_mean = F.when(
        ~F.col("shrank"),
        ratings.mean_star(ratings.weighted_star_sum(delta_cols), F.col("total_delta")),
    )
    return (
        deltas.filter(F.col("days").isNotNull())
        .withColumns(
            {
                "total_delta": ratings.total(delta_cols),
                "shrank": F.least(*delta_cols) < 0,
            }
        )
        .withColumn("incoming_mean", incoming_mean)
    )


def compute_rolling_trends(history: DataFrame) -> DataFrame:
    """Return daily averages with their 7-day moving average and 28-day least-squares slope, in stars per day.

    The regression sums use integer arithmetic, so a constant series has a slope of exactly zero.
    """
    snapshots = with_averages(get_daily_snapshots(history)).filter(F.col("total") > 0)
    window_7d = product_date_window().rangeBetween(-6, 0)
    window_28d = product_date_window().rangeBetween(-27, 0)
    x = F.unix_date("snapshot_date").cast("bigint")
    y = F.col("thousandths")
    n, sum_x, sum_y, sum_xy, sum_xx = (
        F.sum(term).over(window_28d) for term in (F.lit(1), x, y, x * y, x * x)
    )
    slope = F.try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
    return snapshots.select(
        *DAY_KEY,
        "average",
        (F.avg(y).over(window_7d) / 1000).alias("moving_7"),
        (slope / 1000).alias("slope_28"),
    )


def summarize_weekly_ratings(history: DataFrame) -> DataFrame:
    """Return the first, last, minimum and maximum average per product and week (Monday to Sunday)."""
    return (
        with_averages(get_daily_snapshots(history))
        .groupBy("merchandise", F.trunc("snapshot_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("average", "snapshot_date").alias("first_average"),
            F.max_by("average", "snapshot_date").alias("last_average"),
            F.min("average").alias("low_average"),
            F.max("average").alias("high_average"),
            F.max_by("total", "snapshot_date").alias("last_total"),
        )
    )


def compute_one_star_gains(history: DataFrame) -> DataFrame:
    """Compute the day-over-day ``gain`` in observed one-star counts, for consecutive calendar days only."""
    one_star_counts = filter_observed_counts(history).filter(
        (F.col("star") == 1) & F.col("rating_count").isNotNull()
    )
    daily_counts = one_star_counts.groupBy(*DAY_KEY).agg(
        F.max_by("rating_count", "run_seq").alias("count")
    )
    is_consecutive = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(product_date_window()))
        == 1
    )
    gain = F.when(
        is_consecutive,
        F.try_subtract("count", F.lag("count").over(product_date_window())),
    )
    return daily_counts.select(*DAY_KEY, gain.alias("gain")).filter(
        F.col("gain").isNotNull()
    )


def detect_one_star_spikes(
    history: DataFrame,
    z_threshold: int = 3,
    min_gain: int = 5,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Return the days whose one-star gain is more than ``z_threshold`` standard deviations above the baseline mean."""
    baseline = F.collect_list("gain").over(
        product_date_window().rangeBetween(-lookback_days, -1)
    )
    n = F.size("baseline")
    candidates = compute_one_star_gains(history).withColumn("baseline", baseline)
    candidates = candidates.filter(
        (F.col("gain") >= min_gain) & (n >= min_baseline_days)
    )

    def compute_scaled_moments(numeric_type: str) -> tuple[Column, Column]:
        """Return n * (gain - baseline mean) and n**2 * baseline variance."""
        diffs = F.transform("baseline", lambda x: F.col("gain").cast(numeric_type) - x)
        zero = F.lit(0).cast(numeric_type)
        sum_diffs = F.aggregate(diffs, zero, lambda acc, x: acc + x)
        sum_squares = F.aggregate(
            diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
        )
        return sum_diffs, F.try_multiply(sum_squares, n) - F.try_multiply(
            sum_diffs, sum_diffs
        )

    def exceeds_threshold(scaled_deviation: Column, scaled_variance: Column) -> Column:
        return (scaled_deviation > 0) & (
            F.try_multiply(scaled_deviation, scaled_deviation)
            > F.try_multiply(scaled_variance, F.lit(z_threshold**2))
        )

    # Use exact decimals to avoid rounding errors at the threshold; fall back to doubles beyond 38 digits.
    exact = compute_scaled_moments("decimal(38,0)")
    approx = compute_scaled_moments("double")
    baseline_sum = F.aggregate("baseline", F.lit(0.0), lambda acc, x: acc + x)
    return candidates.filter(
        F.coalesce(exceeds_threshold(*exact), exceeds_threshold(*approx))
    ).select(
        *DAY_KEY,
        "gain",
        n.alias("baseline_days"),
        (baseline_sum / n).alias("baseline_mean"),
        (F.sqrt(F.coalesce(exact[1].cast("double"), F.abs(approx[1]))) / n).alias(
            "baseline_sd"
        ),
    )


def find_decline_streaks(history: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return the periods in which a product's average declined in at least ``min_declines`` consecutive snapshots."""
    snapshots = with_averages(
        get_daily_snapshots(filter_observed_counts(history))
    ).filter(F.col("total") > 0)
    is_decline = F.col("thousandths") < F.lag("thousandths").over(product_date_window())
    return (
        snapshots.withColumn(
            "fresh_start", F.when(is_decline, None).otherwise(F.col("snapshot_date"))
        )
        .withColumn("start_date", F.max("fresh_start").over(product_date_window()))
        .groupBy("merchandise", "start_date")
        .agg(
            F.max("snapshot_date").alias("end_date"),
            (F.count("*") - 1).cast("int").alias("falls"),
            F.max("average").alias("start_average"),
            F.min("average").alias("end_average"),
        )
        .filter(F.col("falls") >= min_declines)
    )


def detect_change_points(history: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Find the strongest change point in the mean of each product's new ratings.

    ``strength`` is the between-segment sum of squares. Each segment needs at least ``min_ratings`` new ratings.
    """
    unbounded_window = product_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total, points = F.col("total"), F.col("points")
    splits = with_averages(get_daily_snapshots(filter_observed_counts(history))).select(
        "merchandise",
        F.col("snapshot_date").alias("split_date"),
        (total - F.first(total).over(unbounded_window)).alias("n_before"),
        (F.last(total).over(unbounded_window) - total).alias("n_after"),
        (points - F.first(points).over(unbounded_window)).alias("points_before"),
        (F.last(points).over(unbounded_window) - points).alias("points_after"),
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    mean_before = ratings.mean_star(F.col("points_before"), n_before)
    mean_after = ratings.mean_star(F.col("points_after"), n_after)
    strength = (
        n_before.cast("double")
        * n_after
        / (n_before + n_after)
        * F.pow(mean_before - mean_after, 2)
    )
    scored = splits.filter(F.least(n_before, n_after) >= min_ratings).select(
        "merchandise",
        "split_date",
        n_before,
        n_after,
        mean_before.alias("m_before"),
        mean_after.alias("m_after"),
        strength.alias("strength"),
    )
    return top_n_per_group(
        scored, ["merchandise"], [F.round("strength", 6).desc(), "split_date"], 1
    ).drop("place")


def get_averages_around_reviews(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Return each review date with the last average 1-7 days before it and the first 7-14 days after it.

    Review dates and snapshots are unioned so that a per-product window can replace two range joins.
    """
    daily_review_counts = (
        deduplicate_reviews(reviews.filter(F.col("review_date").isNotNull()))
        .groupBy("merchandise", "review_date")
        .agg(F.count("*").alias("review_count"))
    )
    snapshots = with_averages(get_daily_snapshots(history)).select(
        "merchandise",
        F.col("snapshot_date").alias("review_date"),
        F.struct("snapshot_date", "average").alias("snapshot"),
    )
    window = product_date_window("review_date")
    combined = daily_review_counts.unionByName(
        snapshots, allowMissingColumns=True
    ).withColumns(
        {
            "before": F.last("snapshot", ignorenulls=True).over(
                window.rangeBetween(-7, -1)
            ),
            "after": F.first("snapshot", ignorenulls=True).over(
                window.rangeBetween(7, 14)
            ),
        }
    )
    return combined.filter(F.col("review_count").isNotNull()).select(
        "merchandise",
        "review_date",
        "review_count",
        F.col("before.snapshot_date").alias("before_date"),
        F.col("before.average").alias("before_average"),
        F.col("after.snapshot_date").alias("after_date"),
        F.col("after.average").alias("after_average"),
    )


def with_drop_alerts(
    daily_snapshots: DataFrame, lookback_days: int = 7, min_drop_thousandths: int = 50
) -> DataFrame:
    """Add the trailing ``peak_average``, and ``is_alert`` for drops of at least ``min_drop_thousandths`` from it."""
    peak = F.max("thousandths").over(
        product_date_window().rangeBetween(-lookback_days, -1)
    )
    is_alert = F.coalesce(
        peak - F.col("thousandths") >= min_drop_thousandths, F.lit(False)
    )
    return with_averages(daily_snapshots).select(
        *DAY_KEY,
        "total",
        "average",
        (peak / 1000).alias("peak_average"),
        is_alert.alias("is_alert"),
    )
