"""Rankings and comparative rating metrics for products and storefronts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.functions.urls import host
from starledger.operators.skew import skew_aware_join, with_prefix_sum, top_n_per_group
from starledger.operators.snapshots import (
    get_complete_runs,
    get_daily_snapshots,
    max_snapshot_date,
    get_latest_per_group,
    get_latest_snapshots,
    filter_observed_counts,
    with_averages,
)
from starledger.schemas import CRITICAL_STARS, REVIEW_POSITION_KEY, STAR_COLUMNS
from starledger.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_scorecard(
    products: DataFrame, history: DataFrame, reviews: DataFrame, change_days: int = 28
) -> DataFrame:
    """Return one row per product with its current rating, change over ``change_days`` and latest critical review."""
    age = F.datediff(
        F.max("snapshot_date").over(Window.partitionBy("merchandise")), "snapshot_date"
    )
    baseline_thousandths = F.min_by(
        "thousandths", F.when(F.col("age") >= change_days, F.col("age"))
    )
    current_ratings = (
        with_averages(get_daily_snapshots(history))
        .withColumn("age", age)
        .groupBy("merchandise")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.min_by("total", "age").alias("total"),
            F.min_by("average", "age").alias("average"),
            ((F.min_by("thousandths", "age") - baseline_thousandths) / 1000).alias(
                "average_change"
            ),
        )
    )
    recency_key = F.when(
        F.col("review_date").isNotNull(),
        F.struct(-F.unix_date("review_date"), *REVIEW_POSITION_KEY[1:]),
    )
    review_stats = (
        reviews.select(*REVIEW_POSITION_KEY, "review_date", "overall")
        .distinct()
        .groupBy("merchandise")
        .agg(
            F.count("*").alias("review_count"),
            F.max("review_date").alias("latest_review_date"),
            F.min_by("overall", recency_key).alias("latest_title"),
        )
    )
    scorecard = (
        products.select("merchandise")
        .join(current_ratings, "merchandise", "left")
        .join(review_stats, "merchandise", "left")
    )
    return scorecard.fillna({"review_count": 0})


def rank_products(
    products: DataFrame, history: DataFrame, prior_votes: int = 50
) -> DataFrame:
    """Rank products overall and per storefront by Bayesian average rating.

    The ``score`` adds ``prior_votes`` ratings at the global mean, so small samples cannot inflate it. Ranks are
    derived from counts per distinct score, so no single task sorts all products or the largest storefront.
    """
    latest = with_averages(get_latest_snapshots(history)).filter(F.col("total") > 0)
    rated = materialize(
        latest.join(_get_product_hosts(products), "merchandise").select(
            "merchandise", "host", "total", "points"
        )
    )
    global_points, global_votes = rated.select(
        F.sum("points"), F.sum(F.col("total").cast("decimal(19,0)"))
    ).first()
    scored = rated.withColumn(
        "millionths",
        _bayesian_average_millionths(global_points, global_votes, prior_votes),
    )

    def with_rank(
        df: DataFrame, partition_cols: Sequence[str], rank_col: str
    ) -> DataFrame:
        join_keys = [*partition_cols, "millionths"]
        bucket = -F.floor(F.col("millionths") / 1000)
        prefix_counts = with_prefix_sum(
            scored.groupBy(*join_keys).count(),
            partition_cols,
            bucket,
            [F.desc("millionths")],
        )
        return skew_aware_join(
            df,
            prefix_counts.select(
                *join_keys, (F.col("rows_before") + 1).alias(rank_col)
            ),
            join_keys,
        )

    ranked = with_rank(with_rank(scored, [], "overall_rank"), ["host"], "host_rank")
    score = (F.col("millionths") / 1_000_000).alias("score")
    return ranked.select(
        "merchandise", "host", "total", score, "overall_rank", "host_rank"
    )


def _bayesian_average_millionths(
    global_points, global_votes, prior_votes: int
) -> Column:
    """Return the score in integer millionths, rounded half up. Exact up to 38 digits, then falls back to doubles."""
    pooled_points, pooled_votes = (
        F.lit(value).cast("decimal(38,0)") for value in (global_points, global_votes)
    )
    smoothed_votes = F.col("total").cast("decimal(19,0)") + prior_votes
    numerator = F.try_add(
        F.try_multiply(F.col("points"), pooled_votes), pooled_points * prior_votes
    )
    denominator = F.try_multiply(smoothed_votes, pooled_votes)
    half_up_numerator = F.try_add(
        F.try_multiply(numerator, F.lit(2_000_000)), denominator
    )
    exact = F.call_function(
        "div", half_up_numerator, F.try_multiply(denominator, F.lit(2))
    )
    approx = ratings.mean_star(
        F.col("points") + ratings.mean_star(pooled_points, pooled_votes) * prior_votes,
        smoothed_votes,
    )
    return F.coalesce(exact, F.round(approx * 1_000_000).cast("bigint"))


def find_top_movers(
    history: DataFrame, top_n: int = 20, lookback_days: int = 28, min_total: int = 50
) -> DataFrame:
    """Return the products whose average rating rose or fell most in the last ``lookback_days`` of the history."""
    recent = filter_observed_counts(history).filter(
        F.col("snapshot_date") >= F.date_sub(max_snapshot_date(history), lookback_days)
    )
    endpoints = (
        with_averages(get_daily_snapshots(recent))
        .groupBy("merchandise")
        .agg(
            F.min_by("thousandths", "snapshot_date").alias("old"),
            F.max_by("thousandths", "snapshot_date").alias("new"),
            F.least(
                F.min_by("total", "snapshot_date"), F.max_by("total", "snapshot_date")
            ).alias("lesser_total"),
        )
    )
    change = F.col("new") - F.col("old")
    changed = endpoints.filter((F.col("lesser_total") >= min_total) & (change != 0))
    movers = changed.withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    return top_n_per_group(
        movers, ["direction"], [F.abs(change).desc(), "merchandise"], top_n
    ).select(
        "direction",
        "place",
        "merchandise",
        (F.col("old") / 1000).alias("old_average"),
        (F.col("new") / 1000).alias("new_average"),
        (change / 1000).alias("average_change"),
    )


def summarize_monthly_storefront_ratings(
    products: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate month-end ratings per storefront, plus a monthly rollup row flagged by ``all_hosts``."""
    runs = get_complete_runs(history).withColumn(
        "month_start", F.trunc("snapshot_date", "month")
    )
    month_end_snapshots = get_latest_per_group(
        runs, ["merchandise", "month_start"]
    ).join(_get_product_hosts(products), "merchandise")
    monthly_totals = month_end_snapshots.groupingSets(
        [["month_start", "host"], ["month_start"]], "month_start", "host"
    ).agg(
        (F.grouping("host") == 1).alias("all_hosts"),
        F.count("*").alias("products"),
        *(F.try_sum(name).alias(name) for name in STAR_COLUMNS),
    )
    critical_count = ratings.total(STAR_COLUMNS[: len(CRITICAL_STARS)])
    return monthly_totals.withColumn("total", ratings.total()).select(
        "month_start",
        "all_hosts",
        "host",
        "products",
        "total",
        ratings.mean_star(ratings.weighted_star_sum(), F.col("total")).alias(
            "pooled_mean"
        ),
        F.try_divide(critical_count, F.col("total")).alias("critical_share"),
    )


def compute_daily_percentiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Approximate daily percentiles of average and total across products, with rank error at most 1/``accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_arrays = (
        with_averages(get_daily_snapshots(history))
        .filter(F.col("total") > 0)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("products"),
            F.percentile_approx("average", quantiles, accuracy).alias("average"),
            F.percentile_approx("total", quantiles, accuracy).alias("total"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = percentile_arrays.select(
        "snapshot_date", "products", F.inline(F.arrays_zip("pct", "average", "total"))
    )
    return exploded.select("snapshot_date", "pct", "products", "average", "total")


def _get_product_hosts(products: DataFrame) -> DataFrame:
    return products.select("merchandise", host(F.col("url")).alias("host"))
