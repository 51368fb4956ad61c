"""Queries over the rating history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import history, standings, trends
from starledger.models.forecast import forecast_totals
from starledger.models.segments import cluster_rating_distributions
from starledger.operators.catalog import products
from starledger.operators.snapshots import build_run_snapshots
from starledger.sources.inputs import DataSource, InputTables


def rating_snapshots(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the histogram, total and both rounding variants of the average for each product and run."""
    return build_run_snapshots(InputTables.of(spark, data).history())


def rating_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute rating count deltas between daily snapshots, and the mean star value of the new ratings."""
    return trends.compute_snapshot_deltas(InputTables.of(spark, data).history())


def rating_trends(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each daily average with its one-week rolling mean and four-week slope."""
    return trends.compute_rolling_trends(InputTables.of(spark, data).history())


def rating_weekly_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Downsample the history to one row per product and week."""
    return trends.summarize_weekly_ratings(InputTables.of(spark, data).history())


def one_star_spikes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect days on which a product received far more one-star ratings than usual."""
    return trends.detect_one_star_spikes(InputTables.of(spark, data).history())


def rating_decline_streaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find periods with at least three consecutive declines in a product's average."""
    return trends.find_decline_streaks(InputTables.of(spark, data).history())


def rating_change_points(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect the date of the largest shift in each product's incoming ratings."""
    return trends.detect_change_points(InputTables.of(spark, data).history())


def rating_around_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return a product's average shortly before and one week after each day with critical reviews."""
    tables = InputTables.of(spark, data)
    return trends.get_averages_around_reviews(tables.reviews(), tables.history())


def history_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find date ranges in which a tracked product has no usable snapshot."""
    return history.find_snapshot_gaps(InputTables.of(spark, data).history())


def daily_run_quality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize daily data quality: products with a usable snapshot, and counts by status."""
    return history.summarize_daily_quality(InputTables.of(spark, data).history())


def polling_intervals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each product's polling interval in days from how often its counts change."""
    return history.polling_intervals(InputTables.of(spark, data).history())


def product_scorecard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per product with its current rating, four-week change and latest critical review."""
    tables = InputTables.of(spark, data)
    return standings.build_scorecard(
        products(tables.catalog()), tables.history(), tables.reviews()
    )


def product_ranking(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank products overall and per storefront by a rating adjusted for small sample sizes."""
    tables = InputTables.of(spark, data)
    return standings.rank_products(products(tables.catalog()), tables.history())


def top_rating_movers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top twenty products by increase and by decrease in average over the last four weeks."""
    return standings.find_top_movers(InputTables.of(spark, data).history())


def storefront_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate month-end ratings per storefront and across all storefronts."""
    tables = InputTables.of(spark, data)
    return standings.summarize_monthly_storefront_ratings(
        products(tables.catalog()), tables.history()
    )


def approx_rating_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily percentiles of average and total across products, as a benchmark for individual products."""
    return standings.compute_daily_percentiles(InputTables.of(spark, data).history())


def rating_shape_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster products into four segments by rating distribution."""
    return cluster_rating_distributions(InputTables.of(spark, data).history())


def rating_volume_forecast(
    spark: SparkSession, data: DataSource, learn_through: date = date(2024, 2, 18)
) -> DataFrame:
    """Forecast each product's rating count for the two weeks after the training cutoff ``learn_through``."""
    return forecast_totals(InputTables.of(spark, data).history(), learn_through)
