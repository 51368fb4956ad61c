"""Streaming jobs, each run from a fresh checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.workspace import Workspace
from starledger.sources.inputs import DataSource
from starledger.streaming.health import BlockEpisodes, CaptureHealth
from starledger.streaming.pages import NewReviews, ReviewRefresh, StarCounts
from starledger.streaming.ratings import CurrentRatings, RatingDrops


def stream_star_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Update each product's daily star counts as pages arrive."""
    return StarCounts(Workspace.trial(spark, data)).catch_up()


def stream_review_refresh(
    spark: SparkSession, data: DataSource, page_depth: int = 2
) -> DataFrame:
    """Return each product's critical reviews from its latest date with a complete set of pages."""
    return ReviewRefresh(Workspace.trial(spark, data), page_depth).catch_up()


def stream_new_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Emit each critical review once, deduplicating across repeated captures of its page."""
    return NewReviews(Workspace.trial(spark, data)).catch_up()


def stream_current_ratings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Update each product's current histogram, total and average as individual history rows arrive."""
    return CurrentRatings(Workspace.trial(spark, data)).catch_up()


def stream_rating_drops(spark: SparkSession, data: DataSource) -> DataFrame:
    """Emit alerts for average ratings at least 0.05 below their peak over the preceding week."""
    return RatingDrops(Workspace.trial(spark, data)).catch_up()


def stream_capture_health(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the rate of failed and blocked fetches per storefront and hour."""
    return CaptureHealth(Workspace.trial(spark, data)).catch_up()


def stream_block_episodes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect periods in which a storefront repeatedly blocked the fetcher."""
    return BlockEpisodes(Workspace.trial(spark, data)).catch_up()
