"""Queries over the stored critical reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import complaints, reviewers, reviews
from starledger.models.effects import compute_adjusted_ratings
from starledger.models.neighbours import find_similar_products
from starledger.models.severity import predict_ratings
from starledger.models.suspicion import compute_suspicion_scores
from starledger.models.topics import compute_topic_mix
from starledger.sources.inputs import DataSource, InputTables

STANDING_SEARCHES = ("battery charge", "leaks water", "refund warranty seller")


def page_depth_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report how many reviews each page depth covers per product, and how far back they date."""
    return reviews.compute_page_depth_coverage(InputTables.of(spark, data).reviews())


def pagination_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find pagination errors in the stored reviews: duplicates, incomplete pages and out-of-order dates."""
    return reviews.find_pagination_errors(InputTables.of(spark, data).reviews())


def critical_reviews_monthly(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each product's critical reviews by month and star, with a month-over-month comparison."""
    return reviews.count_monthly_reviews(InputTables.of(spark, data).reviews())


def latest_critical_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five latest critical reviews for each product."""
    return reviews.get_latest_reviews(InputTables.of(spark, data).reviews())


def complaint_terms(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ten most distinctive terms in each product's complaints."""
    return complaints.find_distinctive_terms(InputTables.of(spark, data).reviews())


def emerging_complaints(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find words whose frequency rose sharply in the last four weeks."""
    return complaints.find_trending_words(InputTables.of(spark, data).reviews())


def review_search(
    spark: SparkSession, data: DataSource, searches: Sequence[str] = STANDING_SEARCHES
) -> DataFrame:
    """Return the top twenty matches for each keyword search."""
    return complaints.search(InputTables.of(spark, data).reviews(), searches)


def safety_mentions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find products whose reviews mention a word from the safety watch list."""
    return complaints.find_watch_word_mentions(InputTables.of(spark, data).reviews())


def approx_frequent_phrases(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the most frequent trigrams for each star rating, with approximate counts."""
    return complaints.find_frequent_trigrams(InputTables.of(spark, data).reviews())


def reviewer_profiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build profiles of reviewers who left critical reviews on several products."""
    return reviewers.build_reviewer_profiles(InputTables.of(spark, data).reviews())


def approx_reviewer_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate monthly and cumulative distinct reviewer counts."""
    return reviewers.estimate_monthly_reach(InputTables.of(spark, data).reviews())


def review_campaigns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find long review texts posted under at least three reviewer names."""
    return reviewers.find_review_campaigns(InputTables.of(spark, data).reviews())


def co_reviewed_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find product pairs with at least two critical reviewers in common."""
    return reviewers.find_co_reviewed_products(InputTables.of(spark, data).reviews())


def reviewer_rings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find groups of reviewers who repeatedly give one star to the same products within days of each other."""
    return reviewers.find_reviewer_rings(InputTables.of(spark, data).reviews())


def product_families(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group product names that are aliases or variants of the same product."""
    tables = InputTables.of(spark, data)
    return reviewers.group_product_families(tables.catalog(), tables.reviews())


def similar_complaints(spark: SparkSession, data: DataSource) -> DataFrame:
    """For each product, find the five other products with the most similar complaints."""
    return find_similar_products(InputTables.of(spark, data).reviews())


def reviewer_adjusted_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score the severity of each product's reviews, adjusted for reviewer bias."""
    return compute_adjusted_ratings(InputTables.of(spark, data).reviews())


def review_star_model(
    spark: SparkSession, data: DataSource, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the star ratings of newer reviews from their text, training on reviews before ``learn_before``."""
    return predict_ratings(InputTables.of(spark, data).reviews(), learn_before)


def complaint_topics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit an unsupervised topic model to the reviews and return each product's topic distribution."""
    return compute_topic_mix(InputTables.of(spark, data).reviews())


def suspicious_review_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score how likely each review is to be fake, based on its text, timing, author and the product's ratings."""
    tables = InputTables.of(spark, data)
    return compute_suspicion_scores(tables.reviews(), tables.history())
