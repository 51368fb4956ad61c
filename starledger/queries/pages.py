"""Queries over the captured pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import captures, coverage
from starledger.operators import pages, reviews
from starledger.operators.catalog import products
from starledger.operators.readings import (
    Run,
    has_all_critical_pages,
    review_rows,
    collect_run_pages,
)
from starledger.operators.requests import RunMode
from starledger.queries import RUN_DATE
from starledger.sources.inputs import DataSource, InputTables
from starledger.sources.scratch import materialize


def extract_star_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the rating count from each capture, distinguishing parsed values from defaults and failures."""
    return pages.extract_capture_counts(InputTables.of(spark, data).captures())


def extract_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract all reviews from the captured review pages."""
    return pages.extract_capture_reviews(InputTables.of(spark, data).captures())


def extract_page_fields(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract each page's raw fields, from which counts and reviews can be recomputed."""
    return pages.extract_capture_fields(InputTables.of(spark, data).captures())


def selector_drift(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count selector failures per storefront and day, as an early warning of markup changes."""
    return captures.count_selector_failures(InputTables.of(spark, data).captures())


def orphan_captures(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find stored pages that no current product would request, and report their storage size."""
    tables = InputTables.of(spark, data)
    return captures.find_orphan_urls(products(tables.catalog()), tables.captures())


def retry_yield(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the pages that recovered or regressed on a fetch retry, per storefront and day."""
    return captures.summarize_retry_outcomes(InputTables.of(spark, data).captures())


def mode_count_agreement(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare the counts from ratings mode and combined mode, per storefront and day."""
    return captures.compare_mode_counts(InputTables.of(spark, data).captures())


def review_coverage(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare a run's critical reviews with the site's totals, counting those beyond the page limit or missing."""
    tables = InputTables.of(spark, data)
    return coverage.review_coverage(
        products(tables.catalog()), tables.captures(), run_date
    )


def review_changes(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Preview a refresh by listing the critical reviews added, removed or edited relative to the stored ones."""
    tables = InputTables.of(spark, data)
    readings = collect_run_pages(
        products(tables.catalog()),
        tables.captures(),
        [Run(RunMode.REVIEWS, run_date, page_depth)],
    )
    complete_readings = materialize(readings.filter(has_all_critical_pages()))
    return reviews.review_changes(
        tables.reviews(), complete_readings, review_rows(complete_readings)
    )
