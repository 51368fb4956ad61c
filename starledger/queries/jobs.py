"""The tracker's jobs: ingestion, the three run modes, recovery and exports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.requests import RunMode
from starledger.plans import (
    archive,
    backups,
    dispatch,
    exports,
    intake,
    migration,
    page_archive,
    recovery,
    retention,
    runs,
    targeting,
)
from starledger.plans.workspace import Workspace
from starledger.queries import PREVIOUS_REFRESH, RUN_DATE
from starledger.schemas import REVIEW_POSITION_KEY
from starledger.sources.inputs import DataSource


def catalog_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each distinct catalog row with its validation result, and write valid and invalid rows separately."""
    return intake.load_catalog(Workspace.trial(spark, data))


def product_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Classify products as new, known or retired, and create an empty row per star for each new one."""
    return intake.reconcile_products(Workspace.trial(spark, data))


def request_grid(
    spark: SparkSession, data: DataSource, page_depth: int = 3
) -> DataFrame:
    """List the URLs to fetch for each product and run mode."""
    return intake.list_requests(Workspace.trial(spark, data), page_depth)


def capture_ingest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate raw fetches to one stored page per URL and date, and report which fetch was kept."""
    return intake.ingest_captures(Workspace.trial(spark, data))


def rating_sheet_import(spark: SparkSession, data: DataSource) -> DataFrame:
    """Unpivot the legacy workbook's wide sheets into long-format history rows."""
    history_rows = intake.import_workbook(Workspace.trial(spark, data))
    return history_rows.select(
        "merchandise", "run_seq", "star", "snapshot_date", "rating_count", "status"
    )


def sheet_history_merge(spark: SparkSession, data: DataSource) -> DataFrame:
    """Merge workbook and history counts into one daily table and flag conflicts."""
    return intake.merge_workbook(Workspace.trial(spark, data))


def workbook_migration(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Combine the legacy workbook, stored runs and a new ratings run into one history, and return its snapshots."""
    return migration.migrate(Workspace.trial(spark, data), run_date)


def page_store_compaction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Keep only the pages whose counts or reviews changed, with the dates each one is valid for."""
    return page_archive.compact_pages(Workspace.trial(spark, data))


def storage_retention(
    spark: SparkSession, data: DataSource, keep_dates: int = 2
) -> DataFrame:
    """Report each ingested page's retention status: recent, kept as its URL's last good capture, or expired."""
    return retention.retain_pages(Workspace.trial(spark, data), keep_dates)


def ratings_run(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Run ratings mode: append every product's star counts to the history, and report totals and averages."""
    return runs.run_ratings(Workspace.trial(spark, data), run_date)


def reviews_run(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Run reviews mode: refresh every product with no missing pages, and return the review table."""
    reviews = runs.run_reviews(Workspace.trial(spark, data), run_date, page_depth)
    return reviews.select(
        *REVIEW_POSITION_KEY,
        "review_date",
        "customer",
        "comment",
        "overall",
        "status",
        "refreshed"
    )


def targeted_review_refresh(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    previous_refresh: date = PREVIOUS_REFRESH,
    page_depth: int = 5,
) -> DataFrame:
    """Refresh only products whose critical counts changed or are unknown, and report a reason for every product."""
    return targeting.refresh_due_products(
        Workspace.trial(spark, data), run_date, previous_refresh, page_depth
    )


def combined_run(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 2,
) -> DataFrame:
    """Run combined mode: append a snapshot and refresh reviews from the same pages, then summarize per product."""
    return runs.run_combined(Workspace.trial(spark, data), run_date, page_depth)


def strict_run(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Run combined mode with strict validation, and return the errors that blocked the write (empty on success)."""
    return runs.run_strict(
        Workspace.trial(spark, data), RunMode.COMBINED, run_date, page_depth
    )


def run_dispatch(spark: SparkSession, data: DataSource) -> DataFrame:
    """Validate the requested runs, execute the valid ones in order, and report each outcome."""
    return dispatch.dispatch(Workspace.trial(spark, data))


def ratings_run_resume(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resume the history's last run after an interruption, and return all its rows."""
    run_rows = recovery.resume_ratings(Workspace.trial(spark, data))
    return run_rows.select(
        "merchandise",
        "star",
        "snapshot_date",
        "run_seq",
        "rating_count",
        "status",
        "added",
    )


def run_rollback(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the three modes on consecutive days, expire old versions and roll back the last run.

    Returns a per-product summary of both tables before (``latest``) and after (``restored``) the rollback.
    """
    workspace = Workspace.trial(spark, data)

    def summarize_state(state: str) -> DataFrame:
        summary = backups.summarize_tables(
            workspace.history.read(), workspace.reviews.read()
        )
        return summary.select(F.lit(state).alias("state"), "*")

    runs.run_reviews(workspace, run_date - timedelta(2), page_depth=2)
    runs.run_ratings(workspace, run_date - timedelta(1))
    runs.run_combined(workspace, run_date, page_depth=5)
    backups.expire_versions(workspace)
    latest_summary = summarize_state("latest")
    backups.restore_backups(workspace)
    return latest_summary.union(summarize_state("restored"))


def ratings_backfill(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the rows that backfill gaps in the history, using captured pages from all dates."""
    return recovery.backfill_ratings(Workspace.trial(spark, data)).drop("run_seq")


def review_archive_upsert(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert all stored and captured critical reviews into the archive, and return the archive."""
    return archive.archive_reviews(Workspace.trial(spark, data))


def rating_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build each product's rating sheet: counts per star, total and average for every run date."""
    return exports.export_rating_report(Workspace.trial(spark, data), delimited=False)


def rating_workbook_export(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extend the legacy workbook's sheets with a column and formulas per stored run, and export them as .xlsx."""
    return exports.export_workbook(Workspace.trial(spark, data))


def review_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build each product's review sheet in page request order, and export it as CSV."""
    return exports.export_review_report(Workspace.trial(spark, data))


def refetch_requests(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """List the URLs to refetch, with the reason for each."""
    return exports.list_refetches(Workspace.trial(spark, data), run_date)


def history_compaction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compact the history into intervals in which a product's counts did not change."""
    return exports.compact_history(Workspace.trial(spark, data))


def history_repair(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return failed and defaulted counts, forward-filled with the last valid value."""
    return exports.repair_history(Workspace.trial(spark, data))
