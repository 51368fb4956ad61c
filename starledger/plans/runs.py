"""End-to-end jobs for the three run modes: ratings, reviews and combined."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.catalog import products
from starledger.operators.readings import (
    Run,
    history_rows,
    has_all_critical_pages,
    find_run_errors,
    review_rows,
    collect_run_pages,
)
from starledger.operators.requests import RunMode
from starledger.operators.snapshots import build_run_snapshots
from starledger.plans.intake import quarantine_catalog
from starledger.plans.workspace import Workspace
from starledger.schemas import STAR_COLUMNS
from starledger.session import run_concurrently
from starledger.sources.commits import RUN_LABEL
from starledger.sources.scratch import materialize


def run(
    workspace: Workspace,
    mode: RunMode,
    snapshot_date: date,
    page_depth: int | None = None,
) -> DataFrame:
    """Execute one run in the given mode and return its report. Ratings mode ignores ``page_depth``."""
    match RunMode(mode):
        case RunMode.RATINGS:
            return run_ratings(workspace, snapshot_date)
        case RunMode.REVIEWS:
            return run_reviews(workspace, snapshot_date, page_depth)
        case RunMode.COMBINED:
            return run_combined(workspace, snapshot_date, page_depth)


def run_ratings(workspace: Workspace, snapshot_date: date) -> DataFrame:
    """Append each product's rating counts per star to the history under a new ``run_seq``.

    Returns the new snapshots, with ``is_new`` flagging products that had no prior history.
    """
    catalog = workspace.inputs.filled_catalog()
    current_run, readings = _start_run(
        workspace, catalog, Run(RunMode.RATINGS, snapshot_date)
    )
    snapshots = _append_snapshots(workspace, catalog, readings, current_run)
    is_new = (F.col("since") == workspace.history.last_change()).alias("is_new")
    return snapshots.drop("average_float").join(
        workspace.history.names().select("merchandise", is_new), "merchandise"
    )


def run_reviews(
    workspace: Workspace, snapshot_date: date, page_depth: int
) -> DataFrame:
    """Replace the critical reviews of every product with no missing pages, and return the review table."""
    _, readings = _start_run(
        workspace,
        workspace.inputs.filled_catalog(),
        Run(RunMode.REVIEWS, snapshot_date, page_depth),
    )
    refresh_reviews(workspace, materialize(readings.filter(has_all_critical_pages())))
    return workspace.reviews.read()


def run_combined(
    workspace: Workspace, snapshot_date: date, page_depth: int
) -> DataFrame:
    """Append a snapshot and replace the critical reviews in a single pass over the review pages.

    Returns one row per product with its rating counts, a ``refreshed`` flag and post-run review statistics.
    """
    catalog = workspace.inputs.filled_catalog()
    current_run, readings = _start_run(
        workspace, catalog, Run(RunMode.COMBINED, snapshot_date, page_depth)
    )
    readings = materialize(readings)
    # Replacing reviews is idempotent but appending is not, so append last. A run that fails
    # between the two writes is retried with the same run_seq, which preserves the review backup.
    refresh_reviews(
        workspace, readings.filter(has_all_critical_pages()), _run_label(current_run)
    )
    snapshots = _append_snapshots(workspace, catalog, readings, current_run)

    reviews_by_product = workspace.reviews.read().groupBy("merchandise")
    review_counts = reviews_by_product.agg(
        F.count("*").alias("review_count"),
        F.max("review_date").alias("latest_review_date"),
    )
    return (
        snapshots.select(
            "merchandise",
            *STAR_COLUMNS,
            "total",
            F.col("average_float").alias("average"),
        )
        .join(
            readings.select("merchandise", has_all_critical_pages().alias("refreshed")),
            "merchandise",
        )
        .join(review_counts, "merchandise", "left")
        .fillna({"review_count": 0})
    )


def run_strict(
    workspace: Workspace,
    mode: RunMode,
    snapshot_date: date,
    page_depth: int | None = None,
) -> DataFrame:
    """Validate a run before writing it, and return its errors: missing pages and unparseable counts or dates.

    Errors are written to ``run_errors``. If there are any, nothing else is written.
    """
    current_run = Run(mode, snapshot_date, page_depth, workspace.history.next_run_seq())
    catalog = workspace.inputs.filled_catalog()
    readings = materialize(_read_pages(workspace, catalog, current_run))
    errors = workspace.publish(
        "run_errors", find_run_errors(readings, current_run, workspace.layout)
    )
    if errors.isEmpty():
        quarantine_catalog(workspace, catalog)
        if mode != RunMode.RATINGS:
            label = _run_label(current_run) if mode == RunMode.COMBINED else "rows"
            refresh_reviews(workspace, readings.filter(has_all_critical_pages()), label)
        if mode != RunMode.REVIEWS:
            _append_snapshots(workspace, catalog, readings, current_run)
    return errors


def refresh_reviews(
    workspace: Workspace, readings: DataFrame, label: str = "rows"
) -> None:
    """Replace the stored reviews of the products in ``readings``, which must have at most one row per product."""
    workspace.reviews.refresh(readings, review_rows(readings), label)


def _start_run(
    workspace: Workspace, catalog: DataFrame, requested_run: Run
) -> tuple[Run, DataFrame]:
    """Quarantine invalid catalog rows, assign ``run_seq`` and select the pages. Returns the run and its readings."""
    readings, run_seq, _ = run_concurrently(
        workspace.spark,
        lambda: _read_pages(workspace, catalog, requested_run),
        lambda: (
            None
            if requested_run.mode == RunMode.REVIEWS
            else workspace.history.next_run_seq()
        ),
        lambda: quarantine_catalog(workspace, catalog),
    )
    return replace(requested_run, run_seq=run_seq), readings.withColumn(
        "run_seq", F.lit(run_seq).cast("bigint")
    )


def _read_pages(
    workspace: Workspace, catalog: DataFrame, current_run: Run
) -> DataFrame:
    return collect_run_pages(
        products(catalog), workspace.inputs.captures(), [current_run], workspace.layout
    )


def _append_snapshots(
    workspace: Workspace, catalog: DataFrame, readings: DataFrame, current_run: Run
) -> DataFrame:
    return build_run_snapshots(
        workspace.history.append_run(
            history_rows(readings), products(catalog), current_run.run_seq
        )
    )


def _run_label(current_run: Run) -> str:
    return f"{RUN_LABEL}{current_run.run_seq}"
