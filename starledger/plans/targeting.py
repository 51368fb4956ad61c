"""Incremental review refresh for products whose critical rating counts have changed.

Rating counts cost one fetch per star, while a product's reviews cost up to fifteen, so counts are checked first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.layout import DEFAULT_LAYOUT, Request, SiteLayout
from starledger.operators.pages import matches_request
from starledger.operators.readings import (
    Run,
    history_rows,
    has_all_critical_pages,
    collect_run_pages,
)
from starledger.operators.requests import (
    RunMode,
    validate_page_depth,
    build_request_grid,
)
from starledger.operators.snapshots import get_latest_per_group, build_run_histograms
from starledger.plans.runs import refresh_reviews
from starledger.plans.workspace import Workspace
from starledger.schemas import CRITICAL_STARS, REVIEW_POSITION_KEY, STAR_COLUMNS
from starledger.sources.scratch import materialize

STEADY = "steady"
_CRITICAL_COLUMNS = STAR_COLUMNS[: len(CRITICAL_STARS)]


def refresh_due_products(
    workspace: Workspace, snapshot_date: date, previous_refresh: date, page_depth: int
) -> DataFrame:
    """Refresh reviews for products whose one- to three-star counts have changed or cannot be compared.

    Only their review pages are parsed, and only their buckets of the review table are rewritten. As in any
    refresh, a product with a missing page keeps its existing reviews. Returns one row per product with its
    ``reason``, a ``refreshed`` flag, distinct row counts before and after, and the latest review date.
    Names that have reviews but are not tracked products are included with the reason ``untracked``.
    """
    current_run = Run(RunMode.REVIEWS, snapshot_date, page_depth)
    reasons = _materialize_refresh_reasons(workspace, snapshot_date, previous_refresh)
    reviews_before = workspace.reviews.read()
    readings = collect_run_pages(
        _filter_due_for_refresh(reasons),
        workspace.inputs.captures(),
        [current_run],
        workspace.layout,
    )
    complete_readings = materialize(readings.filter(has_all_critical_pages()))
    refresh_reviews(workspace, complete_readings)
    return _build_refresh_report(
        reasons, complete_readings, reviews_before, workspace.reviews.read()
    )


def list_due_requests(
    workspace: Workspace, snapshot_date: date, previous_refresh: date, page_depth: int
) -> DataFrame:
    """Write the review URLs of products due for a refresh to ``due_requests``. Capture the rating pages first."""
    validate_page_depth(page_depth)
    due_products = _filter_due_for_refresh(
        _materialize_refresh_reasons(workspace, snapshot_date, previous_refresh)
    )
    return workspace.publish(
        "due_requests",
        build_request_grid(due_products, RunMode.REVIEWS, page_depth, workspace.layout),
    )


def compute_refresh_reasons(
    products: DataFrame,
    captures: DataFrame,
    history: DataFrame,
    snapshot_date: date,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compare each product's critical rating counts on ``snapshot_date`` with its latest counts in the history.

    Returns each product with its ``stem`` and the first ``reason`` that applies: ``no_baseline`` (no run has
    all three counts), ``unread`` (a current count is unavailable), ``moved`` (changed) or ``steady`` (unchanged).
    """
    rating_pages = captures.filter(
        matches_request(
            F.col("url"), [Request(star) for star in CRITICAL_STARS], layout
        )
    )
    readings = collect_run_pages(
        products, rating_pages, [Run(RunMode.RATINGS, snapshot_date)], layout
    )
    baselines = build_run_histograms(
        history.filter(F.col("star").isin(*CRITICAL_STARS))
    ).dropna(subset=_CRITICAL_COLUMNS)

    def select_critical_counts(histograms: DataFrame, alias: str) -> DataFrame:
        return histograms.select(
            "merchandise", F.array(*_CRITICAL_COLUMNS).alias(alias)
        )

    old_counts = F.col("old")
    new_counts = F.col("new")
    reason = (
        F.when(old_counts.isNull(), "no_baseline")
        .when(F.exists(new_counts, lambda count: count.isNull()), "unread")
        .when(new_counts != old_counts, "moved")
        .otherwise(STEADY)
    )
    return (
        products.join(
            select_critical_counts(build_run_histograms(history_rows(readings)), "new"),
            "merchandise",
        )
        .join(
            select_critical_counts(get_latest_per_group(baselines), "old"),
            "merchandise",
            "left",
        )
        .select("merchandise", "stem", reason.alias("reason"))
    )


def _materialize_refresh_reasons(
    workspace: Workspace, snapshot_date: date, previous_refresh: date
) -> DataFrame:
    if previous_refresh > snapshot_date:
        raise ValueError(
            f"the previous refresh, {previous_refresh}, lies after the run date {snapshot_date}"
        )
    history = workspace.history.read().filter(
        F.col("snapshot_date") <= date_literal(previous_refresh)
    )
    captures = workspace.inputs.captures()
    return materialize(
        compute_refresh_reasons(
            workspace.products(), captures, history, snapshot_date, workspace.layout
        )
    )


def _filter_due_for_refresh(reasons: DataFrame) -> DataFrame:
    return reasons.filter(F.col("reason") != STEADY)


def _build_refresh_report(
    reasons: DataFrame,
    refreshed_products: DataFrame,
    reviews_before: DataFrame,
    reviews_after: DataFrame,
) -> DataFrame:
    combined = reasons.select("merchandise", "reason")
    for df in (
        refreshed_products.select("merchandise", F.lit(True).alias("refreshed")),
        reviews_before.select(*REVIEW_POSITION_KEY)
        .distinct()
        .select("merchandise", F.lit(True).alias("old_row")),
        reviews_after.select(
            "merchandise", "review_date", F.lit(True).alias("new_row")
        ),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("merchandise").agg(
        F.coalesce(F.max("reason"), F.lit("untracked")).alias("reason"),
        (F.count("refreshed") > 0).alias("refreshed"),
        F.count("old_row").alias("rows_before"),
        F.count("new_row").alias("rows_after"),
        F.max("review_date").alias("latest_review_date"),
    )
