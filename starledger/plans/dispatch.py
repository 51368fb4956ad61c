"""Process the queue of run requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starledger.functions.dates import snapshot_date_in
from starledger.operators.catalog import products
from starledger.operators.readings import (
    Run,
    history_rows,
    has_all_critical_pages,
    review_row_count,
    collect_run_pages,
)
from starledger.operators.requests import RunMode
from starledger.plans.intake import quarantine_catalog
from starledger.plans.runs import refresh_reviews
from starledger.plans.workspace import Workspace
from starledger.schemas import HISTORY_KEY, MAX_PAGE_DEPTH
from starledger.sources.scratch import materialize
from starledger.sources.versioned import VersionedTable

DONE = "done"
_JOURNAL_METRICS = ("history_rows", "products_refreshed", "review_rows")
_JOURNAL_SCHEMA = "run_seq bigint, outcome string, history_rows bigint, products_refreshed bigint, review_rows bigint"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome``: done, bad_mode or bad_depth. Input values are not trimmed."""
    mode = F.col("run_mode")
    depth = F.col("page_depth")
    outcome = (
        F.when(
            mode.isNull()
            | ~mode.isin([str(valid_mode.value) for valid_mode in RunMode]),
            "bad_mode",
        )
        .when(
            (mode == str(RunMode.RATINGS.value))
            | depth.rlike(rf"\A0*[1-{MAX_PAGE_DEPTH}]\z"),
            DONE,
        )
        .otherwise("bad_depth")
    )
    return requests.withColumn("outcome", outcome)


def dispatch(workspace: Workspace, requests_per_pass: int = 32) -> DataFrame:
    """Execute the valid requests in ``run_seq`` order and return the journal of all requests so far.

    A request is complete once it is recorded in ``run_journal``, so an interrupted job resumes from the
    first pending request. Consecutive requests are batched into one scan of the pages and one write per
    table. The result matches running them sequentially: their history rows have distinct ``run_seq``
    values, and only the latest review refresh of each product is kept.
    """
    catalog = workspace.inputs.filled_catalog()
    journal = VersionedTable(
        workspace.spark, workspace.path("run_journal"), _JOURNAL_SCHEMA
    )
    pending = validate_requests(workspace.inputs.run_requests()).join(
        journal.read(), "run_seq", "left_anti"
    )
    # Safe to collect: requests are entered manually, so the queue does not grow with the data.
    queue = sorted(pending.collect(), key=lambda request: request.run_seq)
    if any(request.outcome == DONE for request in queue):
        quarantine_catalog(workspace, catalog)

    for start in range(0, len(queue), requests_per_pass):
        batch = queue[start : start + requests_per_pass]
        runs = [
            _request_to_run(request) for request in batch if request.outcome == DONE
        ]
        entries = pending.filter(
            F.col("run_seq").isin([request.run_seq for request in batch])
        )
        entries = entries.select(
            "run_seq", "outcome", *(F.lit(0).alias(name) for name in _JOURNAL_METRICS)
        )
        for metrics in _execute_runs(workspace, products(catalog), runs):
            entries = entries.unionByName(metrics, allowMissingColumns=True)
        metric_sums = [F.sum(name).alias(name) for name in _JOURNAL_METRICS]
        journal.append(
            entries.groupBy("run_seq").agg(
                F.max("outcome").alias("outcome"), *metric_sums
            )
        )
    return journal.read()


def _request_to_run(request: Row) -> Run:
    mode = RunMode(int(request.run_mode))
    page_depth = (
        None if mode == RunMode.RATINGS else int(request.page_depth.lstrip("0"))
    )
    return Run(mode, request.snapshot_date, page_depth, request.run_seq)


def _execute_runs(
    workspace: Workspace, catalog_products: DataFrame, runs: Sequence[Run]
) -> list[DataFrame]:
    """Write the runs' results and return DataFrames of journal metrics to be summed per ``run_seq``."""
    if not runs:
        return []
    run_pages = materialize(
        collect_run_pages(
            catalog_products, workspace.inputs.captures(), runs, workspace.layout
        )
    )
    modes = {run.mode for run in runs}
    metrics = []

    if modes != {RunMode.REVIEWS}:
        # A retried batch reuses the same label, so rows written by its first attempt are still counted.
        label = f"requests-from-{runs[0].run_seq}"
        run_filter = F.col("run_seq").isin([run.run_seq for run in runs])
        date_filter = snapshot_date_in(run.snapshot_date for run in runs)
        existing_keys = (
            workspace.history.read()
            .filter(run_filter & date_filter)
            .select(*HISTORY_KEY)
            .distinct()
        )
        workspace.history.append(
            history_rows(run_pages).join(existing_keys, HISTORY_KEY, "left_anti"), label
        )
        appended_rows = workspace.history.read_written(label).filter(run_filter)
        metrics.append(
            appended_rows.groupBy("run_seq").agg(F.count("*").alias("history_rows"))
        )

    if modes != {RunMode.RATINGS}:
        refreshes = run_pages.filter(has_all_critical_pages())
        latest = F.max_by(F.struct("page_depth", "pages"), "run_seq").alias("last")
        refresh_reviews(
            workspace,
            refreshes.groupBy("merchandise")
            .agg(latest)
            .select("merchandise", "last.*"),
        )
        metrics.append(
            refreshes.groupBy("run_seq").agg(
                F.count("*").alias("products_refreshed"),
                F.sum(review_row_count()).alias("review_rows"),
            )
        )
    return metrics
