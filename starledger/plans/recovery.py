"""Recover missing rating history from captured pages whose counts were never stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import (
    date_literal,
    collect_snapshot_dates,
    snapshot_date_in,
)
from starledger.operators.pages import collect_listing_pages, get_requested_dates
from starledger.operators.readings import Run, history_rows, collect_run_pages
from starledger.operators.requests import RunMode, get_requests
from starledger.operators.sheets import is_imported
from starledger.operators.skew import join_salted
from starledger.operators.snapshots import DAY_KEY, build_run_histograms
from starledger.plans.workspace import Workspace
from starledger.schemas import HISTORY_KEY, SNAPSHOT_KEY, STAR_COLUMNS
from starledger.sources.scratch import materialize

_BACKFILL_LABEL = "backfill"


def resume_ratings(workspace: Workspace) -> DataFrame:
    """Resume the latest run in the history by appending its missing rows. Existing rows are not modified.

    Returns all rows of that run, with the new ones flagged as ``added``.
    """
    history = workspace.history
    runs = history.read().filter(~is_imported()).select("snapshot_date", "run_seq")
    latest = runs.orderBy(F.desc("snapshot_date"), F.desc("run_seq")).first()
    if latest is None:
        return history.read().limit(0).withColumn("added", F.lit(False))

    run = Run(RunMode.RATINGS, latest.snapshot_date, run_seq=latest.run_seq)
    run_filter = snapshot_date_in([run.snapshot_date]) & (
        F.col("run_seq") == run.run_seq
    )
    existing = history.read().filter(run_filter).distinct()
    run_pages = collect_run_pages(
        workspace.products(), workspace.inputs.captures(), [run], workspace.layout
    )
    added = history.append(
        history_rows(run_pages).join(existing, HISTORY_KEY, "left_anti"),
        f"resume-{run.run_seq}",
    )
    return existing.withColumn("added", F.lit(False)).unionByName(
        added.withColumn("added", F.lit(True))
    )


def backfill_ratings(workspace: Workspace) -> DataFrame:
    """Append a snapshot for each product and capture date that has pages but no run with all five counts.

    All dates are backfilled in one pass, each under a new ``run_seq``. Returns the appended rows. A
    snapshot that remains incomplete is appended again only if late-arriving pages have changed it. Gaps
    are detected from URLs and dates, so only the pages needed to fill them are parsed.
    """
    history = workspace.history
    captures = workspace.inputs.captures()
    first_date = date_literal(captures.select(F.min("snapshot_date")).first()[0])
    date_filter = F.col("snapshot_date") >= first_date

    complete_keys = (
        build_run_histograms(history.read().filter(date_filter))
        .dropna(subset=STAR_COLUMNS)
        .select(*DAY_KEY)
        .distinct()
    )
    requests = get_requests(RunMode.RATINGS)
    layout = workspace.layout
    attempted = join_salted(
        workspace.products(), get_requested_dates(captures, requests, layout), ["stem"]
    )
    gaps = materialize(
        attempted.join(complete_keys, DAY_KEY, "left_anti").select(*DAY_KEY, "stem")
    )
    gap_captures = captures.filter(snapshot_date_in(collect_snapshot_dates(gaps)))
    listing_pages = collect_listing_pages(
        gap_captures,
        requests,
        ["count_hook"],
        layout,
        only=gaps.select("stem", "snapshot_date"),
    )
    gap_pages = join_salted(gaps, listing_pages, ["stem", "snapshot_date"])
    run_seq = (
        F.datediff("snapshot_date", first_date).cast("bigint") + history.next_run_seq()
    )
    new_rows = history_rows(
        gap_pages.withColumns(
            {"run_mode": F.lit(int(RunMode.RATINGS)), "run_seq": run_seq}
        )
    )
    if history.has(_BACKFILL_LABEL):
        new_rows = _filter_changed_snapshots(
            materialize(new_rows),
            history.read_written(_BACKFILL_LABEL).filter(date_filter),
        )
    return history.append(new_rows, _BACKFILL_LABEL)


def _filter_changed_snapshots(
    new_rows: DataFrame, previous_rows: DataFrame
) -> DataFrame:
    """Return the snapshots in ``new_rows`` that differ from the latest previous one for the same product and date."""
    latest_runs = previous_rows.groupBy(*DAY_KEY).agg(F.max("run_seq").alias("run_seq"))
    compare_columns = [*DAY_KEY, "star", "rating_count", "status"]
    changed_rows = new_rows.select(*compare_columns).subtract(
        previous_rows.join(latest_runs, SNAPSHOT_KEY).select(*compare_columns)
    )
    return new_rows.join(changed_rows, DAY_KEY, "left_semi")
