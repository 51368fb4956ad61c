"""Migrate from the legacy workbook to a single continuous rating history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.sheets import assign_imported_run_seq, is_imported
from starledger.operators.snapshots import (
    with_run_numbers,
    build_run_histograms,
    with_averages,
)
from starledger.plans.exports import export_rating_report
from starledger.plans.intake import import_workbook
from starledger.plans.runs import run_ratings
from starledger.plans.workspace import Workspace
from starledger.schemas import HISTORY_KEY, STAR_COLUMNS


def adopt_workbook(workspace: Workspace) -> DataFrame:
    """Append the legacy workbook's counts to the rating history, making them available to runs and reports.

    Returns the appended rows; a repeated import adds none. The sheet rows are also written to ``sheet_history``.
    """
    history = workspace.history
    imported = assign_imported_run_seq(import_workbook(workspace))
    new_rows = imported.join(
        history.read().filter(is_imported()), HISTORY_KEY, "left_anti"
    ).select(*imported.columns)
    return new_rows if new_rows.isEmpty() else history.append(new_rows, "workbook")


def migrate(workspace: Workspace, snapshot_date: date) -> DataFrame:
    """Import the workbook, append a ratings run, and write the rating report for both legacy and new dates.

    Returns every snapshot, numbered per product, with its ``source``: sheet, history or run.
    """
    adopt_workbook(workspace)
    new_run_seq = workspace.history.next_run_seq()
    run_ratings(workspace, snapshot_date)
    export_rating_report(workspace)

    source = (
        F.when(is_imported(), "sheet")
        .when(F.col("run_seq") == new_run_seq, "run")
        .otherwise("history")
    )
    snapshots = with_averages(
        with_run_numbers(build_run_histograms(workspace.history.read()))
    )
    return snapshots.select(
        "merchandise",
        "run_no",
        "snapshot_date",
        source.alias("source"),
        *STAR_COLUMNS,
        "total",
        "average"
    )
