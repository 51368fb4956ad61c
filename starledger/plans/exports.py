"""Jobs that write reports and derived tables without modifying the history or review tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.captures import find_unusable_requests
from starledger.analytics.history import forward_fill_counts, build_validity_periods
from starledger.operators.reviews import (
    filter_below_four_stars,
    with_row_numbers,
    range_bucket,
)
from starledger.operators.sheets import (
    is_imported,
    rating_sheets,
    explode_sheet_lines,
    pivot_sheets_by_date,
)
from starledger.operators.workbook import (
    FORMULA_PATTERN,
    append_runs_to_sheets,
    explode_sheet_rows,
)
from starledger.plans.workspace import Workspace
from starledger.sources.delimited import (
    sort_by_file_order,
    read_delimited,
    write_delimited,
)
from starledger.sources.scratch import materialize
from starledger.sources.spreadsheet import write_workbooks

# Maps each review sheet header to its source column.
REVIEW_SHEET_HEADERS = {
    "merchandise": "merchandise",
    "DATE": "review_date",
    "CUSTOMER": "customer",
    "RATING": "rating",
    "COMMENT": "comment",
    "OVERALL": "overall",
}
_REVIEW_SHEET_SCHEMA = "merchandise string, DATE string, CUSTOMER string, RATING int, COMMENT string, OVERALL string"


def export_rating_report(workspace: Workspace, delimited: bool = True) -> DataFrame:
    """Write every product's rating sheet to ``rating_report``, with one column per date, oldest first.

    If ``delimited`` is set, also write a sorted copy to ``rating_report_csv``. Returns the same lines with
    each product's own labels and cells as arrays.
    """
    sheets = materialize(rating_sheets(workspace.products(), workspace.history.read()))
    pivoted = workspace.publish("rating_report", pivot_sheets_by_date(sheets))
    if delimited:
        keys = pivoted.columns[:3]
        labels = pivoted.columns[3:]
        decimal_strings = (
            F.col(label).cast("decimal(38,3)").cast("string") for label in labels
        )
        formatted = (
            F.regexp_replace(value, r"\.?0{1,3}$", "").alias(label)
            for value, label in zip(decimal_strings, labels)
        )
        ordered = pivoted.orderBy("merchandise", "line").select(*keys, *formatted)
        workspace.publish_files(
            "rating_report_csv", lambda path: write_delimited(ordered, path)
        )
    return explode_sheet_lines(sheets)


def export_workbook(workspace: Workspace) -> DataFrame:
    """Overwrite ``rating_workbook`` with .xlsx workbooks holding the legacy sheets plus one column per stored run.

    Each value and formula is written at its own cell address. The files under ``index`` map each product
    and ``sheet_no`` to a workbook ``file`` and ``tab``. Returns the sheet rows.
    """
    history = workspace.history.read().filter(~is_imported())
    sheets = materialize(
        append_runs_to_sheets(workspace.inputs.sheets(), history, workspace.products())
    )
    workspace.publish_files(
        "rating_workbook",
        partial(write_workbooks, sheets, ["merchandise", "sheet_no"], FORMULA_PATTERN),
    )
    return explode_sheet_rows(sheets)


def export_review_report(workspace: Workspace) -> DataFrame:
    """Overwrite the ``review_report`` CSV files with every product's critical reviews in request order.

    Rows are globally sorted across the numbered files, and ``read_review_report`` reads them back in that
    order. A product with many reviews may span consecutive files, so no single task has to write all of it.
    The numbered rows are also written to ``review_lines`` and returned.
    """
    numbered = with_row_numbers(filter_below_four_stars(workspace.reviews.read()))
    review_date = F.date_format("review_date", "yyyy-MM-dd").alias("review_date")
    columns = [
        "merchandise",
        "row_no",
        review_date,
        "customer",
        "rating",
        "comment",
        "overall",
    ]
    lines = workspace.publish("review_lines", numbered.select(*columns))
    partitioned = lines.repartitionByRange("merchandise", range_bucket("row_no"))
    ordered = partitioned.sortWithinPartitions("merchandise", "row_no")
    sheet = ordered.select(
        *(
            F.col(column).alias(header)
            for header, column in REVIEW_SHEET_HEADERS.items()
        )
    )
    workspace.publish_files("review_report", lambda path: write_delimited(sheet, path))
    return lines


def read_review_report(workspace: Workspace) -> DataFrame:
    """Read the latest review export, keeping each product's rows contiguous and ordered across files."""
    return sort_by_file_order(
        read_delimited(
            workspace.spark, workspace.files_of("review_report"), _REVIEW_SHEET_SCHEMA
        )
    )


def list_refetches(workspace: Workspace, snapshot_date: date) -> DataFrame:
    """Write the URLs that the fetcher must retry for ``snapshot_date`` to ``refetch_requests``."""
    unusable = find_unusable_requests(
        workspace.products(),
        workspace.inputs.captures(),
        snapshot_date,
        workspace.layout,
    )
    return workspace.publish("refetch_requests", unusable)


def compact_history(workspace: Workspace) -> DataFrame:
    """Write the periods during which each product's counts were unchanged to ``rating_periods``."""
    return workspace.publish(
        "rating_periods", build_validity_periods(workspace.history.read())
    )


def repair_history(workspace: Workspace) -> DataFrame:
    """Write a full copy of the history with forward-filled counts to ``repaired_history`` and list the repairs."""
    repaired = workspace.publish(
        "repaired_history", forward_fill_counts(workspace.history.read())
    )
    repaired_count = F.when(F.col("source_date").isNotNull(), F.col("rating_count"))
    return repaired.filter(~F.col("is_good")).select(
        "merchandise",
        "snapshot_date",
        "run_seq",
        "star",
        "status",
        F.col("stored_count").alias("rating_count"),
        repaired_count.alias("repaired_count"),
        "source_date",
        F.coalesce(
            (F.col("stored_count") == 0) & (repaired_count > 0), F.lit(False)
        ).alias("false_zero"),
    )
