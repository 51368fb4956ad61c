"""Ingestion jobs for the catalog, the fetcher's request lists and captures, and the legacy workbook."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.functions.dates import collect_snapshot_dates
from starledger.operators.catalog import (
    ACCEPTED,
    classify_catalog_rows,
    find_new_products,
    reconcile,
    star_frames,
)
from starledger.operators.pages import (
    PAGE_KEY,
    RECENCY_COLUMNS,
    latest_capture_value,
    build_page_index,
    winning_captures,
    with_page_metadata,
)
from starledger.operators.requests import RunMode, build_request_grid
from starledger.operators.sheets import import_sheets, merge_with_history
from starledger.plans.workspace import Workspace
from starledger.schemas import CAPTURES_SCHEMA, RATING_HISTORY_SCHEMA
from starledger.sources.places import row_id_column, ensure_row_ids, rows_at
from starledger.sources.scratch import materialize
from starledger.sources.versioned import UpsertTable, VersionedTable


def quarantine_catalog(workspace: Workspace, catalog: DataFrame) -> DataFrame:
    """Write the rejected catalog rows, with their ``verdict``, to ``catalog_quarantine``."""
    return workspace.publish(
        "catalog_quarantine",
        classify_catalog_rows(catalog).filter(F.col("verdict") != ACCEPTED),
    )


def load_catalog(workspace: Workspace) -> DataFrame:
    """Split the catalog into the ``products`` and ``catalog_quarantine`` tables and return their union."""
    catalog = workspace.inputs.filled_catalog()
    accepted = workspace.publish(
        "products", classify_catalog_rows(catalog).filter(F.col("verdict") == ACCEPTED)
    )
    return accepted.unionByName(quarantine_catalog(workspace, catalog))


def reconcile_products(workspace: Workspace) -> DataFrame:
    """Write each product's state to ``product_states``, and five empty rows per new product to ``star_frames``."""
    reconciled = reconcile(
        workspace.inputs.catalog(), workspace.history.read(), workspace.reviews.read()
    )
    states = workspace.publish("product_states", reconciled)
    workspace.publish(
        "star_frames", star_frames(states.filter(F.col("state") == "new"))
    )
    return states


def list_new_products(workspace: Workspace) -> DataFrame:
    """Return the catalog rows with no rating history yet, based on the history's list of product names."""
    return find_new_products(workspace.inputs.catalog(), workspace.history.names())


def list_requests(workspace: Workspace, page_depth: int) -> DataFrame:
    """Write the URLs to capture, for every product in all three run modes, to ``requests``."""
    products = workspace.products()
    grids = [
        build_request_grid(products, mode, page_depth, workspace.layout)
        for mode in RunMode
    ]
    return workspace.publish("requests", reduce(DataFrame.unionByName, grids))


def page_store(workspace: Workspace) -> UpsertTable:
    """Return the date-partitioned table of one page per URL and date. Runs can read its unmerged rows as captures."""
    schema = (
        StructType(list(CAPTURES_SCHEMA))
        .add("html_bytes", "long")
        .add("usable", "boolean")
    )
    return UpsertTable(
        workspace.spark,
        workspace.path("pages"),
        schema,
        winning_captures,
        "snapshot_date",
    )


def expired_pages(workspace: Workspace) -> VersionedTable:
    """Return the table of expired pages, with the load date that expired each. These pages are not reloaded."""
    schema = "url string, snapshot_date date, fetched_at timestamp, capture_id long, html_bytes long, expired_on date"
    return VersionedTable(
        workspace.spark,
        workspace.path("expired_pages"),
        schema,
        partition_by="snapshot_date",
    )


def ingest_captures(workspace: Workspace) -> DataFrame:
    """Load the captures into the page store and return the index of all pages for the ingested dates.

    ``capture_log`` records every fetch and ``capture_quarantine`` those without HTML. Each of the three
    writes adds only rows missing from its target, so a repeated or interrupted load creates no duplicates.
    Only the partitions of the incoming dates are read or compacted, and no HTML is shuffled.
    """
    captures = ensure_row_ids(with_page_metadata(workspace.inputs.captures()))
    by_fetch = captures.groupBy("capture_id", *PAGE_KEY, "fetched_at", "html_bytes")
    fetches = materialize(by_fetch.agg(F.min(row_id_column(captures)).alias("place")))
    incoming_dates = collect_snapshot_dates(fetches)

    def append_new_rows(table_name: str, df: DataFrame) -> VersionedTable:
        table = VersionedTable(
            workspace.spark,
            workspace.path(table_name),
            df.schema,
            partition_by="snapshot_date",
        )
        table.append(
            df.join(table.read_partitions(incoming_dates), "capture_id", "left_anti")
        )
        return table

    capture_log = append_new_rows("capture_log", fetches.drop("place"))
    append_new_rows(
        "capture_quarantine",
        fetches.filter(F.col("html_bytes").isNull()).drop("place", "html_bytes"),
    )

    store = page_store(workspace)
    known_pages = store.read_unmerged(incoming_dates).unionByName(
        expired_pages(workspace).read_partitions(incoming_dates),
        allowMissingColumns=True,
    )
    latest_known = known_pages.groupBy(*PAGE_KEY).agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("stored")
    )
    latest_fetch = latest_capture_value(
        F.struct(*RECENCY_COLUMNS, "place"), F.col("html_bytes").isNotNull()
    ).alias("best")
    candidates = (
        fetches.groupBy(*PAGE_KEY)
        .agg(latest_fetch)
        .dropna(subset="best")
        .join(latest_known, PAGE_KEY, "left")
    )
    should_upsert = F.col("stored").isNull() | (
        F.col("best").dropFields("place") > F.col("stored")
    )
    upsert_row_ids = materialize(candidates.filter(should_upsert).select("best.place"))
    if not upsert_row_ids.isEmpty():
        store.upsert(rows_at(captures, upsert_row_ids))
    return build_page_index(capture_log.read_partitions(incoming_dates))


def import_workbook(workspace: Workspace) -> DataFrame:
    """Write the legacy workbook's counts to ``sheet_history``, using the rating history schema."""
    imported = import_sheets(workspace.inputs.sheets())
    return workspace.publish(
        "sheet_history", imported.select(*RATING_HISTORY_SCHEMA.fieldNames())
    )


def merge_workbook(workspace: Workspace) -> DataFrame:
    """Write the merged workbook and history counts to ``daily_counts``, one row per product, date and star."""
    merged = merge_with_history(
        import_sheets(workspace.inputs.sheets()), workspace.history.read()
    )
    return workspace.publish("daily_counts", merged)
