"""Compact the page archive by keeping a page's HTML only when its extracted fields have changed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import fingerprint
from starledger.layout import DEFAULT_LAYOUT, SiteLayout
from starledger.operators.extraction import PAGE_FIELDS, extract_fields
from starledger.operators.pages import PAGE_KEY, winning_captures, with_page_metadata
from starledger.plans.workspace import Workspace
from starledger.sources.places import (
    join_by_row_location,
    row_id_column,
    ensure_row_ids,
)
from starledger.sources.scratch import materialize
from starledger.sources.versioned import VersionedTable

_STORE_SCHEMA = "capture_id bigint, url string, first_date date, fetched_at timestamp, html string, dates array<date>"


def compact_pages(workspace: Workspace) -> DataFrame:
    """Write the first page of each period in which a URL's fields were unchanged to ``kept_pages``.

    Returns the periods with the bytes saved by each. The source captures are not modified.
    """
    captures = ensure_row_ids(workspace.inputs.captures())
    periods = materialize(
        collapse_unchanged_pages(
            captures.select("*", row_id_column(captures)), workspace.layout
        )
    )
    retained_pages = join_by_row_location(captures, periods.select("place", "dates"))
    _compacted_page_store(workspace).replace(
        retained_pages.withColumnRenamed("snapshot_date", "first_date")
    )
    return periods.drop("place")


def read_compacted_captures(workspace: Workspace) -> DataFrame:
    """Expand each compacted page into one capture per date it covers. Any run can use these in place of the originals."""
    if not _compacted_page_store(workspace).commits():
        raise ValueError(f"no pages have been compacted into {workspace.output}")
    captures = (
        _compacted_page_store(workspace)
        .read()
        .withColumn("snapshot_date", F.explode("dates"))
    )
    # This predicate is always true, but lets a snapshot_date filter prune later partitions.
    return captures.filter(F.col("first_date") <= F.col("snapshot_date"))


def collapse_unchanged_pages(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Collapse a URL's consecutive pages with equal fields into one row, with the first page's row ID (``place``).

    Captures are deduplicated first, so superseded retries are not parsed. Fields are compared by hash.
    """
    fields = extract_fields(
        with_page_metadata(winning_captures(captures)).drop("usable"),
        PAGE_FIELDS,
        layout,
    )
    page = F.struct(
        "capture_id", "html_bytes", "place", fingerprint(*PAGE_FIELDS).alias("content")
    ).alias("page")

    url_window = Window.partitionBy("url").orderBy("snapshot_date")
    has_changed = ~F.col("page.content").eqNullSafe(
        F.lag("page.content").over(url_window)
    )
    periods = (
        fields.select(*PAGE_KEY, page)
        .withColumn("changed_on", F.when(has_changed, F.col("snapshot_date")))
        .withColumn("first_date", F.max("changed_on").over(url_window))
        .groupBy("url", "first_date")
        .agg(
            F.min_by("page", "snapshot_date").alias("kept"),
            F.sort_array(F.collect_list("snapshot_date")).alias("dates"),
            F.sum("page.html_bytes").alias("all_bytes"),
        )
    )
    freed_bytes = (F.col("all_bytes") - F.col("kept.html_bytes")).alias("freed_bytes")
    return periods.select(
        "url",
        "first_date",
        "kept.capture_id",
        "dates",
        "kept.html_bytes",
        freed_bytes,
        "kept.place",
    )


def _compacted_page_store(workspace: Workspace) -> VersionedTable:
    return VersionedTable(
        workspace.spark,
        workspace.path("kept_pages"),
        _STORE_SCHEMA,
        partition_by="first_date",
    )
