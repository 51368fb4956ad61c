"""Apply a retention policy that bounds the size of the page store.

After a date is loaded, a page is *recent* if its date is among the latest ones loaded. An older page is
*last_good* if a product still needs its URL and that URL has no later usable page. Any other page is
*expired*: it is removed from the store and a tombstone is written to ``expired_pages``. Each URL therefore
retains one page per recent date, plus at most one older page.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import (
    date_literal,
    collect_snapshot_dates,
    snapshot_date_in,
)
from starledger.operators.pages import (
    PAGE_KEY,
    RECENCY_COLUMNS,
    with_wanted_flag,
    with_page_metadata,
)
from starledger.plans.backups import expire_versions
from starledger.plans.intake import expired_pages, page_store
from starledger.plans.workspace import Workspace
from starledger.sources.places import row_id_column, ensure_row_ids, rows_at
from starledger.sources.scratch import materialize
from starledger.sources.versioned import VersionedTable

_PAGE_COLUMNS = [*PAGE_KEY, *RECENCY_COLUMNS, "html_bytes"]


def retain_pages(
    workspace: Workspace, keep_dates: int = 2, dates: Sequence[date] | None = None
) -> DataFrame:
    """Load captures into the page store, then expire unneeded pages and superseded versions.

    Loads the captures for ``dates`` (all dates by default). Loading several dates at once is equivalent to
    loading them one by one, oldest first. Expiry is computed on metadata columns, so HTML that would expire
    within the same call is never written. Only partitions that lose a page are rewritten. Tombstones are
    written before the store changes, so the job is safe to rerun after an interruption. The store keeps no
    backup, as that would retain the expired HTML. Returns the result of ``get_retention_status``.
    """
    if keep_dates < 1:
        raise ValueError(f"at least one date must be kept, not {keep_dates}")
    store = page_store(workspace)
    expired_table = expired_pages(workspace)
    captures = workspace.inputs.captures().filter(F.col("html").isNotNull())
    incoming = ensure_row_ids(
        with_page_metadata(
            captures if dates is None else captures.filter(snapshot_date_in(dates))
        )
    )
    stored = ensure_row_ids(store.read_unmerged())

    latest = F.max(
        F.struct(
            *RECENCY_COLUMNS,
            "html_bytes",
            "usable",
            row_id_column(incoming).alias("arrived_at"),
        )
    ).alias("page")
    incoming_pages = materialize(
        incoming.groupBy(*PAGE_KEY).agg(latest).select(*PAGE_KEY, "page.*")
    )
    incoming_dates = collect_snapshot_dates(incoming_pages)
    stored_dates = _list_partition_dates(store)
    # These tombstones may come from a call that was interrupted before it updated the store.
    is_recently_expired = F.col("expired_on") >= date_literal(
        max(stored_dates, default=None)
    )
    tombstones = expired_table.read_partitions(incoming_dates).union(
        expired_table.read_partitions(stored_dates).filter(is_recently_expired)
    )
    inventory = _build_page_inventory(incoming_pages, stored, tombstones)
    aged_dates = _find_aged_dates(
        workspace,
        stored_dates,
        [*incoming_dates, *_list_partition_dates(expired_table)],
        keep_dates,
    )
    pages = materialize(
        _with_expiry(inventory.join(aged_dates, "snapshot_date", "left"), workspace)
    )

    is_retained = F.col("expired_on").isNull() & ~F.col("listed")
    is_stored = F.col("stored_at").isNotNull()
    should_expire = F.col("expired_on").isNotNull() & ~F.col("listed")
    changes = pages.groupBy("snapshot_date").agg(
        F.bool_or(should_expire).alias("expires"),
        F.bool_or(is_retained & ~is_stored).alias("gains"),
        (F.sum("stored_rows") > F.count_if(is_retained & is_stored)).alias("loses"),
    )
    # Safe to collect: there is only one row per date.
    partition_changes = changes.collect()
    if any(change.expires for change in partition_changes):
        expired_table.append(
            pages.filter(should_expire).hint("rebalance", "snapshot_date")
        )
    rewrite_dates = [
        change.snapshot_date for change in partition_changes if change.loses
    ]
    if rewrite_dates or any(change.gains for change in partition_changes):
        new_pages = rows_at(
            incoming,
            pages.filter(is_retained & ~is_stored).select(
                F.col("arrived_at").alias("place")
            ),
        )
        retained_row_ids = pages.filter(
            is_retained & is_stored & snapshot_date_in(rewrite_dates)
        ).select(F.col("stored_at").alias("place"))
        store.rewrite(
            new_pages.unionByName(
                rows_at(
                    stored.filter(snapshot_date_in(rewrite_dates)), retained_row_ids
                )
            ),
            rewrite_dates,
            "retention",
        )
    store.expire(keep=[])
    expire_versions(workspace)
    return get_retention_status(workspace, keep_dates)


def get_retention_status(workspace: Workspace, keep_dates: int = 2) -> DataFrame:
    """Return every page in the page store or ``expired_pages``, with its size, ``verdict`` and ``expired_on``."""
    store = page_store(workspace)
    status = F.when(
        snapshot_date_in(_list_partition_dates(store)[-keep_dates:]), "recent"
    ).otherwise("last_good")
    tombstones = expired_pages(workspace).read().withColumn("verdict", F.lit("expired"))
    pages = tombstones.unionByName(
        store.read_unmerged().select(*_PAGE_COLUMNS, status.alias("verdict")),
        allowMissingColumns=True,
    )
    latest = F.max(
        F.struct(*RECENCY_COLUMNS, "html_bytes", "verdict", "expired_on")
    ).alias("page")
    return (
        pages.groupBy(*PAGE_KEY)
        .agg(latest)
        .select(*PAGE_KEY, "page.*")
        .drop("fetched_at")
    )


def _list_partition_dates(table: VersionedTable) -> list[date]:
    return list(map(date.fromisoformat, table.partitions()))


def _find_aged_dates(
    workspace: Workspace,
    stored_dates: list[date],
    other_dates: list[date],
    keep_dates: int,
) -> DataFrame:
    """Return dates outside the retention window, with ``aged_on``: the first load from now on that excludes each."""
    all_dates = sorted({*stored_dates, *other_dates})
    load_dates = [
        day for day in all_dates if not stored_dates or day > stored_dates[-1]
    ] or stored_dates[-1:]
    aged_on = [max(day, load_dates[0]) for day in all_dates[keep_dates:]]
    columns = {"snapshot_date": all_dates[:-keep_dates], "aged_on": aged_on}
    return workspace.spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.date32())))
    )


def _build_page_inventory(
    incoming_pages: DataFrame, stored: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Return the latest page per URL and date, with its row IDs, tombstone flag (``listed``) and ``stored_rows``."""
    combined = incoming_pages.unionByName(
        stored.select(
            *_PAGE_COLUMNS, "usable", row_id_column(stored).alias("stored_at")
        ),
        allowMissingColumns=True,
    ).unionByName(
        tombstones.select(*_PAGE_COLUMNS, F.lit(True).alias("listed")),
        allowMissingColumns=True,
    )
    # Retries are already deduplicated, so a URL has few rows per date and all later steps can reuse one shuffle.
    captures = (
        combined.repartition("url")
        .groupBy(*_PAGE_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("usable", "arrived_at", "stored_at")
            ),
            (F.count("listed") > 0).alias("listed"),
        )
    )
    latest = F.max(F.struct(*captures.columns[len(PAGE_KEY) :])).alias("page")
    latest_pages = captures.groupBy(*PAGE_KEY).agg(
        latest, F.count("stored_at").alias("stored_rows")
    )
    return latest_pages.select(*PAGE_KEY, "stored_rows", "page.*")


def _with_expiry(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``expired_on``. A usable page of a wanted URL expires only once it has both aged out and been superseded."""
    later_dates_window = (
        Window.partitionBy("url")
        .orderBy(F.desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_usable_date = F.min(
        F.when(F.col("usable") & ~F.col("listed"), F.col("snapshot_date"))
    ).over(later_dates_window)
    flagged_pages = with_wanted_flag(
        pages.withColumn("succeeded_on", next_usable_date),
        workspace.products(),
        workspace.layout,
    )
    aged_on = F.col("aged_on")
    superseded_on = F.col("succeeded_on")
    deferred_expiry = F.when(aged_on > superseded_on, aged_on).when(
        aged_on <= superseded_on, superseded_on
    )
    return flagged_pages.withColumn(
        "expired_on",
        F.when(F.col("usable") & F.col("wanted"), deferred_expiry).otherwise(aged_on),
    )
