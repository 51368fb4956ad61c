"""Roll back the last run and expire older table versions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.operators.snapshots import get_latest_per_group, star_counts
from starledger.plans.workspace import Workspace
from starledger.schemas import REVIEW_POSITION_KEY, SNAPSHOT_KEY
from starledger.sources.files import Folder


class SupersededVersion(NamedTuple):
    """An output version, or one of its partitions, referenced only by table states older than the backup."""

    table: str
    version: int
    size_bytes: int
    folder: str


def restore_backups(workspace: Workspace) -> None:
    """Restore the history and review tables, each to its version before the last run that wrote to it.

    This is idempotent, so it is safe to rerun after an interruption.
    """
    for table in (workspace.history, workspace.reviews):
        table.restore(table.backup_version())


def find_superseded_versions(workspace: Workspace) -> list[SupersededVersion]:
    """List the folders that no current or backup version uses, across tables, page stores, exports and streams."""
    return [
        SupersededVersion(
            name,
            part.version,
            Folder(workspace.spark, log.path_of(part)).size(),
            log.path_of(part),
        )
        for name, log in workspace.outputs().items()
        for part in log.superseded()
    ]


def expire_versions(workspace: Workspace) -> list[str]:
    """Expire the versions reported by ``find_superseded_versions``.

    Returns the expired folders written by earlier processes, which are left for their owner to delete.
    """
    return [folder for log in workspace.outputs().values() for folder in log.expire()]


def summarize_tables(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product's distinct row count per table, latest snapshot date and total, and latest review date."""
    runs = (
        history.distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("rows"), *star_counts())
    )
    history_summary = get_latest_per_group(
        runs, also=[F.sum("rows").alias("history_rows")]
    ).select(
        "merchandise",
        "history_rows",
        F.col("snapshot_date").alias("last_snapshot_date"),
        ratings.total().alias("last_total"),
    )
    by_product = (
        reviews.select(*REVIEW_POSITION_KEY, "review_date")
        .distinct()
        .groupBy("merchandise")
    )
    review_summary = by_product.agg(
        F.count("*").alias("review_rows"),
        F.max("review_date").alias("latest_review_date"),
    )
    return history_summary.join(review_summary, "merchandise", "full").fillna(
        0, ["history_rows", "review_rows"]
    )
