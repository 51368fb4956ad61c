"""Archive every critical review ever seen, since the review table only holds those from the latest pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import snapshot_date_in
from starledger.operators.pages import collect_listing_pages
from starledger.operators.readings import review_rows
from starledger.operators.requests import RunMode, get_requests
from starledger.operators.reviews import fill_null_texts
from starledger.operators.skew import join_salted
from starledger.plans.workspace import Workspace
from starledger.schemas import MAX_PAGE_DEPTH, REVIEW_KEY
from starledger.sources.versioned import VERSION, UpsertTable

_SCHEMA = """merchandise string, review_date date, customer string, rating int, overall string, comment string,
    was_stored boolean, first_seen date, last_seen date"""


def review_archive(workspace: Workspace) -> UpsertTable:
    """Return the archive table: one row per review, with its latest body and its first and last seen dates."""
    return UpsertTable(
        workspace.spark, workspace.path("review_archive"), _SCHEMA, _merge_entries
    )


def archive_reviews(
    workspace: Workspace, dates: Sequence[date] | None = None
) -> DataFrame:
    """Upsert the reviews captured on ``dates`` (all dates by default) and return the archive.

    A new archive is seeded from the review table. Entries are merged using only min and max aggregates,
    so dates can be loaded in any order and reloading them is idempotent.
    """
    archive = review_archive(workspace)
    captures = workspace.inputs.captures()
    if dates is not None:
        captures = captures.filter(snapshot_date_in(dates))
    products = workspace.products()
    requests = get_requests(RunMode.REVIEWS, MAX_PAGE_DEPTH)
    listing_pages = collect_listing_pages(
        captures, requests, ["blocks"], workspace.layout, only=products.select("stem")
    )
    product_pages = join_salted(products, listing_pages, ["stem"]).withColumn(
        "page_depth", F.lit(MAX_PAGE_DEPTH)
    )
    reviews = review_rows(product_pages, keep=["snapshot_date"])
    if not archive.folders():
        reviews = reviews.unionByName(
            fill_null_texts(workspace.reviews.read()), allowMissingColumns=True
        )
    archive.upsert(_build_archive_entries(reviews))
    return archive.read()


def _build_archive_entries(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews into archive entries. Review table rows have no ``snapshot_date`` and rank as oldest."""
    snapshot_date = F.col("snapshot_date")
    precedence = F.struct(
        snapshot_date, -F.col("page").cast("bigint"), -F.col("position").cast("bigint")
    )
    return reviews.groupBy(*REVIEW_KEY).agg(
        F.max_by("comment", precedence).alias("comment"),
        F.bool_or(snapshot_date.isNull()).alias("was_stored"),
        F.min(snapshot_date).alias("first_seen"),
        F.max(snapshot_date).alias("last_seen"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*REVIEW_KEY).agg(
        F.max_by("comment", F.struct("last_seen", VERSION)).alias("comment"),
        F.bool_or("was_stored").alias("was_stored"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
