"""Streaming versions of ratings mode and reviews mode over incoming captures.

These streams are stateless. Pages are parsed on arrival, and each micro-batch is reconciled against a narrow
projection of the output tables, so late captures are always processed and no text is stored twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import collect_snapshot_dates
from starledger.functions.text import fingerprint
from starledger.layout import BLOCK_FIELDS
from starledger.operators.extraction import (
    explode_reviews,
    extract_fields,
    parse_rating_count,
)
from starledger.operators.pages import RECENCY_COLUMNS, match_captures_to_requests
from starledger.operators.requests import RunMode, get_requests
from starledger.operators.skew import broadcast_if_small, skew_aware_join, join_salted
from starledger.plans.workspace import Workspace
from starledger.schemas import (
    MAX_PAGE_DEPTH,
    REVIEW_CONTENT_COLUMNS,
    REVIEW_POSITION_KEY,
)
from starledger.sources.scratch import materialize
from starledger.sources.versioned import deduplicate_by_max
from starledger.streaming.job import StreamJob

_LISTING_KEY = ["stem", "snapshot_date"]


def _get_latest_pages(pages: DataFrame, keys: list[str]) -> DataFrame:
    values = F.struct(*(name for name in pages.columns if name not in keys))
    return (
        pages.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*RECENCY_COLUMNS)).alias("winner"))
        .select(*keys, "winner.*")
    )


class StarCounts(StreamJob):
    """Maintains rating counts per product, date and star, using the latest capture of each page."""

    name = "star_counts"
    source = "captures"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        schema = """merchandise string, snapshot_date date, star int, capture_id bigint, rating_count bigint,
            status string, fetched_at timestamp"""
        merge = deduplicate_by_max(
            ["merchandise", "snapshot_date", "star"], RECENCY_COLUMNS
        )
        self.table = self._table(self.name, schema, merge, partition_by="snapshot_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        layout = self.workspace.layout
        fields = extract_fields(
            match_captures_to_requests(
                stream_df, get_requests(RunMode.RATINGS), layout
            ),
            ["count_hook"],
            layout,
        )
        count_columns = parse_rating_count(
            F.lit(True), F.col("count_hook"), absent_is_zero=F.lit(True)
        )
        return fields.select(*_LISTING_KEY, "star", *RECENCY_COLUMNS, *count_columns)

    def write(self, batch_df: DataFrame, label: str) -> None:
        counts = _get_latest_pages(batch_df, [*_LISTING_KEY, "star"])
        self.table.upsert(
            join_salted(self.workspace.products(), counts, ["stem"]), once=label
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("fetched_at")


class ReviewRefresh(StreamJob):
    """Replaces a product's critical reviews as soon as all its pages for a snapshot date have arrived.

    Parsed pages are staged in ``review_pages``, partitioned by date. Pages older than a stem's latest
    complete date are obsolete, so they are skipped on write and dropped by compaction. The output stores
    a product's pages in one row, so they are replaced atomically and snapshot dates are never mixed.
    """

    name = "refreshed_reviews"
    source = "captures"

    def __init__(self, workspace: Workspace, page_depth: int = MAX_PAGE_DEPTH):
        super().__init__(workspace)
        self.requests = get_requests(RunMode.REVIEWS, page_depth)
        block_schema = ", ".join(f"{field} string" for field in BLOCK_FIELDS)
        page_schema = f"star int, page int, blocks array<struct<{block_schema}>>"
        self.table = self._table(
            self.name,
            f"merchandise string, stem string, snapshot_date date, pages array<struct<{page_schema}>>",
            deduplicate_by_max(["merchandise"], order=["snapshot_date"]),
        )
        self.pages = self._table(
            "review_pages",
            f"stem string, snapshot_date date, fetched_at timestamp, capture_id bigint, {page_schema}",
            self._contenders,
            partition_by="snapshot_date",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        layout = self.workspace.layout
        fields = extract_fields(
            match_captures_to_requests(stream_df, self.requests, layout),
            ["blocks"],
            layout,
        )
        return fields.select(*self.pages.schema.fieldNames())

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.pages.upsert(self._contenders(batch_df), once=label)
        if len({part.version for part in self.pages.parts()}) >= self.pages.max_parts:
            # Most pages from past dates are obsolete and get dropped, so compaction cost does not grow over time.
            self.pages.compact()
        batch_keys = batch_df.select(*_LISTING_KEY).distinct()
        staged_pages = self.pages.read_unmerged(collect_snapshot_dates(batch_keys))

        page_keys = (
            staged_pages.join(batch_keys, _LISTING_KEY)
            .select(*_LISTING_KEY, "star", "page")
            .distinct()
        )
        complete_listings = (
            page_keys.groupBy(*_LISTING_KEY)
            .count()
            .filter(F.col("count") == len(self.requests))
        )
        latest_dates = materialize(
            complete_listings.groupBy("stem").agg(
                F.max("snapshot_date").alias("snapshot_date")
            )
        )
        latest_pages = _get_latest_pages(
            staged_pages.join(latest_dates, _LISTING_KEY).repartition("stem"),
            [*_LISTING_KEY, "star", "page"],
        )
        pages_by_stem = latest_pages.groupBy(*_LISTING_KEY).agg(
            F.collect_list(F.struct("star", "page", "blocks")).alias("pages")
        )
        self.table.upsert(
            join_salted(self.workspace.products(), pages_by_stem, ["stem"]), once=label
        )

    def result(self) -> DataFrame:
        reviews = explode_reviews(
            self.table.read().select("merchandise", "snapshot_date", F.inline("pages"))
        )
        return reviews.select(
            *REVIEW_POSITION_KEY,
            "snapshot_date",
            "review_date",
            "customer",
            "comment",
            "overall",
            "status",
        )

    def _contenders(self, pages: DataFrame) -> DataFrame:
        """Return the latest capture of each page, excluding pages older than their stem's latest complete date."""
        latest_dates = (
            self.table.read_unmerged()
            .groupBy("stem")
            .agg(F.max("snapshot_date").alias("settled"))
        )
        joined_df = skew_aware_join(
            _get_latest_pages(pages, [*_LISTING_KEY, "star", "page"]),
            latest_dates,
            ["stem"],
            "left",
        )
        return joined_df.filter(
            F.col("settled").isNull() | (F.col("snapshot_date") >= F.col("settled"))
        ).drop("settled")


class NewReviews(StreamJob):
    """Appends each critical review to a feed the first time it is captured. An edit counts as a new review.

    The feed is partitioned by review month and deduplicated on ``fingerprint``. Each batch reads only that
    column, and only for the months in the batch. Only partitions that keep growing are compacted.
    """

    name = "review_feed"
    source = "captures"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        schema = """merchandise string, review_date date, customer string, rating int, overall string,
            comment string, capture_id bigint, fingerprint binary, month string"""
        self.table = self._table(
            self.name, schema, merge=lambda df: df, partition_by="month"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        layout = self.workspace.layout
        requests = get_requests(RunMode.REVIEWS, MAX_PAGE_DEPTH)
        pages = match_captures_to_requests(
            stream_df.select("capture_id", "url", "html"), requests, layout
        )
        content_columns = ["stem", *REVIEW_CONTENT_COLUMNS[1:]]
        reviews = explode_reviews(extract_fields(pages, ["blocks"], layout))
        month = F.coalesce(
            F.date_format("review_date", "yyyy-MM"), F.lit("undated")
        ).alias("month")
        return reviews.select(
            *content_columns,
            "capture_id",
            fingerprint(*content_columns).alias("fingerprint"),
            month,
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        # Safe to collect: the number of distinct months is bounded.
        months = [month for (month,) in batch_df.select("month").distinct().collect()]
        new_reviews = batch_df.dropDuplicates(["fingerprint"])
        if self.table.parts(only=months):
            batch_fingerprints = broadcast_if_small(
                batch_df.select("fingerprint").distinct()
            )
            existing_reviews = self.table.read_unmerged(months).join(
                batch_fingerprints, "fingerprint", "left_semi"
            )
            new_reviews = new_reviews.join(existing_reviews, "fingerprint", "left_anti")
        product_reviews = join_salted(self.workspace.products(), new_reviews, ["stem"])
        self.table.upsert(product_reviews.hint("rebalance", "month"), once=label)

    def result(self) -> DataFrame:
        return self.table.read().drop("fingerprint", "month")
