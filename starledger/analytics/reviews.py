"""Summaries and data quality checks for each product's stored critical reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import has_text
from starledger.operators.reviews import (
    filter_below_four_stars,
    filter_one_to_three_stars,
    range_bucket,
    deduplicate_reviews,
)
from starledger.operators.skew import top_n_per_group
from starledger.operators.snapshots import product_date_window
from starledger.schemas import (
    CRITICAL_STARS,
    MAX_PAGE_DEPTH,
    REVIEW_CONTENT_COLUMNS,
    REVIEW_POSITION_KEY,
    REVIEWS_PER_PAGE,
)

_REVIEW_LIST_KEYS = ["merchandise", "rating"]


def count_monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Count critical reviews per product, month and star, alongside the previous month's total.

    Undated reviews are grouped under a null month.
    """
    monthly_counts = (
        deduplicate_reviews(filter_one_to_three_stars(reviews))
        .groupBy("merchandise", F.trunc("review_date", "month").alias("month_start"))
        .agg(
            *(
                F.count_if(F.col("rating") == star).alias(f"star_{star}")
                for star in CRITICAL_STARS
            ),
            F.count("*").alias("review_count"),
            F.count_if(has_text(F.col("comment"))).alias("with_text"),
        )
    )
    month_window = product_date_window("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_count = F.when(
        is_consecutive, F.lag("review_count").over(month_window)
    ).when(F.col("month_start").isNotNull(), 0)
    return monthly_counts.withColumn("previous_count", previous_count)


def get_latest_reviews(reviews: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's ``top_n`` latest critical reviews across stars, breaking date ties by lowest rating."""
    dated_reviews = filter_one_to_three_stars(reviews).filter(
        F.col("review_date").isNotNull()
    )
    page_and_position = F.shiftleft(F.col("page").cast("bigint"), 32) + (
        F.col("position").cast("bigint") + 2**31
    )
    unique_reviews = dated_reviews.groupBy(*REVIEW_CONTENT_COLUMNS).agg(
        F.min(page_and_position).alias("first_shown")
    )
    latest_reviews = top_n_per_group(
        unique_reviews,
        ["merchandise"],
        [F.desc("review_date"), "rating", "first_shown"],
        top_n,
    )
    return latest_reviews.select(
        "merchandise",
        "place",
        "review_date",
        "rating",
        "customer",
        "overall",
        "comment",
    )


def compute_page_depth_coverage(reviews: DataFrame) -> DataFrame:
    """Compute the count, share and oldest date of the critical reviews covered at each page depth, per product."""
    page = F.col("page")
    positions = (
        filter_below_four_stars(reviews)
        .filter(page.between(1, MAX_PAGE_DEPTH))
        .select(*REVIEW_POSITION_KEY, "review_date")
    )
    depth_aggs = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.count_if(page <= depth).alias("review_count"),
            (F.count_if(page <= depth) / F.count("*")).alias("share"),
            F.min(F.when(page <= depth, F.col("review_date"))).alias("oldest_date"),
        )
        for depth in range(1, MAX_PAGE_DEPTH + 1)
    ]
    coverage = (
        positions.distinct()
        .groupBy("merchandise")
        .agg(F.array(*depth_aggs).alias("depths"))
    )
    return coverage.select("merchandise", F.inline("depths"))


def find_pagination_errors(reviews: DataFrame) -> DataFrame:
    """Count duplicate reviews, short non-final pages and newest-first order violations, per product and star."""
    positions = reviews.select(*REVIEW_POSITION_KEY, "review_date").distinct()
    is_short = (F.col("count") < REVIEWS_PER_PAGE).cast("int")
    page_stats = (
        positions.groupBy(*_REVIEW_LIST_KEYS, "page")
        .count()
        .groupBy(*_REVIEW_LIST_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            F.max("page").alias("last_page"),
            (F.sum(is_short) - F.max_by(is_short, "page")).alias("short_pages"),
        )
    )
    unique_counts = (
        deduplicate_reviews(reviews)
        .groupBy(*_REVIEW_LIST_KEYS)
        .agg(F.count("*").alias("unique_count"))
    )
    audit = page_stats.join(unique_counts, _REVIEW_LIST_KEYS).join(
        _count_order_violations(positions), _REVIEW_LIST_KEYS
    )
    duplicate_count = (F.col("row_count") - F.col("unique_count")).alias("repeats")
    return audit.select(
        *_REVIEW_LIST_KEYS,
        "row_count",
        "last_page",
        duplicate_count,
        "short_pages",
        "out_of_order",
    )


def _count_order_violations(positions: DataFrame) -> DataFrame:
    """Count rows that are newer than the preceding row, per product and star, ignoring null dates.

    Each segment of a review list is summarized by its first date, last date and violation count, so
    adjacent segments can be merged. Aggregation is hierarchical (rows, pages, page buckets, full list),
    so no window partition holds every row of a long list.
    """

    def merge_segments(
        segments: DataFrame, group_keys: list[str], order_cols: list[str]
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous_date = segments.withColumn(
            "previous", F.last("last_date", ignorenulls=True).over(preceding_window)
        )
        sort_key = F.when(F.col("first_date").isNotNull(), F.struct(*order_cols))
        return with_previous_date.groupBy(*group_keys).agg(
            F.min_by("first_date", sort_key).alias("first_date"),
            F.max_by("last_date", sort_key).alias("last_date"),
            (
                F.sum("out_of_order")
                + F.count_if(F.col("first_date") > F.col("previous"))
            ).alias("out_of_order"),
        )

    review_date = F.col("review_date")
    row_segments = positions.withColumns(
        {
            "stretch": range_bucket("position"),
            "first_date": review_date,
            "last_date": review_date,
            "out_of_order": F.lit(0),
        }
    )
    page_segments = merge_segments(
        row_segments, [*_REVIEW_LIST_KEYS, "page", "stretch"], ["position"]
    )
    bucket_segments = merge_segments(
        page_segments.withColumn("volume", range_bucket("page")),
        [*_REVIEW_LIST_KEYS, "volume"],
        ["page", "stretch"],
    )
    return merge_segments(bucket_segments, _REVIEW_LIST_KEYS, ["volume"])
