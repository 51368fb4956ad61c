"""Coverage of captured critical reviews against the totals reported by the storefront."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import snapshot_date_in
from starledger.functions.parsing import is_usable, parse_review_count
from starledger.functions.text import fingerprint
from starledger.layout import DEFAULT_LAYOUT, SiteLayout
from starledger.operators.extraction import extract_fields, parse_review_block
from starledger.operators.pages import get_requested_pages
from starledger.operators.requests import RunMode, get_requests
from starledger.operators.skew import skew_aware_join
from starledger.schemas import CRITICAL_STARS, MAX_PAGE_DEPTH, REVIEWS_PER_PAGE


def review_coverage(
    products: DataFrame,
    captures: DataFrame,
    snapshot_date: date,
    page_depth: int = MAX_PAGE_DEPTH,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compare the first page's ``announced`` total with the distinct reviews ``found``, per product and critical star.

    ``beyond_depth`` counts reviews that do not fit on the requested pages, and ``lost`` counts those
    expected on these pages but not found. Both are null if the total cannot be parsed. ``bad_pages``
    counts the missing, empty and blocked pages that may explain the loss. Review hashes are shuffled
    instead of review text.
    """
    snapshot_captures = captures.filter(snapshot_date_in([snapshot_date]))
    requests = get_requests(RunMode.REVIEWS, page_depth)
    pages = get_requested_pages(
        snapshot_captures, requests, layout, products.select("stem")
    )
    flagged_pages = pages.select(
        "stem", "star", "page", "html", is_usable(F.col("html")).alias("usable")
    )
    review_hashes = F.transform(
        "blocks", lambda block: fingerprint(*parse_review_block(block))
    )
    review_stats = (
        extract_fields(flagged_pages, ["count_hook", "blocks"], layout)
        .groupBy("stem", "star")
        .agg(
            F.max(
                F.when(F.col("page") == 1, parse_review_count(F.col("count_hook")))
            ).alias("announced"),
            F.size(F.array_distinct(F.flatten(F.collect_list(review_hashes))))
            .cast("bigint")
            .alias("found"),
            F.count_if("usable").alias("good_pages"),
        )
    )
    product_stars = products.select(
        "merchandise", "stem", F.explode(F.lit(list(CRITICAL_STARS))).alias("star")
    )
    coverage = skew_aware_join(
        product_stars, review_stats, ["stem", "star"], "left"
    ).fillna(0, ["found", "good_pages"])

    reported_count = F.col("announced")
    max_reviews = page_depth * REVIEWS_PER_PAGE
    missing_counts = {
        "beyond_depth": reported_count - max_reviews,
        "lost": F.least(reported_count, F.lit(max_reviews)) - F.col("found"),
    }
    return coverage.select(
        "merchandise",
        "star",
        "announced",
        "found",
        (page_depth - F.col("good_pages")).cast("int").alias("bad_pages"),
        *(
            F.when(reported_count.isNotNull(), F.greatest(count, F.lit(0))).alias(name)
            for name, count in missing_counts.items()
        ),
    )
