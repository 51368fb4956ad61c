"""Data quality checks on captures: missing pages, markup changes and wasted storage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import snapshot_date_in
from starledger.functions.parsing import is_blocked, parse_count
from starledger.functions.urls import host
from starledger.layout import COUNT_FIELDS, DEFAULT_LAYOUT, SiteLayout
from starledger.operators.extraction import (
    extract_fields,
    parse_rating_count,
    count_invalid_dates,
)
from starledger.operators.pages import (
    PAGE_KEY,
    RECENCY_COLUMNS,
    match_captures_to_requests,
    get_capture_sizes,
    latest_capture_value,
    with_wanted_flag,
)
from starledger.operators.requests import RunMode, get_requests, with_requests
from starledger.operators.skew import skew_aware_join
from starledger.schemas import MAX_PAGE_DEPTH

_USABLE = "usable"


def _classify_captures(captures: DataFrame) -> DataFrame:
    """Return distinct captures with the HTML replaced by a ``state``: no_html, empty, blocked or usable."""
    html = F.col("html")
    state = (
        F.when(html.isNull(), "no_html")
        .when(html == "", "empty")
        .when(is_blocked(html), "blocked")
    )
    return captures.select(
        *PAGE_KEY, *RECENCY_COLUMNS, state.otherwise(_USABLE).alias("state")
    ).distinct()


def _page_state_agg() -> Column:
    """Build an aggregate expression for the state of the latest capture with HTML, which is the one a run reads."""
    return F.coalesce(
        latest_capture_value(F.col("state"), F.col("state") != "no_html"),
        F.lit("no_html"),
    )


def find_unusable_requests(
    products: DataFrame,
    captures: DataFrame,
    snapshot_date: date,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Find the rating and critical-review URLs with no usable page on ``snapshot_date``.

    ``reason`` is never_fetched, no_html, empty or blocked; ``products`` counts the products that need the URL.
    """
    requests = get_requests(RunMode.RATINGS) + get_requests(
        RunMode.REVIEWS, MAX_PAGE_DEPTH
    )
    required_urls = with_requests(
        products.groupBy("stem").agg(F.count("*").alias("products")), requests, layout
    )

    capture_states = _classify_captures(
        captures.filter(snapshot_date_in([snapshot_date]))
    )
    fetched_urls = capture_states.groupBy("url").agg(
        _page_state_agg().alias("reason"), F.count("*").alias("attempts")
    )

    outcomes = required_urls.join(fetched_urls, "url", "left").fillna(
        {"reason": "never_fetched", "attempts": 0}
    )
    return outcomes.filter(F.col("reason") != _USABLE).select(
        "url", "reason", "attempts", "products"
    )


def summarize_retry_outcomes(captures: DataFrame) -> DataFrame:
    """Summarize fetch retry outcomes per storefront and date.

    A URL is ``rescued`` if its first fetch was unusable and its final state is usable. It is ``spoiled``
    if a usable fetch was superseded by a blocked or empty one that determines its final state.
    """
    usable = F.col("state") == _USABLE
    url_stats = (
        _classify_captures(captures)
        .groupBy(*PAGE_KEY)
        .agg(
            (F.count("*") - 1).alias("retries"),
            F.min_by(usable, F.struct(*RECENCY_COLUMNS)).alias("at_first"),
            F.bool_or(usable).alias("ever"),
            (_page_state_agg() == _USABLE).alias("at_last"),
        )
    )
    is_first_usable = F.col("at_first")
    is_final_usable = F.col("at_last")
    return url_stats.groupBy(host(F.col("url")).alias("host"), "snapshot_date").agg(
        F.count("*").alias("url_count"),
        F.sum("retries").alias("retries"),
        F.count_if(~is_first_usable).alias("failed_at_first"),
        F.count_if(~is_first_usable & is_final_usable).alias("rescued"),
        F.count_if(F.col("ever") & ~is_final_usable).alias("spoiled"),
    )


def compare_mode_counts(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare the counts that ratings mode and combined mode would store, per storefront and date.

    The modes use different pages and selectors but append to the same history. A product and star is
    compared only if both pages exist and at least one mode would store a count. If the element is
    missing, ratings mode stores 0 and combined mode stores no count.
    """
    requests = get_requests(RunMode.RATINGS) + get_requests(RunMode.COMBINED, 1)
    fields = extract_fields(
        match_captures_to_requests(captures, requests, layout), COUNT_FIELDS, layout
    )
    is_rating_page = F.col("page").isNull()
    count_text = F.when(is_rating_page, F.col("count_hook")).otherwise(
        F.col("count_class")
    )
    rating_count, _ = parse_rating_count(
        F.lit(True), count_text, absent_is_zero=is_rating_page
    )
    mode_counts = (
        fields.withColumn("number", rating_count)
        .groupBy("stem", "snapshot_date", "star")
        .agg(
            latest_capture_value(F.col("number"), is_rating_page).alias("by_ratings"),
            latest_capture_value(F.col("number"), ~is_rating_page).alias("by_combined"),
            (F.min(is_rating_page) != F.max(is_rating_page)).alias("has_both"),
        )
        .filter(F.col("has_both") & F.coalesce("by_ratings", "by_combined").isNotNull())
    )
    difference = F.abs(F.col("by_ratings") - F.col("by_combined"))
    return mode_counts.groupBy(host(F.col("stem")).alias("host"), "snapshot_date").agg(
        F.count_if(difference == 0).alias("agreeing"),
        F.count_if(difference > 0).alias("differing"),
        F.count_if(F.col("by_combined").isNull()).alias("only_ratings"),
        F.count_if(F.col("by_ratings").isNull()).alias("only_combined"),
        F.max(difference).alias("greatest_difference"),
    )


def find_orphan_urls(
    products: DataFrame, captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find captured URLs that no product would request in any mode, with their storage usage."""
    url_stats = (
        get_capture_sizes(captures)
        .groupBy("url")
        .agg(
            F.count("*").alias("capture_count"),
            F.sum(F.coalesce("html_bytes", F.lit(0))).alias("html_bytes"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    return (
        with_wanted_flag(url_stats, products, layout)
        .filter(~F.col("wanted"))
        .drop("wanted")
    )


def count_selector_failures(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count missing or unparseable values for each selector on unblocked pages, per storefront and date."""
    html = F.col("html")
    pages = captures.filter(html.isNotNull() & ~is_blocked(html)).select(
        "capture_id", host(F.col("url")).alias("host"), "snapshot_date", "html"
    )
    hook_text = F.col("count_hook")
    class_text = F.col("count_class")
    blocks = F.col("blocks")
    metrics = {
        "page_count": F.lit(1),
        "no_hook": hook_text.isNull(),
        "no_class": class_text.isNull(),
        "unreadable": hook_text.isNotNull() & parse_count(hook_text).isNull(),
        "disagreeing": F.coalesce(
            parse_count(hook_text) != parse_count(class_text), F.lit(False)
        ),
        "review_blocks": F.size(blocks),
        "bad_dates": count_invalid_dates(blocks),
        "no_comment": F.size(F.filter(blocks["comment"], lambda text: text.isNull())),
    }
    page_metrics = extract_fields(pages, layout=layout).select(
        "capture_id",
        "host",
        "snapshot_date",
        *(value.cast("int").alias(name) for name, value in metrics.items()),
    )
    return (
        page_metrics.distinct()
        .groupBy("host", "snapshot_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def sessionize_blocked_captures(
    blocked_captures: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Group distinct blocked captures (``host``, ``url``, ``fetched_at``) into sessions per host.

    A gap longer than ``max_gap_seconds`` starts a new session. Timestamps are bucketed by that interval,
    so captures in one bucket always share a session. The window sorts only a host's buckets, regardless
    of how many captures it has.
    """
    gap_micros = max_gap_seconds * 1_000_000
    fetched_micros = F.unix_micros("fetched_at")
    bucketed = blocked_captures.select(
        "host",
        "url",
        "fetched_at",
        (fetched_micros - F.pmod(fetched_micros, gap_micros)).alias("slot"),
    )
    host_window = Window.partitionBy("host").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(host_window) <= gap_micros
    bucket_sessions = (
        bucketed.groupBy("host", "slot")
        .agg(F.min(fetched_micros).alias("first"), F.max(fetched_micros).alias("last"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "host",
            "slot",
            F.timestamp_micros(F.max("start").over(host_window)).alias("first_at"),
        )
    )
    return (
        skew_aware_join(bucketed, bucket_sessions, ["host", "slot"])
        .groupBy("host", "first_at")
        .agg(
            F.max("fetched_at").alias("last_at"),
            F.count("*").alias("capture_count"),
            F.count_distinct("url").alias("url_count"),
        )
    )
