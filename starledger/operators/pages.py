"""Deduplicate raw captures into pages and match them to each product's requests.

Retries leave several captures per url and date. The *page* is the capture with html and the latest
``(fetched_at, capture_id)``, even if it is empty or blocked. Pages are selected using narrow
columns and then read by row ID (their position in the files), so their html is never shuffled.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.parsing import is_usable
from starledger.functions.urls import extract_request_query, request_stem
from starledger.layout import DEFAULT_LAYOUT, Request, SiteLayout
from starledger.operators.extraction import (
    PAGE_FIELDS,
    explode_reviews,
    extract_fields,
    parse_rating_count,
)
from starledger.operators.requests import RunMode, request_array, get_requests
from starledger.schemas import MAX_PAGE_DEPTH
from starledger.sources.places import row_id_column, ensure_row_ids, rows_at

PAGE_KEY = ["url", "snapshot_date"]
RECENCY_COLUMNS = ["fetched_at", "capture_id"]


def latest_capture_value(value: Column, eligible: Column) -> Column:
    """Aggregate to the ``value`` of the latest eligible capture, or null if none is eligible."""
    return F.max_by(value, F.when(eligible, F.struct(*RECENCY_COLUMNS)))


def matches_request(
    url: Column, requests: Sequence[Request], layout: SiteLayout = DEFAULT_LAYOUT
) -> Column:
    """Return whether a url's query matches one of the requests, or null if the url has no marker."""
    return extract_request_query(url).isin(
        [layout.query(request) for request in requests]
    )


def with_wanted_flag(
    urls: DataFrame, products: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``wanted``: whether any product would request the row's ``url`` in any mode."""
    url = F.col("url")
    is_request = matches_request(
        url,
        get_requests(RunMode.RATINGS) + get_requests(RunMode.COMBINED, MAX_PAGE_DEPTH),
        layout,
    )
    # Non-request urls use the url itself as the join key, to avoid skew on a null key.
    join_condition = (
        F.when(is_request, request_stem(url)).otherwise(url) == F.col("stem")
    ) & is_request
    matched = urls.join(products.select("stem").distinct(), join_condition, "left")
    return matched.select(*urls.columns, F.col("stem").isNotNull().alias("wanted"))


def with_page_metadata(captures: DataFrame) -> DataFrame:
    """Add ``html_bytes`` and ``usable``, so downstream jobs can check a stored page without reading its html."""
    html = F.col("html")
    return captures.withColumns(
        {"html_bytes": F.octet_length(html).cast("bigint"), "usable": is_usable(html)}
    )


def winning_captures(
    captures: DataFrame, keys: Sequence[str] = PAGE_KEY, only: DataFrame | None = None
) -> DataFrame:
    """Return the full row of the latest capture with html per key, optionally restricted to the keys in ``only``."""
    candidates = ensure_row_ids(captures.filter(F.col("html").isNotNull()))
    latest = candidates.groupBy(*keys).agg(
        F.max(F.struct(*RECENCY_COLUMNS, row_id_column(candidates)))["place"].alias(
            "place"
        )
    )
    return rows_at(
        candidates,
        (
            latest
            if only is None
            else latest.join(only.distinct(), only.columns, "left_semi")
        ),
    )


def match_captures_to_requests(
    captures: DataFrame,
    requests: Sequence[Request],
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the captures with html whose url query matches one of the requests.

    The url is replaced by its ``stem`` and the request's ``request_no``, ``star`` and ``page``.
    """
    grid = request_array(requests, layout)
    query = extract_request_query(F.col("url"))
    request = F.get(grid, F.array_position(grid["query"], query).cast("int") - 1)
    return (
        captures.filter(
            F.col("html").isNotNull() & F.array_contains(grid["query"], query)
        )
        .withColumns({"stem": request_stem(F.col("url")), "request": request})
        .select("*", "request.*")
        .drop("url", "request", "query")
    )


def get_requested_dates(
    captures: DataFrame,
    requests: Sequence[Request],
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each ``stem`` and ``snapshot_date`` for which one of the requests was attempted. No html is read."""
    url = F.col("url")
    attempts = captures.filter(matches_request(url, requests, layout))
    return attempts.select(request_stem(url).alias("stem"), "snapshot_date").distinct()


def get_requested_pages(
    captures: DataFrame,
    requests: Sequence[Request],
    layout: SiteLayout = DEFAULT_LAYOUT,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the page per stem, date and request. ``only`` optionally filters by stem, or by stem and date."""
    return winning_captures(
        match_captures_to_requests(captures, requests, layout),
        ["stem", "snapshot_date", "request_no"],
        only,
    )


def collect_listing_pages(
    captures: DataFrame,
    requests: Sequence[Request],
    field_names: Collection[str] = PAGE_FIELDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
    only: DataFrame | None = None,
) -> DataFrame:
    """Collect the result of ``get_requested_pages`` into an unordered ``pages`` array per ``stem`` and ``snapshot_date``.

    Each page is a struct of ``star``, ``page``, ``capture_id`` and the extracted fields. Superseded captures
    and pages excluded by ``only`` are not parsed, and a row holds at most one page per request.
    """
    fields = extract_fields(
        get_requested_pages(captures, requests, layout, only), field_names, layout
    )
    page = F.struct("star", "page", "capture_id", *PAGE_FIELDS)
    return fields.groupBy("stem", "snapshot_date").agg(
        F.collect_list(page).alias("pages")
    )


def get_capture_sizes(captures: DataFrame) -> DataFrame:
    """Return the distinct captures, with ``html_bytes`` in place of the html."""
    return with_page_metadata(captures).drop("html", "usable").distinct()


def build_page_index(capture_sizes: DataFrame) -> DataFrame:
    """Aggregate ``get_capture_sizes`` per url and date into the ``attempts`` count and the latest capture with html."""
    latest = latest_capture_value(
        F.struct("capture_id", "fetched_at", "html_bytes"),
        F.col("html_bytes").isNotNull(),
    )
    index = capture_sizes.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("attempts"), latest.alias("kept")
    )
    return index.select(*PAGE_KEY, "attempts", "kept.*")


def extract_capture_fields(
    captures: DataFrame,
    field_names: Collection[str] = PAGE_FIELDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract the raw fields from every distinct capture that has html."""
    pages = captures.filter(F.col("html").isNotNull()).select("capture_id", "html")
    return extract_fields(pages, field_names, layout).dropDuplicates(["capture_id"])


def extract_capture_counts(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the rating count and its status from every distinct capture."""
    pages = captures.select(
        "capture_id", *PAGE_KEY, "html", F.col("html").isNotNull().alias("captured")
    )
    count_columns = parse_rating_count(
        F.col("captured"), F.col("count_hook"), absent_is_zero=F.lit(True)
    )
    return (
        extract_fields(pages, ["count_hook"], layout)
        .select("capture_id", *PAGE_KEY, *count_columns)
        .distinct()
    )


def extract_capture_reviews(
    captures: DataFrame,
    mode: RunMode = RunMode.COMBINED,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract the reviews from every distinct capture of a mode's requests. The default covers all five stars."""
    pages = match_captures_to_requests(
        captures.select("capture_id", "url", "html"),
        get_requests(mode, MAX_PAGE_DEPTH),
        layout,
    )
    fields = extract_fields(pages.drop("stem"), ["blocks"], layout).select(
        "capture_id", "star", "page", "blocks"
    )
    return explode_reviews(fields.dropDuplicates(["capture_id"])).select(
        "capture_id",
        "position",
        "rating",
        "page",
        "review_date",
        "customer",
        "comment",
        "overall",
        "status",
    )
