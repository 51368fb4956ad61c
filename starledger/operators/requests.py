"""Page requests for each run mode."""

import json
from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.urls import build_request_url
from starledger.layout import DEFAULT_LAYOUT, Request, SiteLayout
from starledger.schemas import CRITICAL_STARS, MAX_PAGE_DEPTH, STARS


class RunMode(IntEnum):
    """The type of data a run collects."""

    RATINGS = 0
    REVIEWS = 1
    COMBINED = 2


def validate_page_depth(page_depth: int | None) -> None:
    if not isinstance(page_depth, int) or not 1 <= page_depth <= MAX_PAGE_DEPTH:
        raise ValueError(
            f"the page depth must be 1 to {MAX_PAGE_DEPTH}, not {page_depth!r}"
        )


def get_requests(mode: RunMode, page_depth: int | None = None) -> list[Request]:
    """Return one product's requests for a mode, ordered by page and then star. Ratings mode is not paginated."""
    if mode == RunMode.RATINGS:
        return [Request(star) for star in STARS]
    validate_page_depth(page_depth)
    stars = CRITICAL_STARS if mode == RunMode.REVIEWS else STARS
    return [Request(star, page) for page in range(1, page_depth + 1) for star in stars]


def get_used_requests(mode: RunMode, page_depth: int | None = None) -> list[Request]:
    """Return the requests whose pages a mode uses. Four- and five-star pages after the first are unused."""
    return [
        r
        for r in get_requests(mode, page_depth)
        if r.page in (None, 1) or r.star in CRITICAL_STARS
    ]


def request_array(
    requests: Sequence[Request], layout: SiteLayout = DEFAULT_LAYOUT
) -> Column:
    """Return the requests as a constant array of ``request_no``, ``star``, ``page`` and url ``query`` structs."""
    grid = [
        {"request_no": request_no, **request._asdict(), "query": layout.query(request)}
        for request_no, request in enumerate(requests, 1)
    ]
    return F.from_json(
        F.lit(json.dumps(grid)),
        "array<struct<request_no int, star int, page int, query string>>",
    )


def with_requests(
    stems: DataFrame, requests: Sequence[Request], layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Explode each ``stem`` row into one row per request, adding ``request_no``, ``star``, ``page`` and ``url``."""
    expanded = stems.select("*", F.inline(request_array(requests, layout)))
    return expanded.withColumn(
        "url", build_request_url(F.col("stem"), F.col("query"))
    ).drop("query")


def build_request_grid(
    products: DataFrame,
    mode: RunMode,
    page_depth: int | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build the urls that the fetcher must capture for every product in the given mode."""
    return with_requests(products, get_requests(mode, page_depth), layout).select(
        "merchandise",
        F.lit(int(mode)).alias("run_mode"),
        "request_no",
        "star",
        "page",
        "url",
    )
