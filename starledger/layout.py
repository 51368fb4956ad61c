"""URL format and HTML selectors for the storefront site.

Both change occasionally, so they are configurable: pass a custom ``SiteLayout`` to a
``Workspace`` or to the page operators.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from starledger.operators.markup import Selector

# Catalog URLs are truncated at the first occurrence of this marker; request URLs append it to the stem.
URL_MARKER = "ie=UTF8"
# Appears only on the site's bot challenge page.
BLOCKED_MARKER = 'id="robot-check"'

COUNT_FIELDS = ("count_hook", "count_class")
BLOCK_FIELDS = ("date_text", "customer", "comment", "title_a", "title_span")

# Selectors for the rating count, the review block and the fields of a review.
SELECTORS = {
    "count_hook": Selector("div", "data-hook", "cr-filter-info-review-rating-count"),
    "count_class": Selector("div", "class", "a-row a-spacing-base a-size-base"),
    "block": Selector("div", "data-hook", "review"),
    "date_text": Selector("span", "data-hook", "review-date"),
    "customer": Selector("span", "class", "a-profile-name", among=True),
    "comment": Selector("span", "data-hook", "review-body"),
    "title_a": Selector("a", "data-hook", "review-title"),
    "title_span": Selector("span", "data-hook", "review-title"),
}


class Request(NamedTuple):
    """A request for one page of a product's reviews. Rating requests have no page number."""

    star: int
    page: int | None = None


@dataclass(frozen=True)
class SiteLayout:
    """The site's query string templates, filter slugs for stars 1 to 5, and HTML selectors."""

    base_query: str = "&reviewerType=all_reviews"
    page_query: str = "&sortBy=recent&pageNumber={page}"
    star_query: str = "&filterByStar={slug}"
    star_slugs: tuple[str, ...] = (
        "one_star",
        "two_star",
        "three_star",
        "four_star",
        "five_star",
    )
    selectors: Mapping[str, Selector] = field(default_factory=SELECTORS.copy)

    def query(self, request: Request) -> str:
        """Build the query string that follows the marker in a request URL."""
        pagination = (
            "" if request.page is None else self.page_query.format(page=request.page)
        )
        return (
            self.base_query
            + pagination
            + self.star_query.format(slug=self.star_slugs[request.star - 1])
        )


DEFAULT_LAYOUT = SiteLayout()
