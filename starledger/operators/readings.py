"""Build *readings*: the parsed pages for each product and run.

``collect_run_pages`` does all the page parsing and the only join. History rows, review rows
and error lists are then derived row by row from its result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal, snapshot_date_in
from starledger.functions.parsing import parse_count
from starledger.layout import DEFAULT_LAYOUT, SiteLayout
from starledger.operators.extraction import (
    explode_reviews,
    parse_rating_count,
    count_invalid_dates,
)
from starledger.operators.pages import collect_listing_pages
from starledger.operators.requests import (
    RunMode,
    validate_page_depth,
    get_used_requests,
    with_requests,
)
from starledger.operators.skew import join_salted
from starledger.schemas import (
    BAD_COUNT,
    BAD_DATE,
    CRITICAL_STARS,
    NO_CAPTURE,
    SNAPSHOT_KEY,
    STARS,
)

_FIELDS_BY_MODE = {
    RunMode.RATINGS: {"count_hook"},
    RunMode.REVIEWS: {"blocks"},
    RunMode.COMBINED: {"count_class", "blocks"},
}


@dataclass(frozen=True)
class Run:
    """One pass over the catalog using a single date's pages. ``run_seq`` is the run number in its history rows."""

    mode: RunMode
    snapshot_date: date
    page_depth: int | None = None
    run_seq: int | None = None

    def __post_init__(self):
        if RunMode(self.mode) != RunMode.RATINGS:
            validate_page_depth(self.page_depth)

    def as_struct(self) -> Column:
        return F.struct(
            F.lit(int(self.mode)).alias("run_mode"),
            date_literal(self.snapshot_date).alias("snapshot_date"),
            F.lit(self.page_depth).cast("int").alias("page_depth"),
            F.lit(self.run_seq).cast("bigint").alias("run_seq"),
        )


def collect_run_pages(
    products: DataFrame,
    captures: DataFrame,
    runs: Sequence[Run],
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return one row per product and run, with the run's parameters and the product's ``pages`` for that date.

    Pages are joined on stem instead of url, which avoids expanding the catalog into its request grid.
    Each page is parsed once, however many runs and aliases need it, and stems outside the catalog are skipped.
    """
    requests = list(
        dict.fromkeys(
            r for run in runs for r in get_used_requests(run.mode, run.page_depth)
        )
    )
    field_names = set().union(*(_FIELDS_BY_MODE[run.mode] for run in runs))
    run_captures = captures.filter(snapshot_date_in(run.snapshot_date for run in runs))
    product_runs = products.select(
        "merchandise", "stem", F.inline(F.array(*(run.as_struct() for run in runs)))
    )
    listing_pages = collect_listing_pages(
        run_captures, requests, field_names, layout, only=products.select("stem")
    )
    joined = join_salted(product_runs, listing_pages, ["stem", "snapshot_date"], "left")
    mode_pages = F.filter(
        "pages",
        lambda page: page["page"].isNull()
        == (F.col("run_mode") == int(RunMode.RATINGS)),
    )
    return joined.withColumn("pages", F.coalesce(mode_pages, F.array()))


def history_rows(readings: DataFrame) -> DataFrame:
    """Build five history rows, one per star, for each reading of a ratings or combined run.

    Ratings mode reads the rating pages and defaults a missing count to zero. Combined mode reads the
    first review page of each star, with a different selector and no default.
    """
    is_combined = F.col("run_mode") == int(RunMode.COMBINED)

    def to_count_entry(page: Column) -> Column:
        return F.struct(
            page["star"],
            F.when(is_combined, page["count_class"]).otherwise(page["count_hook"]),
        )

    count_pages = F.filter(
        "pages", lambda page: page["page"].eqNullSafe(F.when(is_combined, 1))
    )
    texts = readings.filter(F.col("run_mode") != int(RunMode.REVIEWS)).select(
        *SNAPSHOT_KEY,
        "run_mode",
        F.map_from_entries(F.transform(count_pages, to_count_entry)).alias(
            "count_texts"
        )
    )
    stars = texts.withColumn("star", F.explode(F.lit(list(STARS))))
    is_captured = F.array_contains(F.map_keys("count_texts"), F.col("star"))
    count_columns = parse_rating_count(
        is_captured,
        F.try_element_at("count_texts", "star"),
        absent_is_zero=~is_combined,
    )
    return stars.select(*SNAPSHOT_KEY, "star", *count_columns)


def _is_critical(page: Column) -> Column:
    return page["star"].isin(*CRITICAL_STARS) & (page["page"] <= F.col("page_depth"))


def _critical_pages() -> Column:
    return F.filter("pages", _is_critical)


def has_all_critical_pages() -> Column:
    """Return whether a reading has all its critical review pages. If any is missing, the stored reviews are kept."""
    is_complete = F.size(_critical_pages()) == len(CRITICAL_STARS) * F.col("page_depth")
    return (F.col("run_mode") != int(RunMode.RATINGS)) & is_complete


def review_rows(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the critical reviews from the readings' pages, with the review table's columns plus those in ``keep``."""
    pages = readings.select("merchandise", *keep, F.inline(_critical_pages()))
    return explode_reviews(pages.select("merchandise", *keep, "page", "star", "blocks"))


def review_row_count() -> Column:
    """Count the rows that ``review_rows`` produces for a reading."""
    return F.aggregate(
        _critical_pages(), F.lit(0), lambda acc, page: acc + F.size(page["blocks"])
    )


def find_run_errors(
    readings: DataFrame, run: Run, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the errors in a run's readings, one row per product, page and error type."""

    def count_page_errors(page: Column) -> Column:
        if run.mode == RunMode.COMBINED:
            bad_count = (page["page"] == 1) & parse_count(page["count_class"]).isNull()
        else:
            text = page["count_hook"]
            bad_count = (
                page["page"].isNull() & text.isNotNull() & parse_count(text).isNull()
            )
        bad_dates = F.when(_is_critical(page), count_invalid_dates(page["blocks"]))
        counts = F.create_map(
            F.lit(BAD_COUNT), bad_count.cast("int"), F.lit(BAD_DATE), bad_dates
        )
        return F.struct(F.array(page["star"], page["page"]), counts)

    checked = readings.select(
        "merchandise",
        "stem",
        F.map_from_entries(F.transform("pages", count_page_errors)).alias("faults"),
    )
    expected_pages = with_requests(
        checked, get_used_requests(run.mode, run.page_depth), layout
    )
    error_counts = F.coalesce(
        F.try_element_at("faults", F.array("star", "page")),
        F.create_map(F.lit(NO_CAPTURE), F.lit(1)),
    )
    errors = expected_pages.select(
        "merchandise",
        "star",
        "page",
        "url",
        F.explode(error_counts).alias("error", "occurrences"),
    )
    return errors.filter(F.col("occurrences") > 0).select(
        "merchandise",
        "star",
        "page",
        "error",
        "url",
        F.col("occurrences").cast("bigint"),
    )
