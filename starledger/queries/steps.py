"""Individual pipeline steps as queries over full tables, for inspecting a run without executing it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import dates, parsing, urls
from starledger.functions.text import or_placeholder
from starledger.layout import COUNT_FIELDS, DEFAULT_LAYOUT
from starledger.operators import catalog, pages, reviews, sheets, snapshots
from starledger.operators.extraction import parse_rating_count
from starledger.operators.readings import (
    Run,
    history_rows,
    has_all_critical_pages,
    review_rows,
    collect_run_pages,
)
from starledger.operators.requests import (
    RunMode,
    validate_page_depth,
    build_request_grid,
    get_used_requests,
)
from starledger.operators.skew import skew_aware_join
from starledger.plans.intake import list_new_products
from starledger.plans.runs import refresh_reviews
from starledger.plans.workspace import Workspace
from starledger.queries import RUN_DATE
from starledger.schemas import (
    CRITICAL_STARS,
    REVIEW_POSITION_KEY,
    REVIEWS,
    SNAPSHOT_KEY,
)
from starledger.sources.inputs import DataSource, InputTables
from starledger.sources.scratch import materialize


def scan_catalog(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the catalog's product names and URLs as strings."""
    return InputTables.of(spark, data).catalog()


def validate_catalog(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count catalog rows by validation result. Raises if the catalog is empty or has the wrong columns."""
    return catalog.summarize_catalog(InputTables.of(spark, data).filled_catalog())


def new_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the catalog rows whose product name has no rating history yet."""
    return list_new_products(Workspace.trial(spark, data))


def seed_star_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build five empty star rows for each product with no rating history yet."""
    return catalog.star_frames(
        new_products(spark, data).select("merchandise").distinct()
    )


def rewrite_url(spark: SparkSession, data: DataSource) -> DataFrame:
    """Add the URL of the product's unfiltered review list to each catalog row."""
    review_list_url = urls.build_request_url(
        urls.stem(F.col("url")), F.lit(DEFAULT_LAYOUT.base_query)
    )
    return (
        InputTables.of(spark, data)
        .catalog()
        .withColumn("review_list_url", review_list_url)
    )


def rating_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the five request URLs per product for ratings mode."""
    return build_request_grid(
        catalog.products(InputTables.of(spark, data).catalog()), RunMode.RATINGS
    )


def review_requests(
    spark: SparkSession, data: DataSource, page_depth: int = 5
) -> DataFrame:
    """Build the request URLs for reviews mode, covering stars 1 to 3."""
    return build_request_grid(
        catalog.products(InputTables.of(spark, data).catalog()),
        RunMode.REVIEWS,
        page_depth,
    )


def combined_requests(
    spark: SparkSession, data: DataSource, page_depth: int = 5
) -> DataFrame:
    """Build the request URLs for combined mode, covering all five stars."""
    return build_request_grid(
        catalog.products(InputTables.of(spark, data).catalog()),
        RunMode.COMBINED,
        page_depth,
    )


def scan_captures(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each distinct capture with the size of its HTML."""
    return pages.get_capture_sizes(InputTables.of(spark, data).captures())


def attach_pages(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Left join a combined run's requests to their captures. Unmatched requests get nulls."""
    page_index = pages.build_page_index(
        scan_captures(spark, data).filter(dates.snapshot_date_in([run_date]))
    )
    requests = combined_requests(spark, data, page_depth).drop("run_mode", "request_no")
    return skew_aware_join(
        requests, page_index.drop("snapshot_date", "attempts"), ["url"], "left"
    )


def parse_count(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each distinct text per count element, with its capture count and parsed rating count."""
    fields = pages.extract_capture_fields(
        InputTables.of(spark, data).captures(), COUNT_FIELDS
    )
    unpivoted = fields.unpivot([], list(COUNT_FIELDS), "element", "text").dropna(
        subset="text"
    )
    text_counts = unpivoted.groupBy("element", "text").agg(
        F.count("*").alias("capture_count")
    )
    return text_counts.withColumn("rating_count", parsing.parse_count(F.col("text")))


def parse_review_date(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each distinct review date string with its block count and parsed date."""
    text_counts = (
        _load_review_blocks(spark, data)
        .groupBy("date_text")
        .agg(F.count("*").alias("block_count"))
    )
    return text_counts.withColumn(
        "review_date", parsing.parse_review_date(F.col("date_text"))
    )


def text_or_sentinel(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each review block's author and body, filling missing elements with the placeholder."""
    text_columns = (
        or_placeholder(F.col(name)).alias(name) for name in ("customer", "comment")
    )
    return _load_review_blocks(spark, data).select(
        "capture_id", "position", *text_columns
    )


def review_title(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return both title elements of each review block and the resolved title."""
    title = or_placeholder(F.col("title_a"), F.col("title_span")).alias("overall")
    return _load_review_blocks(spark, data).select(
        "capture_id", "position", "title_a", "title_span", title
    )


def extract_counts_and_reviews(
    spark: SparkSession, data: DataSource, page_depth: int = 5
) -> DataFrame:
    """Extract combined-mode fields in one parse: the rating count on page 1 and review blocks for stars 1 to 3."""
    requests = get_used_requests(RunMode.COMBINED, page_depth)
    listing_pages = pages.collect_listing_pages(
        InputTables.of(spark, data).captures(), requests, ["count_class", "blocks"]
    )
    count, status = parse_rating_count(
        F.lit(True), F.col("count_class"), absent_is_zero=F.lit(False)
    )
    return listing_pages.select("stem", "snapshot_date", F.inline("pages")).select(
        "stem",
        "snapshot_date",
        "star",
        "page",
        "capture_id",
        F.when(F.col("page") == 1, count).alias("rating_count"),
        F.when(F.col("page") == 1, status).alias("status"),
        F.when(F.col("star").isin(*CRITICAL_STARS), F.col("blocks")).alias("blocks"),
    )


def first_page_only(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a combined run's star counts, which use only the first page for each star."""
    return history_rows(
        _load_run_pages(InputTables.of(spark, data), Run(RunMode.COMBINED, run_date, 1))
    ).drop("run_seq")


def flatten_reviews(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Flatten each product's pages into review rows, even if some pages are missing. Duplicates are kept."""
    run_pages = _load_run_pages(
        InputTables.of(spark, data), Run(RunMode.REVIEWS, run_date, page_depth)
    )
    return review_rows(run_pages).select(*REVIEWS.fieldNames())


def critical_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the captured reviews rated below four stars. Pages for other stars are not parsed."""
    return pages.extract_capture_reviews(
        InputTables.of(spark, data).captures(), RunMode.REVIEWS
    )


def limit_page_depth(
    spark: SparkSession, data: DataSource, page_depth: int = 2
) -> DataFrame:
    """Return the distinct stored reviews from pages 1 through ``page_depth``."""
    validate_page_depth(page_depth)
    return (
        InputTables.of(spark, data)
        .reviews()
        .filter(F.col("page").between(1, page_depth))
        .distinct()
    )


def order_reviews(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign each stored review its row number on the product's sheet."""
    return reviews.with_row_numbers(
        InputTables.of(spark, data).reviews().select(*REVIEW_POSITION_KEY)
    )


def append_rating_snapshot(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Append a ratings run in a trial workspace and return the full history."""
    workspace = Workspace.trial(spark, data)
    run = Run(RunMode.RATINGS, run_date, run_seq=workspace.history.next_run_seq())
    workspace.history.append(history_rows(_load_run_pages(workspace.inputs, run)))
    return workspace.history.read()


def replace_reviews(
    spark: SparkSession,
    data: DataSource,
    run_date: date = RUN_DATE,
    page_depth: int = 5,
) -> DataFrame:
    """Return the review table after refreshing the products that have all their critical-star pages."""
    workspace = Workspace.trial(spark, data)
    run_pages = _load_run_pages(
        workspace.inputs, Run(RunMode.REVIEWS, run_date, page_depth)
    )
    refresh_reviews(workspace, materialize(run_pages.filter(has_all_critical_pages())))
    return workspace.reviews.read()


def star_histogram(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five star counts per product and run."""
    return snapshots.build_run_histograms(InputTables.of(spark, data).history())


def total_ratings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the total rating count per product and run."""
    return _load_run_snapshots(spark, data).select(*SNAPSHOT_KEY, "total")


def average_rating(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the average rating per product and run, using spreadsheet rounding."""
    return _load_run_snapshots(spark, data).select(*SNAPSHOT_KEY, "average")


def average_rating_float(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the average rating per product and run, using Python's float rounding."""
    return _load_run_snapshots(spark, data).select(*SNAPSHOT_KEY, "average_float")


def rating_snapshot(spark: SparkSession, data: DataSource) -> DataFrame:
    """Unpivot the snapshot of each product and run into the seven rows of a sheet column."""
    return sheets.unpivot_snapshots(_load_run_snapshots(spark, data), SNAPSHOT_KEY)


def snapshot_label(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the sheet column header per product and run."""
    runs = InputTables.of(spark, data).history().select(*SNAPSHOT_KEY).distinct()
    return runs.withColumn("label", dates.date_label(F.col("snapshot_date")))


def rating_history_wide(spark: SparkSession, data: DataSource) -> DataFrame:
    """Pivot all rating sheets into one table with a column per run date, oldest first."""
    tables = InputTables.of(spark, data)
    return sheets.pivot_sheets_by_date(
        materialize(
            sheets.rating_sheets(catalog.products(tables.catalog()), tables.history())
        )
    )


def normalize_header(spark: SparkSession, data: DataSource) -> DataFrame:
    """Strip the time of day from each legacy workbook header and parse its date, if any."""
    return sheets.parse_sheet_headers(InputTables.of(spark, data).sheets())


def _load_run_pages(tables: InputTables, run: Run) -> DataFrame:
    return collect_run_pages(
        catalog.products(tables.catalog()), tables.captures(), [run]
    )


def _load_review_blocks(spark: SparkSession, data: DataSource) -> DataFrame:
    fields = pages.extract_capture_fields(
        InputTables.of(spark, data).captures(), ["blocks"]
    )
    return fields.select(
        "capture_id", F.posexplode("blocks").alias("position", "block")
    ).select("*", "block.*")


def _load_run_snapshots(spark: SparkSession, data: DataSource) -> DataFrame:
    return snapshots.build_run_snapshots(InputTables.of(spark, data).history())
