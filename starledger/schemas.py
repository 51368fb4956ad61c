"""Table schemas, key columns and constants for column values."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STARS = (1, 2, 3, 4, 5)
CRITICAL_STARS = (1, 2, 3)
STAR_COLUMNS = tuple(f"star_{star}" for star in STARS)
MAX_PAGE_DEPTH = 5
REVIEWS_PER_PAGE = 10

# Values of the status column.
OK = "ok"
DEFAULTED = "defaulted"
BAD_COUNT = "bad_count"
BAD_DATE = "bad_date"
NO_CAPTURE = "no_capture"

# Placeholder for a review text field whose HTML element is missing.
MISSING_TEXT = "NoneValue"
# The shop's default display name for customers who have not set one.
DEFAULT_CUSTOMER = "Shop Customer"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CATALOG_SCHEMA = _table(merchandise=StringType(), url=StringType())

CAPTURES_SCHEMA = _table(
    capture_id=LongType(),
    url=StringType(),
    snapshot_date=DateType(),
    fetched_at=TimestampType(),
    html=StringType(),
)

RATING_HISTORY_SCHEMA = _table(
    merchandise=StringType(),
    snapshot_date=DateType(),
    run_seq=LongType(),
    star=IntegerType(),
    rating_count=LongType(),
    status=StringType(),
)

REVIEWS = _table(
    merchandise=StringType(),
    review_date=DateType(),
    customer=StringType(),
    rating=IntegerType(),
    comment=StringType(),
    overall=StringType(),
    page=IntegerType(),
    position=IntegerType(),
    status=StringType(),
)

RATING_SHEETS_SCHEMA = _table(
    merchandise=StringType(), row_no=IntegerType(), cells=ArrayType(StringType())
)

RUN_REQUESTS_SCHEMA = _table(
    run_seq=LongType(),
    snapshot_date=DateType(),
    run_mode=StringType(),
    page_depth=StringType(),
)

INPUT_SCHEMAS = {
    "product_catalog": CATALOG_SCHEMA,
    "captures": CAPTURES_SCHEMA,
    "rating_history": RATING_HISTORY_SCHEMA,
    "reviews": REVIEWS,
    "rating_sheets": RATING_SHEETS_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
}

# Keys for a product snapshot and for one row within it. History rows with the same HISTORY_KEY are duplicates.
SNAPSHOT_KEY = ["merchandise", "snapshot_date", "run_seq"]
HISTORY_KEY = [*SNAPSHOT_KEY, "star"]

# A stored review's position, in request order. Review rows with the same key are duplicates.
REVIEW_POSITION_KEY = ["merchandise", "page", "rating", "position"]
# Reviews have no ID. This natural key is stable across body edits; adding the body identifies one version.
REVIEW_KEY = ["merchandise", "review_date", "customer", "rating", "overall"]
REVIEW_CONTENT_COLUMNS = [*REVIEW_KEY, "comment"]
