"""Filter, order, replace and diff stored reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import is_named
from starledger.operators.skew import skew_aware_join, with_prefix_sum
from starledger.schemas import CRITICAL_STARS, REVIEW_CONTENT_COLUMNS, REVIEW_KEY

_RANGE_BUCKET_BITS = 12


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by content, regardless of where they were stored."""
    return reviews.select(*REVIEW_CONTENT_COLUMNS).distinct()


def filter_named_reviewers(reviews: DataFrame) -> DataFrame:
    """Keep the reviews whose display name can identify a reviewer."""
    return reviews.filter(is_named(F.col("customer")))


def filter_below_four_stars(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("rating") <= max(CRITICAL_STARS))


def filter_one_to_three_stars(reviews: DataFrame) -> DataFrame:
    """Filter like ``filter_below_four_stars``, but also drop out-of-range ratings."""
    return reviews.filter(F.col("rating").isin(*CRITICAL_STARS))


def range_bucket(column_name: str) -> Column:
    """Bucket a page or position number into ranges of 4096, to split a group too large for one task."""
    return F.shiftright(column_name, _RANGE_BUCKET_BITS)


def with_row_numbers(reviews: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``row_no``, numbering each product's rows by page, rating and position.

    Rows are numbered within their page and offset by the row counts of the preceding pages, so the
    text of a product with very many reviews is never shuffled to a single task.
    """
    partition_keys = ["merchandise", "page", "rating", "stretch"]
    bucketed = reviews.withColumn("stretch", range_bucket("position"))
    sizes = (
        bucketed.select(*partition_keys, "position")
        .distinct()
        .groupBy(*partition_keys)
        .count()
    )
    offsets = with_prefix_sum(
        sizes, ["merchandise"], range_bucket("page"), partition_keys[1:]
    ).drop("count")
    numbered = bucketed.distinct().withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy("position")),
    )
    row_no = (F.col("rows_before") + F.col("row_no")).cast("int")
    return numbered.join(offsets, partition_keys).select(
        *reviews.columns, row_no.alias("row_no")
    )


def replace_reviews(
    stored: DataFrame, refreshed_products: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Replace the stored reviews of ``refreshed_products`` with the ``incoming`` rows.

    The products are passed separately, because one whose pages show no reviews has no incoming rows
    but must still have its old ones deleted. The ``refreshed`` column flags the incoming rows.
    """
    retained = skew_aware_join(
        stored, refreshed_products.select("merchandise"), ["merchandise"], "left_anti"
    ).distinct()
    return retained.withColumn("refreshed", F.lit(False)).unionByName(
        incoming.withColumn("refreshed", F.lit(True))
    )


def fill_null_texts(stored: DataFrame) -> DataFrame:
    """Fill null text columns with empty strings, matching what the source pages showed."""
    return stored.fillna("", subset=["customer", "comment", "overall"])


def review_changes(
    stored: DataFrame, refreshed_products: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the reviews that ``replace_reviews`` would add, remove or edit, ignoring page and position changes."""
    existing = skew_aware_join(
        fill_null_texts(stored),
        refreshed_products.select("merchandise"),
        ["merchandise"],
        "left_semi",
    )
    combined = existing.withColumn("is_fresh", F.lit(False)).unionByName(
        incoming.withColumn("is_fresh", F.lit(True))
    )

    def get_first_comment(condition: Column) -> Column:
        return F.min_by("comment", F.when(condition, F.struct("page", "position")))

    compared = combined.groupBy(*REVIEW_KEY).agg(
        get_first_comment(~F.col("is_fresh")).alias("old_comment"),
        get_first_comment(F.col("is_fresh")).alias("new_comment"),
    )
    old = F.col("old_comment")
    new = F.col("new_comment")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("edited")
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        *REVIEW_KEY, change_type.alias("change_type"), old, new
    )
