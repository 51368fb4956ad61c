"""Validate catalog rows and reconcile them with the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import urls
from starledger.operators.skew import skew_aware_join
from starledger.schemas import STARS

ACCEPTED = "accepted"


def products(catalog: DataFrame) -> DataFrame:
    """Return ``merchandise``, ``url`` and ``stem`` for product names with exactly one distinct URL."""
    return (
        catalog.dropna()
        .groupBy("merchandise")
        .agg(F.min("url").alias("url"), F.max("url").alias("last_url"))
        .filter(F.col("url") == F.col("last_url"))
        .select("merchandise", "url", urls.stem(F.col("url")).alias("stem"))
    )


def classify_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Return each distinct catalog row with its number of ``copies`` and its validation ``verdict``."""
    entries = catalog.groupBy("merchandise", "url").agg(F.count("*").alias("copies"))
    url_counts = entries.groupBy("merchandise").agg(F.count("url").alias("urls"))
    url = F.col("url")
    verdict = (
        F.when(F.col("merchandise").isNull(), "no_name")
        .when(url.isNull(), "no_url")
        .when(F.col("urls") > 1, "conflict")
        .otherwise(ACCEPTED)
    )
    return skew_aware_join(entries, url_counts, ["merchandise"]).select(
        "merchandise",
        "url",
        "copies",
        verdict.alias("verdict"),
        urls.has_marker(url).alias("has_marker"),
        urls.stem(url).alias("stem"),
    )


def summarize_catalog(catalog: DataFrame) -> DataFrame:
    """Count the rows, distinct entries and entries whose URL lacks the marker, for each verdict."""
    return (
        classify_catalog_rows(catalog)
        .groupBy("verdict")
        .agg(
            F.sum("copies").alias("catalog_rows"),
            F.count("*").alias("entries"),
            F.count_if(~F.col("has_marker")).alias("without_marker"),
        )
    )


def find_new_products(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Return catalog rows, including duplicates, with a non-null product name that is not in ``stored``."""
    named_rows = catalog.filter(F.col("merchandise").isNotNull())
    return skew_aware_join(
        named_rows,
        stored.select("merchandise").distinct(),
        ["merchandise"],
        "left_anti",
    )


def star_frames(product_names: DataFrame) -> DataFrame:
    """Expand each input row into five star rows with null counts, to be populated by the product's first run."""
    return product_names.select(
        "merchandise",
        F.explode(F.lit(list(STARS))).alias("star"),
        F.lit(None).cast("bigint").alias("rating_count"),
    )


def reconcile(catalog: DataFrame, history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return every product name in the catalog or stored tables with its ``state``: new, known or retired."""
    combined = (
        catalog.select("merchandise", F.lit(True).alias("listed"))
        .unionByName(
            history.select("merchandise", "snapshot_date"), allowMissingColumns=True
        )
        .unionByName(
            reviews.select("merchandise", F.lit(True).alias("reviewed")),
            allowMissingColumns=True,
        )
    )
    product_summary = (
        combined.filter(F.col("merchandise").isNotNull())
        .groupBy("merchandise")
        .agg(
            F.count("listed").alias("catalog_rows"),
            (F.count("snapshot_date") > 0).alias("has_history"),
            (F.count("reviewed") > 0).alias("has_reviews"),
            F.max("snapshot_date").alias("last_snapshot_date"),
        )
    )
    state = (
        F.when(F.col("catalog_rows") == 0, "retired")
        .when(F.col("has_history"), "known")
        .otherwise("new")
    )
    return product_summary.select(
        "merchandise",
        "catalog_rows",
        "has_history",
        "has_reviews",
        state.alias("state"),
        "last_snapshot_date",
    )
