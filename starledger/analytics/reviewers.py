"""Analytics on the authors of critical reviews and on products linked by shared reviewers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import fingerprint, has_text, wording
from starledger.functions.urls import stem
from starledger.operators.graph import connected_components, link_to_min_node
from starledger.operators.overlap import find_overlapping_pairs
from starledger.operators.reviews import filter_named_reviewers, deduplicate_reviews
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

# 2^14 registers give HyperLogLog a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def build_reviewer_profiles(reviews: DataFrame, min_products: int = 2) -> DataFrame:
    """Return one row per reviewer with critical reviews of at least ``min_products`` products.

    Grouping sets count each reviewer's reviews per product and per day; a second aggregation rolls up both.
    """
    product_keys = ["customer", "merchandise"]
    day_keys = ["customer", "review_date"]
    review_counts = (
        deduplicate_reviews(filter_named_reviewers(reviews))
        .groupingSets(
            [product_keys, day_keys], "customer", "merchandise", "review_date"
        )
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )

    def sum_over_products(col_name: str) -> Column:
        return F.sum(F.when(F.col("merchandise").isNotNull(), F.col(col_name)))

    profiles = review_counts.groupBy("customer").agg(
        sum_over_products("reviews").alias("review_count"),
        F.count("merchandise").alias("products"),
        (sum_over_products("stars") / sum_over_products("reviews")).alias(
            "mean_rating"
        ),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.max(
            F.when(F.col("review_date").isNotNull(), F.col("reviews")).otherwise(0)
        ).alias("busiest_day_count"),
    )
    return profiles.filter(F.col("products") >= min_products)


def estimate_monthly_reach(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and products per month, plus cumulative distinct reviewers.

    The cumulative count merges monthly HyperLogLog sketches, so the unpartitioned window has only one row per month.
    """
    monthly_sketches = (
        filter_named_reviewers(reviews)
        .filter(F.col("review_date").isNotNull())
        .groupBy(F.trunc("review_date", "month").alias("month_start"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("customer"), _HLL_LG_CONFIG_K).alias("people"),
            F.hll_sketch_agg(F.xxhash64("merchandise"), _HLL_LG_CONFIG_K).alias(
                "names"
            ),
        )
    )
    cumulative_sketch = F.hll_union_agg("people").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        F.hll_sketch_estimate("people").alias("reviewers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("reviewers_to_date"),
        F.hll_sketch_estimate("names").alias("products"),
    )


def find_review_campaigns(
    reviews: DataFrame, min_reviewers: int = 3, min_length: int = 60
) -> DataFrame:
    """Find long comments posted under at least ``min_reviewers`` reviewer names, ignoring case and spacing."""
    return (
        filter_named_reviewers(reviews)
        .withColumn("wording", wording(F.col("comment")))
        .filter(F.length("wording") >= min_length)
        .groupBy("wording")
        .agg(
            F.count_distinct("customer").alias("reviewers"),
            F.count_distinct("merchandise").alias("products"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
        .filter(F.col("reviewers") >= min_reviewers)
    )


def find_co_reviewed_products(reviews: DataFrame, min_shared: int = 2) -> DataFrame:
    """Find product pairs with at least ``min_shared`` reviewers in common; ``overlap`` is their Jaccard similarity."""
    product_reviewers = (
        filter_named_reviewers(reviews)
        .select("merchandise", "customer")
        .toDF("owner", "item")
    )
    reviewer_counts = product_reviewers.groupBy("owner").agg(F.count_distinct("item"))
    pairs = find_overlapping_pairs(product_reviewers, min_shared)
    pairs = skew_aware_join(
        pairs, reviewer_counts.toDF("owner_a", "size_a"), ["owner_a"]
    )
    pairs = skew_aware_join(
        pairs, reviewer_counts.toDF("owner_b", "size_b"), ["owner_b"]
    )
    shared_count = F.col("shared")
    return pairs.select(
        F.col("owner_a").alias("merchandise_a"),
        F.col("owner_b").alias("merchandise_b"),
        shared_count.alias("shared_reviewers"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "overlap"
        ),
    )


def find_reviewer_rings(
    reviews: DataFrame, min_products: int = 3, within_days: int = 3, min_size: int = 3
) -> DataFrame:
    """Find groups of reviewers who give one star to the same products at most ``within_days`` days apart.

    Two reviewers share an edge if they do so on at least ``min_products`` products. A ring is a connected component.
    """
    one_star_reviews = filter_named_reviewers(reviews).filter(
        (F.col("rating") == 1) & F.col("review_date").isNotNull()
    )
    # Explode each review over its date and the next within_days days, so two reviews are in range
    # if and only if they share a day.
    epoch_day = F.unix_date("review_date")
    review_days = one_star_reviews.select(
        F.col("customer").alias("owner"),
        F.col("merchandise").alias("item"),
        F.explode(F.sequence(epoch_day, epoch_day + within_days)).alias("day"),
    )
    edges = materialize(
        find_overlapping_pairs(review_days, min_products).drop("shared")
    )
    degrees = (
        edges.select(F.explode(F.array("owner_a", "owner_b")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = (
        connected_components(edges)
        .filter(F.col("size") >= min_size)
        .join(degrees, "node")
    )
    return members.select("node", "component", "size", "count").toDF(
        "customer", "ring", "ring_size", "links"
    )


def group_product_families(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Group product names into families linked by a shared URL stem or an identical review from a named reviewer."""
    node = F.col("merchandise").alias("node")
    stem_keys = catalog.dropna().select(
        node, fingerprint(stem(F.col("url")).alias("stem")).alias("key")
    )
    eligible_reviews = filter_named_reviewers(reviews).filter(
        F.col("review_date").isNotNull() & has_text(F.col("comment"))
    )
    review_keys = eligible_reviews.select(
        node, fingerprint("customer", "review_date", "rating", "comment").alias("key")
    )
    components = connected_components(
        link_to_min_node(stem_keys.union(review_keys).distinct())
    )

    all_nodes = catalog.select(node).union(reviews.select(node)).dropna().distinct()
    return all_nodes.join(components, "node", "left").select(
        F.col("node").alias("merchandise"),
        F.coalesce("component", "node").alias("family"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )
