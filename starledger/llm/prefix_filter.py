"""Prune large groups of shingle sets to the candidates that can meet a Jaccard threshold, with no false negatives.

Implements the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). With shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter of their
suffixes starting at the first shared shingle. For texts that share a template, or heavily edited copies,
that suffix is too short, so they are pruned without a pairwise comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

# A shingle is common if at least 1 in N nodes of its group may match on it.
_COMMON_ONE_IN = 16


def find_candidate_groups(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate groups (group, node) such that any two similar sets with different labels share a group.

    ``shingle_sets`` has the columns group, node, label and shingles. Nodes that may match on a shingle form
    a group, deduplicated across shingles with the same nodes. The node sets of common shingles overlap
    heavily, so those nodes stay in their original group.
    """
    size, suffix_len = F.col("size"), F.col("left")

    def compute_margin(overlap: Column, total_size: Column) -> Column:
        """Return a margin that is non-negative iff two sets with this overlap and total size meet the threshold."""
        return (
            overlap * (threshold.numerator + threshold.denominator)
            - total_size * threshold.numerator
        )

    postings = shingle_sets.select(
        "group",
        "node",
        "label",
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    postings = postings.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared = skew_aware_join(
        postings,
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        ["shingle"],
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = shared.withColumn("left", frequency_rank.cast("long")).drop("count")
    prefixes = materialize(
        ranked.filter(compute_margin(suffix_len, size + suffix_len) >= 0)
    )

    keys = ["group", "shingle"]
    has_mixed_labels = (F.min("label") != F.max("label")).alias("is_contested")
    bound_aggs = F.min(size).alias("least_size"), F.max(
        compute_margin(suffix_len, 2 * size)
    ).alias("most_surplus")
    bounds = (
        prefixes.groupBy(*keys)
        .agg(has_mixed_labels, *bound_aggs)
        .filter("is_contested")
    )
    may_match = (compute_margin(suffix_len, size + F.col("least_size")) >= 0) & (
        compute_margin(suffix_len, 2 * size) + F.col("most_surplus") >= 0
    )
    candidates = materialize(
        skew_aware_join(prefixes, bounds, keys)
        .filter(may_match)
        .select(*keys, "node", "label")
    )

    node_set_hash = F.bit_xor(F.xxhash64("node")).alias("who")
    shingle_stats = (
        candidates.groupBy(*keys)
        .agg(has_mixed_labels, F.count("*").alias("holders"), node_set_hash)
        .filter("is_contested")
    )
    group_sizes = prefixes.groupBy("group").agg(F.count_distinct("node").alias("crowd"))
    target = F.when(
        F.col("holders") * _COMMON_ONE_IN >= F.col("crowd"), F.col("group")
    ).otherwise(F.col("who"))
    targets = skew_aware_join(shingle_stats, group_sizes, ["group"]).select(
        *keys, target.alias("target")
    )
    return (
        skew_aware_join(candidates, targets, keys)
        .select(F.col("target").alias("group"), "node")
        .distinct()
    )
