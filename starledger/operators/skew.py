"""Joins, rankings and prefix sums that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, so that adaptive execution can split a hot key.

    Spark splits a skewed partition only if both sides come straight out of a shuffle and no later
    step depends on the join's partitioning. The join would otherwise reuse a per-key aggregate's
    partitioning and pin a hot key to one task. Null-safe keys hash differently, which prevents
    that; null keys therefore match each other. Small sides are still broadcast based on size.
    """
    aliases = {key: f"_per_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 256,
) -> DataFrame:
    """Join small rows to large lookup rows, salting hot keys to spread them across tasks.

    Adaptive execution detects skew from a join's input size, so it misses a key whose rows only
    become large after the join. Only hot keys are salted, and only their lookup rows are replicated.
    If there are no hot keys, the large rows keep the partitioning from their aggregation.
    """
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = salt_counts.filter(F.col("_salts") > 1)
    num_salts = F.coalesce("_salts", F.lit(1))
    if hot_keys.isEmpty():
        return df.join(lookup, list(keys), how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return skew_aware_join(side, hot_keys, keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted = with_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is at most 32 MB as JSON; otherwise leave it to be shuffled.

    The extra job pays off when the other join side holds long texts. ``df`` is computed twice, so materialize it first.
    """
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if size_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark turns the filter into a limit on both sides of the shuffle, so each task emits at most
    ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_prefix_sum(
    counts: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``rows_before``: the sum of ``count`` over the preceding rows of the same group.

    This is a two-level prefix sum. ``bucket`` must be non-decreasing along ``order_by``; each bucket is summed
    in its own task, and only a group's bucket subtotals are shuffled to a single partition.
    """

    def sum_preceding(
        partition_keys: Sequence[str], ordering: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(window) - F.col("count")

    bucket_keys = [*keys, "_band"]
    bucketed = counts.withColumn("_band", bucket)
    subtotals = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    offsets = subtotals.select(
        *bucket_keys, sum_preceding(keys, ["_band"]).alias("_offset")
    )
    local_sums = bucketed.withColumn(
        "rows_before", sum_preceding(bucket_keys, order_by)
    )
    joined = skew_aware_join(local_sums, offsets, bucket_keys)
    return joined.withColumn(
        "rows_before", F.col("rows_before") + F.col("_offset")
    ).drop("_band", "_offset")
