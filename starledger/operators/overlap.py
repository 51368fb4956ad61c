"""Exact set-overlap join: find owner pairs that share several items without a full self-join on frequent items.

An infrequent item generates only a few pairs per row. Frequent items are handled in two ways.

Two owners with few frequent items are joined on *combinations* of ``k`` of them, so only true matches join.

For an owner with many, combinations would be too numerous, and prefix filtering applies (Chaudhuri et
al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006): two owners that share ``k``
items still share one after each drops its ``k - 1`` most frequent (the *suffix*). The rest is the *prefix*.

Items that a pair was not joined on are checked afterwards in a verification step.
"""

from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.skew import skew_aware_join, top_n_per_group
from starledger.sources.scratch import materialize


def find_overlapping_pairs(
    owner_items: DataFrame,
    min_shared: int,
    frequency_threshold: int = 32,
    max_combinations: int = 600,
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with at least ``min_shared`` common items, and their ``shared`` count.

    ``owner_items`` has the columns ``owner`` and ``item``. Any other column, such as a day, is also part
    of the join key. The last two parameters tune performance and never affect the result.
    """
    shared_items = find_shared_items(owner_items)
    candidates = generate_candidate_pairs(
        shared_items, min_shared, frequency_threshold, max_combinations
    )
    viable = materialize(
        candidates.filter(F.col("shared") + F.size("unchecked") >= min_shared)
    )

    matches = viable.drop("unchecked").unionByName(
        _verify_unchecked_items(viable, shared_items)
    )
    totals = matches.groupBy("owner", "partner").agg(F.sum("shared").alias("shared"))
    return totals.filter(F.col("shared") >= min_shared).select(
        F.least("owner", "partner").alias("owner_a"),
        F.greatest("owner", "partner").alias("owner_b"),
        "shared",
    )


def find_shared_items(owner_items: DataFrame) -> DataFrame:
    """Return the distinct rows whose join key has multiple owners, with the owner count as ``crowd``."""
    return materialize(
        _with_owner_counts(owner_items.distinct(), _get_join_keys(owner_items))
    )


def generate_candidate_pairs(
    shared_items: DataFrame,
    min_shared: int,
    frequency_threshold: int = 32,
    max_combinations: int = 600,
) -> DataFrame:
    """Generate candidate pairs from ``find_shared_items``, with a partial ``shared`` count and ``unchecked`` items.

    The ``owner`` of a pair is the one whose prefix ends first, so shared items outside its suffix are in both prefixes.
    """
    join_keys = _get_join_keys(shared_items)
    is_frequent = F.col("rank").isNotNull()
    has_few = F.col("few").isNotNull()
    max_items = (
        next(
            size
            for size in count(min_shared)
            if comb(size, min_shared) > max_combinations
        )
        - 1
    )
    frequent = shared_items.filter(F.col("crowd") > frequency_threshold)
    ranks = frequent.groupBy("item").agg(
        F.struct(F.max("crowd").alias("crowd"), "item").alias("rank")
    )
    ranked = skew_aware_join(shared_items, ranks, ["item"], "left")
    owners = materialize(
        _collect_frequent_items(
            ranked.filter(is_frequent), join_keys, min_shared - 1, max_items
        )
    )

    prefix_end = F.get("reserve", 0)
    sort_key = F.struct(
        prefix_end.isNull().alias("is_whole"),
        prefix_end.alias("end"),
        "owner",
        has_few.alias("has_few"),
    )
    suffix_items = F.coalesce("reserve.item", F.array())
    frequent_items = F.array_distinct("few.item")
    owner_columns = (
        sort_key.alias("turn"),
        suffix_items.alias("set_aside"),
        frequent_items.alias("crowded_items"),
    )
    prefixes = (
        skew_aware_join(ranked, owners, ["owner"], "left")
        .filter(~F.array_contains(suffix_items, F.col("item")))
        .select(
            *join_keys,
            F.lit(0).alias("combination"),
            "crowd",
            *owner_columns,
            (is_frequent & has_few).alias("passive")
        )
    )
    # A combination is keyed by its first element and an odd hash, which never collides with the 0 used for single items.
    keys = [*join_keys, "combination"]
    digest = F.xxhash64("combination").bitwiseOR(1).alias("combination")
    combinations = _explode_combinations(owners, min_shared).select(
        *(F.col("combination")[0][name].alias(name) for name in join_keys),
        digest,
        *owner_columns
    )
    signatures = prefixes.unionByName(
        _with_owner_counts(combinations, keys).withColumn("passive", F.lit(False))
    )

    both_have_few = F.col("turn.has_few") & F.col("partner_turn.has_few")
    pair = F.col("turn.owner").alias("owner"), F.col("partner_turn.owner").alias(
        "partner"
    )
    unchecked = (
        F.when(both_have_few, F.col("crowded_items"))
        .otherwise(F.col("set_aside"))
        .alias("unchecked")
    )
    item = F.when(F.col("combination") == 0, F.col("item"))
    shared_count = F.count(item) if join_keys == ["item"] else F.count_distinct(item)
    return (
        _generate_pairs(materialize(signatures), keys)
        .groupBy(*pair, unchecked)
        .agg(shared_count.alias("shared"))
    )


def _get_join_keys(owner_items: DataFrame) -> list[str]:
    return [name for name in owner_items.columns if name not in ("owner", "crowd")]


def _with_owner_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    owner_counts = (
        df.groupBy(*keys).agg(F.count("*").alias("crowd")).filter(F.col("crowd") > 1)
    )
    return skew_aware_join(df, owner_counts, keys)


def _collect_frequent_items(
    frequent: DataFrame, join_keys: list[str], suffix_size: int, max_items: int
) -> DataFrame:
    """Collect each owner's suffix ranks as ``reserve``, and its rows as ``few`` if it has at most ``max_items``.

    The suffix is the ``suffix_size`` most frequent items, ranked globally by their maximum owner count.
    """
    capped_groups = top_n_per_group(
        frequent, ["owner"], join_keys, max_items + 1
    ).groupBy("owner")
    item_lists = capped_groups.agg(
        F.when(F.count("*") <= max_items, F.collect_list(F.struct(*join_keys))).alias(
            "few"
        )
    )
    top_ranks = top_n_per_group(
        frequent.select("owner", "rank").distinct(),
        ["owner"],
        [F.desc("rank")],
        suffix_size,
    )
    suffixes = top_ranks.groupBy("owner").agg(
        F.sort_array(F.collect_list("rank")).alias("reserve")
    )
    return item_lists.join(suffixes, "owner", "left")


def _explode_combinations(owners: DataFrame, size: int) -> DataFrame:
    """Explode each owner's ``few`` array into one row per ``combination`` of ``size`` distinct items, sorted by item."""
    combinations = owners.withColumn(
        "combination", F.explode(F.transform("few", lambda entry: F.array(entry)))
    )
    for _ in range(size - 1):
        remaining = F.filter(
            "few", lambda entry: entry["item"] > F.element_at("combination", -1)["item"]
        )
        extended = F.transform(
            remaining, lambda entry: F.array_append("combination", entry)
        )
        combinations = combinations.withColumn("combination", F.explode(extended))
    return combinations


def _generate_pairs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Self-join each row to the ``partner_turn`` of every later row with the same key, unless both are ``passive``.

    Each key is sharded to spread pair generation across tasks. Passive rows go to separate shards with
    negative numbers, which only non-passive rows are replicated to.
    """
    num_shards = F.ceil(F.sqrt(F.col("crowd") / 32))
    is_passive = F.col("passive")
    first_shard = F.when(is_passive, -num_shards).otherwise(0)
    # Fix the partition count, since adaptive execution would coalesce this small input into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = df.withColumn(
        "shard", first_shard + F.pmod(F.xxhash64("turn.owner"), num_shards)
    )
    target_shards = F.sequence(-num_shards - first_shard, num_shards - 1)
    partners = df.select(
        *keys,
        F.col("turn").alias("partner_turn"),
        F.explode(target_shards).alias("shard")
    )
    pairs = owners.repartition(num_partitions, *keys, "shard").join(
        partners.hint("merge"), [*keys, "shard"]
    )
    return pairs.filter(F.col("turn") < F.col("partner_turn"))


def _verify_unchecked_items(
    candidates: DataFrame, shared_items: DataFrame
) -> DataFrame:
    """Return one row per unchecked item that a candidate's owner shares with its partner."""
    owner_items = shared_items.drop("crowd")
    join_keys = _get_join_keys(shared_items)
    lookups = candidates.select(
        "owner", "partner", F.explode("unchecked").alias("item")
    )
    owner_rows = skew_aware_join(lookups, owner_items, ["owner", "item"])
    matched = skew_aware_join(
        owner_rows,
        owner_items.withColumnRenamed("owner", "partner"),
        ["partner", *join_keys],
        "left_semi",
    )
    return (
        matched.select("owner", "partner", "item")
        .distinct()
        .select("owner", "partner", F.lit(1).alias("shared"))
    )
