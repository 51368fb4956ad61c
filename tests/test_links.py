"""Check overlap search and connected components against brute-force results."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from starledger.operators.graph import connected_components
from starledger.operators.overlap import (
    generate_candidate_pairs,
    find_overlapping_pairs,
    find_shared_items,
)
from starledger.queries.reviews import reviewer_rings
from tests.support import assert_matches_sql, review, collect_sorted_rows, write_tables


@pytest.mark.parametrize(
    ("min_shared", "crowd_size", "max_combinations"),
    [
        (1, 4, 7),
        (2, 1, 28),
        (2, 20, 600),
        (2, 12, 6),
        (3, 4, 35),
        (3, 4, 0),
        (3, 18, 600),
        (3, 100, 600),
    ],
)
def test_overlap_search_matches_brute_force(
    spark, min_shared, crowd_size, max_combinations
):
    rng = Random(min_shared)
    rows = [
        (rng.randrange(40), int(rng.expovariate(0.2)), rng.randrange(2))
        for _ in range(400)
    ]
    owner_keys = defaultdict(set)
    for owner, *join_key in rows:
        owner_keys[owner].add(tuple(join_key))
    shared_counts = {
        (a, b): len({item for item, _ in owner_keys[a] & owner_keys[b]})
        for a, b in combinations(sorted(owner_keys), 2)
    }

    owner_items_df = spark.createDataFrame(rows, "owner int, item int, slot int")
    actual = collect_sorted_rows(
        find_overlapping_pairs(owner_items_df, min_shared, crowd_size, max_combinations)
    )
    assert actual == [
        (*pair, count) for pair, count in shared_counts.items() if count >= min_shared
    ]


def test_hot_item_shared_by_all_owners_does_not_cause_pair_explosion(spark):
    # A self-join on item -1 would produce five billion pairs.
    items = F.explode(F.array(F.lit(-1), F.floor(F.col("id") / 2))).alias("item")
    owner_items_df = spark.range(100_000).select(F.col("id").alias("owner"), items)
    assert collect_sorted_rows(
        find_overlapping_pairs(owner_items_df, 2).groupBy("shared").count()
    ) == [(2, 50_000)]


def test_overlapping_hot_items_produce_no_false_positive_candidates(spark):
    # Each owner is a cell in a 200 by 200 grid, with its row and column as items. Ten cells are duplicated.
    cell = F.col("id") % 40_000
    items = F.explode(F.array(cell % 200, 200 + F.floor(cell / 200))).alias("item")
    owner_items_df = spark.range(40_010).select(F.col("id").alias("owner"), items)
    expected_pairs = [(owner, owner + 40_000) for owner in range(10)]
    assert (
        collect_sorted_rows(
            generate_candidate_pairs(find_shared_items(owner_items_df), 2),
            "owner",
            "partner",
        )
        == expected_pairs
    )
    assert collect_sorted_rows(find_overlapping_pairs(owner_items_df, 2)) == [
        (*pair, 2) for pair in expected_pairs
    ]


@pytest.mark.parametrize("links_per_task", [3, 10_000])
def test_connected_components_of_long_chain_cycle_and_star(
    spark, settings, links_per_task
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        (300, 301),
        (301, 302),
        (302, 300),
        (302, 300),
        (500, 500),
    ]
    edges += [(450, leaf) for leaf in range(400, 410)]
    components = chain, range(300, 303), [*range(400, 410), 450]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), links_per_task
    )
    assert collect_sorted_rows(result_df, "node", "component", "size") == sorted(
        expected
    )


def test_reviewer_rings_match_sql_for_dense_review_dates(spark, tmp_path):
    rng = Random(5)
    days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(22))]
    rows = [
        review(f"P{rng.randrange(8)}", i, f"C{rng.randrange(30)}", rng.choice(days))
        for i in range(150)
    ]
    data_dir = write_tables(tmp_path, reviews=rows)
    rings_df = reviewer_rings(spark, data_dir)
    assert not rings_df.isEmpty()
    assert_matches_sql(rings_df, "reviewer_rings", data_dir)
