"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from starledger.analytics import captures, coverage, reviews
from starledger.operators import pages
from starledger.operators.catalog import products
from starledger.operators.readings import Run, collect_run_pages
from starledger.operators.requests import RunMode
from starledger.operators.skew import skew_aware_join, join_salted
from starledger.sources.inputs import InputTables
from tests.support import DAY, collect_sorted_rows

ALL_MODES = [Run(mode, DAY, 5, mode) for mode in RunMode]

PAGE_JOBS = {
    "counts": (lambda tables: pages.extract_capture_counts(tables.captures()), 1),
    "reviews": (lambda tables: pages.extract_capture_reviews(tables.captures()), 1),
    "selectors": (
        lambda tables: captures.count_selector_failures(tables.captures()),
        1,
    ),
    "readings": (
        lambda tables: collect_run_pages(
            products(tables.catalog()), tables.captures(), ALL_MODES
        ),
        1,
    ),
    "coverage": (
        lambda tables: coverage.review_coverage(
            products(tables.catalog()), tables.captures(), DAY
        ),
        1,
    ),
    "refetches": (
        lambda tables: captures.find_unusable_requests(
            products(tables.catalog()), tables.captures(), DAY
        ),
        0,
    ),
    "orphans": (
        lambda tables: captures.find_orphan_urls(
            products(tables.catalog()), tables.captures()
        ),
        0,
    ),
}


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def find_plan_nodes(plan: str, node_pattern: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {node_pattern}\b.*?\n\n", plan, re.DOTALL | re.MULTILINE
    )


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_html_is_scanned_once_and_never_shuffled(inputs, plan_of, job):
    build_df, expected_python_nodes = PAGE_JOBS[job]
    plan = plan_of(build_df(inputs))
    assert len([scan for scan in find_plan_nodes(plan, "Scan") if "html#" in scan]) == 1
    assert (
        len(find_plan_nodes(plan, r"\w*(?:Arrow|Python|Pandas)\w*"))
        == expected_python_nodes
    )
    exchanges = find_plan_nodes(plan, r"\w*Exchange")
    assert exchanges and not any("html#" in exchange for exchange in exchanges)
    assert not find_plan_nodes(plan, "(?:CartesianProduct|BroadcastNestedLoopJoin)")


def test_run_date_filter_is_pushed_down_to_scan(inputs, plan_of):
    plan = plan_of(
        collect_run_pages(products(inputs.catalog()), inputs.captures(), ALL_MODES[:1])
    )
    assert "EqualTo(snapshot_date,2024-03-07)" in plan


def test_window_group_limit_is_applied_before_shuffle(inputs, plan_of):
    plan = plan_of(reviews.get_latest_reviews(inputs.reviews()))
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


def test_skewed_join_key_is_split_across_tasks(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    id_col = F.col("id")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(id_col % 3 == 0, -1).otherwise(id_col).alias("key"),
        F.sha2(id_col.cast("string"), 256).alias("payload"),
    )
    joined_df = (
        skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("count")
        .agg(F.max("payload"))
    )
    assert {count for count, _ in joined_df.collect()} == {1, 20_000}
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(900).withColumn(
        "key", F.greatest(F.col("id") - 300, F.lit(0))
    )
    lookup_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("value")
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], how, rows_per_salt=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partitions = collect_sorted_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 4
