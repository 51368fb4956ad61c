"""Test selecting pages on narrow columns and fetching by row ID, which avoids shuffling or needlessly parsing HTML."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starledger.operators.requests import RunMode
from starledger.plans import intake, page_archive, retention, runs
from starledger.sources.places import (
    join_by_row_location,
    row_id_column,
    ensure_row_ids,
    rows_at,
)
from starledger.sources.scratch import materialize, materialize_with_cleanup, release
from tests.support import (
    DAY,
    make_review_html,
    make_capture,
    listed,
    make_page_html,
    make_rating_captures,
    make_review_captures,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def numbers(spark, tmp_path):
    """Return 500 numbers, each twice, in five multi-row-group files, with extra columns that reuse internal names."""
    extra_columns = dict.fromkeys(
        ["place", "row", "target", "bits", "_metadata"], F.lit("extra")
    )
    df = (
        spark.range(1000, numPartitions=5)
        .select((F.col("id") % 500).alias("number"))
        .withColumns(extra_columns)
    )
    df.write.option("parquet.block.row.count.limit", 70).parquet(
        str(tmp_path / "numbers")
    )
    return spark.read.parquet(str(tmp_path / "numbers"))


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 600])
def test_fetches_each_selected_row_once_regardless_of_file_splits(
    numbers, settings, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr("starledger.sources.places.BYTES_PER_PASS", bytes_per_pass)
    selected_numbers = sorted({0, 63, 64, 499, *Random(0).sample(range(500), 150)})
    filtered_df = numbers.filter(F.col("number").isin(selected_numbers))
    assert ensure_row_ids(filtered_df) is filtered_df
    row_ids_df = materialize(
        filtered_df.groupBy("number").agg(
            F.min(row_id_column(filtered_df)).alias("place")
        )
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    fetched_df = rows_at(numbers, row_ids_df)
    assert fetched_df.dtypes == numbers.dtypes
    assert collect_sorted_rows(fetched_df) == [
        (number, *["extra"] * 5) for number in selected_numbers
    ]
    assert rows_at(numbers, row_ids_df.limit(0)).isEmpty()


def test_join_by_row_location_attaches_values_to_matching_rows(numbers):
    doubled_df = materialize(
        numbers.filter("number < 3").select(
            row_id_column(numbers), (2 * F.col("number")).alias("twice")
        )
    )
    assert collect_sorted_rows(
        join_by_row_location(numbers, doubled_df), "number", "twice"
    ) == sorted([(0, 0), (1, 2), (2, 4)] * 2)


def test_rows_without_unique_row_ids_are_materialized(spark, numbers):
    exploded_df = numbers.withColumn("copy", F.explode(F.lit([1, 2])))
    for df in (
        spark.range(5),
        exploded_df,
        numbers.union(numbers),
        numbers.filter(F.rand() < 2),
    ):
        materialized_df = ensure_row_ids(df)
        assert (
            materialized_df.select(row_id_column(materialized_df)).distinct().count()
            == df.count()
        )


def test_only_materialized_intermediate_tables_are_released(numbers):
    def exists_on_disk(df) -> bool:
        return any(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    def build():
        intermediate_dfs.append(materialize(upstream_df.filter("number < 5")))
        return intermediate_dfs[0]

    upstream_df = materialize(numbers)
    intermediate_dfs = []
    result_df = materialize_with_cleanup(build)
    assert list(map(exists_on_disk, (upstream_df, *intermediate_dfs, result_df))) == [
        True,
        False,
        True,
    ]
    release(numbers, upstream_df, upstream_df)
    assert (numbers.count(), result_df.count(), exists_on_disk(upstream_df)) == (
        1000,
        10,
        False,
    )


@pytest.mark.parametrize("mode", RunMode)
def test_run_does_not_parse_discarded_retries_duplicates_or_orphans(
    make_workspace, parsed_pages, mode
):
    page_number = None if mode == RunMode.RATINGS else 1
    captures = (
        make_rating_captures("A", [1] * 5)
        if mode == RunMode.RATINGS
        else make_review_captures("A", make_review_html())
    )
    retries = [
        make_capture("A", 1, page_number, html, second=second)
        for second, html in [(1, ""), (1, make_page_html(9)), (2, None)]
    ]
    orphans = make_rating_captures("gone", [1] * 5) + make_review_captures(
        "gone", make_review_html()
    )
    workspace = make_workspace(
        product_catalog=[listed("A")], captures=(captures + retries + orphans) * 2
    )
    runs.run(workspace, mode, DAY, 1)
    expected_captures = [*captures[1 : 3 if mode == RunMode.REVIEWS else 5], retries[1]]
    assert parsed_pages == [capture[0] for capture in expected_captures]


def test_no_job_shuffles_html_with_broadcast_thresholds_disabled(
    make_workspace, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starledger.operators.skew.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("starledger.sources.places.BYTES_PER_PASS", 100)
    exchanges = []
    original_write = DataFrameWriter.parquet

    def record_exchanges_and_write(writer, *args, **kwargs):
        plan = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        exchanges.extend(
            re.findall(r"^\(\d+\) \w*Exchange\nInput.*", plan, re.MULTILINE)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_exchanges_and_write)
    workspace = make_workspace(
        product_catalog=[listed("A")],
        captures=make_review_captures("A", make_review_html()) * 2,
    )
    retention.retain_pages(workspace)
    write_tables(
        tmp_path / "input",
        captures=[make_capture("A", 1, 1, make_page_html(7), second=9)],
    )
    intake.ingest_captures(workspace)
    intake.page_store(workspace).compact_partitions()
    page_archive.compact_pages(workspace)
    assert collect_sorted_rows(
        runs.run_combined(workspace, DAY, 1), "star_1", "star_2"
    ) == [(7, 20)]
    assert intake.page_store(workspace).read_unmerged().count() == 5
    assert exchanges and not any(
        re.search(r"\b(html|row)#", exchange) for exchange in exchanges
    )
