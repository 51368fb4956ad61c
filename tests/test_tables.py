"""Test that writes access only the affected partitions and that each table's product names stay in sync with its rows."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starledger.functions.dates import snapshot_date_in
from starledger.operators.pages import with_page_metadata
from starledger.plans import intake
from starledger.plans.runs import run_ratings
from starledger.plans.workspace import Workspace
from starledger.schemas import RATING_HISTORY_SCHEMA, REVIEWS
from starledger.sources.versioned import (
    UpsertTable,
    VersionedTable,
    deduplicate_by_max,
    count_parts_to_skip,
)
from starledger.streaming.pages import NewReviews
from tests.support import (
    DAY,
    make_review_html,
    make_capture,
    get_parquet_mtimes,
    failing_write,
    listed,
    make_page_html,
    make_rating_captures,
    review,
    collect_sorted_rows,
    make_snapshot,
    unreadable,
    write_tables,
)

PRODUCT_NAMES = [f"product {i}" for i in range(100)]


def make_single_row_df(spark, day_offset: int, value: int):
    return spark.sql(
        f"SELECT date_add(DATE '{DAY}', {day_offset}) AS day, {value} AS value"
    )


def test_loading_new_dates_does_not_read_or_rewrite_first_partition(make_workspace):
    pages = [
        make_capture("A", 1, None, make_page_html(offset), DAY + timedelta(offset))
        for offset in range(41)
    ]
    workspace = make_workspace(captures=pages)
    store = intake.page_store(workspace)
    captures = with_page_metadata(workspace.inputs.captures())
    store.upsert(captures.filter(snapshot_date_in([DAY])))
    first_parts = store.parts()
    with unreadable(get_parquet_mtimes(workspace.output)):
        for _, _, day, *_ in pages[1:]:
            store.upsert(captures.filter(snapshot_date_in([day])))
    assert store.parts(only=[DAY]) == first_parts
    assert len(get_parquet_mtimes(workspace.output)) == len(store.commits()) == 41
    assert collect_sorted_rows(store.read(), "capture_id", "html") == [
        (page[0], page[-1]) for page in pages
    ]


def test_compaction_and_expiration_affect_only_partition_at_max_parts(spark, tmp_path):
    seed = make_single_row_df(spark, 1, -1)
    table = VersionedTable(
        spark,
        str(tmp_path / "t"),
        "day date, value int",
        lambda: seed,
        "day",
        max_parts=3,
    )
    table.append(
        make_single_row_df(spark, 0, 0).union(make_single_row_df(spark, 1, 1)), "first"
    )
    (unchanged_part,) = table.parts(only=[DAY])
    with unreadable(get_parquet_mtimes(table.path_of(unchanged_part))):
        for value in (2, 3, 4):
            table.append(make_single_row_df(spark, 1, value))
    assert [commit.action for commit in table.commits()] == ["append"] * 3 + [
        "rewrite",
        "append",
    ]
    assert [part.version for part in table.parts()] == [1, 4, 5]

    assert table.expire() == [] and len(get_parquet_mtimes(tmp_path)) == 3
    assert collect_sorted_rows(table.read(), "value") == [
        (value,) for value in range(-1, 5)
    ]
    assert collect_sorted_rows(table.read_written("first"), "value") == [(0,)]
    with pytest.raises(ValueError, match="expired"):
        table.read(1)
    table.restore(table.backup_version())
    assert table.read().count() == 5


def test_small_upserts_are_compacted_without_reading_base_part(spark, tmp_path):
    schema = "day date, key long, value int"
    merge = deduplicate_by_max(["day", "key"])
    table = UpsertTable(spark, str(tmp_path / "t"), schema, merge, "day", max_parts=3)
    table.upsert(
        make_single_row_df(spark, 0, 0).withColumn(
            "key", F.expr("explode(sequence(0L, 9999L))")
        )
    )
    (base_part,) = table.parts()
    with unreadable(get_parquet_mtimes(table.path_of(base_part))):
        for value, key in enumerate([7, 7, 8], start=1):
            table.upsert(
                make_single_row_df(spark, 0, value).withColumn(
                    "key", F.lit(key).cast("long")
                )
            )
    assert table.parts()[0] == base_part and len(table.parts()) == 2

    assert table.expire() == [] and table.read().count() == 10_000
    assert collect_sorted_rows(table.read().filter("value > 0"), "key", "value") == [
        (7, 2),
        (8, 3),
    ]
    table.restore(table.backup_version())
    table.compact_partitions()
    assert len(table.parts()) == 1
    assert collect_sorted_rows(
        table.read_unmerged().filter("key IN (7, 8)"), "key", "value"
    ) == [(7, 2), (8, 0)]


@pytest.mark.parametrize("n_writes", [100, 1000, 100_000])
def test_compaction_write_amplification_is_logarithmic(n_writes):
    sizes, total_rewritten = [], 0
    for _ in range(n_writes):
        sizes.append(1)
        if len(sizes) == 32:
            n_skipped = count_parts_to_skip(sizes)
            sizes[n_skipped:] = [sum(sizes[n_skipped:])]
            total_rewritten += sizes[-1]
    assert len(sizes) < 32 and total_rewritten < n_writes * math.log2(n_writes)


@pytest.mark.parametrize(
    ("sizes", "settled"),
    [([9, 1], 0), ([2, 1, 1], 0), ([99, 9, 3, 1], 2), ([1, 99, 1, 1], 0)],
)
def test_compaction_merges_at_least_two_latest_parts(sizes, settled):
    assert count_parts_to_skip(sizes) == settled


def test_rewrite_overwrites_target_partitions_and_appends_to_others(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "t"), "day date, value int", partition_by="day"
    )
    table.append(make_single_row_df(spark, 0, 0).union(make_single_row_df(spark, 1, 1)))
    table.rewrite(make_single_row_df(spark, 1, 2), [DAY])
    assert (collect_sorted_rows(table.read(), "value"), table.partitions()) == (
        [(1,), (2,)],
        ["2024-03-08"],
    )
    table.rewrite(table.read().limit(0), table.partitions())
    assert table.expire(keep=[]) == [] and get_parquet_mtimes(tmp_path) == {}
    assert table.read().isEmpty() and table.superseded() == []


def test_ingest_accesses_only_partitions_for_incoming_dates(make_workspace, tmp_path):
    workspace = make_workspace(
        captures=make_rating_captures("A", [1, 2], DAY - timedelta(1))
        + make_rating_captures("A", [3, 4])
    )
    intake.ingest_captures(workspace)
    store = intake.page_store(workspace)
    late_dir = write_tables(
        tmp_path / "late",
        captures=[make_capture("A", 1, None, make_page_html(5), second=9)],
    )
    with unreadable(get_parquet_mtimes(store.folders()[0])):
        intake.ingest_captures(
            Workspace(
                workspace.inputs.with_tables(captures=f"{late_dir}/captures.parquet"),
                workspace.output,
            )
        )
        store.compact_partitions()
    assert [part.version for part in store.parts()] == [1, 3]
    assert collect_sorted_rows(store.read_unmerged(), "html") == [
        (make_page_html(count),) for count in (1, 2, 4, 5)
    ]


def test_feed_batch_reads_only_partitions_for_incoming_months(make_workspace, tmp_path):
    def make_capture_for_months(*months: str) -> tuple:
        return make_capture(
            "A",
            1,
            1,
            make_page_html(
                1, *(make_review_html(when=f"on {month} 3, 2022") for month in months)
            ),
        )

    job = NewReviews(
        make_workspace(
            product_catalog=[listed("A")],
            captures=[make_capture_for_months("March", "May", "Never")],
        )
    )
    job.catch_up()
    (march_part,) = job.table.parts(only=["2022-03"])
    write_tables(
        tmp_path / "input", captures=[make_capture_for_months("May", "June", "Never")]
    )
    with unreadable(get_parquet_mtimes(job.table.path_of(march_part))):
        job.catch_up()
    assert job.table.partitions() == ["2022-03", "2022-05", "2022-06", "undated"]
    assert job.result().count() == len(job.table.parts()) == 4


def test_later_runs_skip_old_history_and_restore_rolls_back_product_names(
    spark, make_workspace, tmp_path
):
    initial_history = make_snapshot("A", DAY, 41, [1] * 5) + make_snapshot(
        "retired", DAY, 40, [1] * 5
    )
    workspace = make_workspace(
        product_catalog=[listed("A"), listed("B")], rating_history=initial_history
    )
    history = workspace.history

    def run_and_collect_new_products() -> list[tuple]:
        return collect_sorted_rows(
            run_ratings(workspace, DAY).filter("is_new"), "merchandise", "run_seq"
        )

    assert run_and_collect_new_products() == [("B", 42)]
    write_tables(tmp_path / "input", product_catalog=[listed("C"), listed("D")])
    with unreadable(
        get_parquet_mtimes(tmp_path / "input/rating_history.parquet")
        | get_parquet_mtimes(history.folders()[0])
    ):
        history.append(
            spark.createDataFrame(
                make_snapshot("D", DAY, 50, [1]), RATING_HISTORY_SCHEMA
            )
        )
        assert collect_sorted_rows(intake.list_new_products(workspace)) == [listed("C")]
        assert run_and_collect_new_products() == [("C", 51)]
        assert collect_sorted_rows(history.names()) == [
            ("A", 0),
            ("B", 1),
            ("C", 3),
            ("D", 2),
            ("retired", 0),
        ]
    history.restore(1)
    assert (collect_sorted_rows(history.names()), history.next_run_seq()) == (
        [("A", 0), ("B", 1), ("retired", 0)],
        43,
    )
    history.restore(0)
    assert collect_sorted_rows(history.names()) == [("A", 0), ("retired", 0)]


@pytest.fixture
def refresh(spark, make_workspace):
    """Return a function that replaces the given products' reviews in a table seeded with 100 products, one review each."""
    table = make_workspace(reviews=list(map(review, PRODUCT_NAMES)) * 2).reviews

    def refresh_products(names: list[str], *new_reviews: tuple):
        products_df = spark.range(1).select(
            F.explode(F.lit(names).cast("array<string>")).alias("merchandise")
        )
        table.refresh(
            products_df, spark.createDataFrame(list(new_reviews), REVIEWS).coalesce(1)
        )
        return table

    return refresh_products


def test_refreshing_one_product_reads_and_rewrites_one_bucket(refresh):
    table = refresh([PRODUCT_NAMES[0]], review(PRODUCT_NAMES[0], comment="First."))
    ((product_file,),) = collect_sorted_rows(
        table.read()
        .filter(F.col("merchandise") == PRODUCT_NAMES[1])
        .select(F.input_file_name())
    )
    other_parts = [
        part for part in table.parts() if f"/{part.name}/" not in product_file
    ]
    with unreadable(
        file for part in other_parts for file in get_parquet_mtimes(table.path_of(part))
    ):
        refresh(
            [PRODUCT_NAMES[1]],
            review(PRODUCT_NAMES[1], comment="Second."),
            review(PRODUCT_NAMES[1], 1),
        )
    assert (
        len(other_parts) == 15
        and len([part for part in table.state().parts if part.version == 2]) == 1
    )

    assert table.read().count() == 101
    assert collect_sorted_rows(table.read().filter("refreshed"), "comment") == [
        ("Old.",),
        ("Second.",),
    ]
    table.restore(table.backup_version())
    assert table.read().count() == 100
    assert collect_sorted_rows(table.read().filter("refreshed"), "comment") == [
        ("First.",)
    ]


def test_product_names_are_retained_after_reviews_are_cleared(refresh):
    assert refresh([]).read().count() == 100
    with failing_write("reviews"), pytest.raises(InterruptedError):
        refresh(["never written", *PRODUCT_NAMES[:50]], review("never written"))
    table = refresh(["without reviews", *PRODUCT_NAMES])
    table.expire()
    assert table.read().isEmpty()
    assert collect_sorted_rows(table.names(), "merchandise") == sorted(
        (name,) for name in ["without reviews", *PRODUCT_NAMES]
    )
    table.restore(table.backup_version())
    assert table.names().count() == table.read().count() == 100


def test_compaction_rebuckets_large_table_and_refresh_uses_new_buckets(
    refresh, monkeypatch
):
    table = refresh([PRODUCT_NAMES[0]], review(PRODUCT_NAMES[0], comment="New."))
    rows_before = collect_sorted_rows(table.read())
    monkeypatch.setattr("starledger.plans.tables.ROWS_PER_BUCKET", 5)
    table.compact()
    assert collect_sorted_rows(table.read()) == rows_before and table.state().notes == {
        "buckets": 32
    }
    assert collect_sorted_rows(
        refresh(PRODUCT_NAMES[:9]).read(), "merchandise"
    ) == sorted((name,) for name in PRODUCT_NAMES[9:])
