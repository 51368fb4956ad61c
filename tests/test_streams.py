from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starledger.plans.workspace import Workspace
from starledger.queries import load_reference_sql
from starledger.queries.streams import stream_new_reviews
from starledger.sources.inputs import InputTables
from starledger.streaming.health import BlockEpisodes, CaptureHealth
from starledger.streaming.pages import NewReviews, ReviewRefresh, StarCounts
from starledger.streaming.ratings import CurrentRatings, RatingDrops
from tests.awkward import make_edge_case_tables
from tests.support import (
    BLOCKED_PAGE,
    DAY,
    assert_matches_sql,
    make_review_html,
    make_capture,
    failing_write,
    listed,
    make_page_html,
    make_rating_captures,
    make_review_captures,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
    write_tables,
)

JOBS = {
    "stream_star_counts": StarCounts,
    "stream_review_refresh": lambda workspace: ReviewRefresh(workspace, page_depth=2),
    "stream_current_ratings": CurrentRatings,
    "stream_rating_drops": RatingDrops,
    "stream_capture_health": CaptureHealth,
    "stream_block_episodes": BlockEpisodes,
}


@pytest.fixture(autouse=True)
def two_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def run_with_a_crash(spark, base_dir, make_job):
    """Run a job on shuffled input in three batches, injecting a failure just after the second batch's last write."""
    tables = make_edge_case_tables(seed=2)
    data_dir = write_tables(
        base_dir / "input", product_catalog=tables["product_catalog"]
    )
    workspace = Workspace(InputTables(spark, data_dir), base_dir / "output")
    job = make_job(workspace)
    rows = tables[job.source]

    write_tables(base_dir / "input", **{job.source: rows[: len(rows) * 8 // 10]})
    job.catch_up()
    write_tables(base_dir / "input", **{job.source: rows[len(rows) * 7 // 10 : -9]})
    with failing_write(job.name, once_written=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    write_tables(base_dir / "input", **{job.source: rows[-9:]})
    return make_job(workspace).catch_up(), data_dir


def assert_valid_review_feed(feed_df, data_dir):
    reference_rows = [
        tuple(row.values())
        for row in run_sql(load_reference_sql("review_showings"), data_dir).to_pylist()
    ]
    rows = collect_sorted_rows(feed_df)
    assert set(rows) <= set(reference_rows)
    assert (
        len(rows)
        == len({row[:-1] for row in rows})
        == len({row[:-1] for row in reference_rows})
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_reference_sql_after_crash_recovery(spark, tmp_path, name):
    result, data_dir = run_with_a_crash(spark, tmp_path, JOBS[name])
    assert_matches_sql(result, name, data_dir)


def test_feed_emits_each_review_exactly_once_despite_crash(spark, tmp_path):
    assert_valid_review_feed(*run_with_a_crash(spark, tmp_path, NewReviews))


def test_stream_supports_single_file_source(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_valid_review_feed(stream_new_reviews(spark, data_dir), data_dir)


def test_newer_empty_snapshot_clears_product_reviews_once_complete(
    make_workspace, tmp_path
):
    earlier_captures = make_review_captures(
        "A", make_review_html(), day=date(2024, 3, 1)
    )
    job = ReviewRefresh(
        make_workspace(
            product_catalog=[listed("A")],
            captures=earlier_captures + make_review_captures("A")[1:],
        ),
        1,
    )
    assert collect_sorted_rows(job.catch_up(), "snapshot_date") == [(date(2024, 3, 1),)]
    write_tables(tmp_path / "input", captures=make_review_captures("A")[:1])
    assert job.catch_up().isEmpty()


@pytest.mark.parametrize(
    "make_job", [StarCounts, NewReviews, lambda workspace: ReviewRefresh(workspace, 1)]
)
def test_page_streams_are_stateless(make_workspace, make_job):
    captures = make_review_captures(
        "A", make_review_html(body="long " * 2000)
    ) + make_rating_captures("A", [1])
    job = make_job(make_workspace(product_catalog=[listed("A")], captures=captures))
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert job.result().count() == 1


def test_feed_is_compacted_and_append_only(make_workspace, tmp_path):
    job = NewReviews(make_workspace(product_catalog=[listed("A")]))
    job.table.max_parts, expected = 2, []
    for count in (1, 2, 3):
        capture = make_capture(
            "A",
            1,
            1,
            make_page_html(1, *(make_review_html(body=str(i)) for i in range(count))),
            DAY - timedelta(400 * count),
        )
        write_tables(tmp_path / "input", captures=[capture])
        expected.append((str(count - 1), capture[0]))
        assert collect_sorted_rows(job.catch_up(), "comment", "capture_id") == expected
        assert len(job.table.folders()) == 1


def test_superseded_pages_are_pruned(make_workspace, tmp_path):
    captures = make_review_captures(
        "A", make_review_html(body="old"), day=DAY - timedelta(2)
    ) + make_review_captures("A", make_review_html(body="new"))
    job = ReviewRefresh(
        make_workspace(product_catalog=[listed("A")], captures=captures), 1
    )
    job.catch_up()
    retry = make_capture(
        "A", 1, 1, make_page_html(1, make_review_html(body="edited")), second=5
    )
    write_tables(
        tmp_path / "input",
        captures=[
            retry,
            *make_review_captures(
                "A", make_review_html(body="late"), day=DAY - timedelta(1)
            ),
        ],
    )
    assert collect_sorted_rows(job.catch_up(), "comment") == [("edited",)]
    assert set(collect_sorted_rows(job.pages.read_unmerged(), "snapshot_date")) == {
        (DAY - timedelta(2),),
        (DAY,),
    }
    job.pages.compact()
    assert (
        collect_sorted_rows(job.pages.read_unmerged(), "snapshot_date") == [(DAY,)] * 3
    )


def test_late_rerun_retracts_alert(make_workspace, tmp_path):
    week_before = date(2024, 2, 29)
    history = make_snapshot("A", week_before, 1, [0, 0, 0, 19, 1]) + make_snapshot(
        "A", DAY, 5, [0, 0, 0, 20, 0]
    )
    job = RatingDrops(make_workspace(rating_history=history))
    assert collect_sorted_rows(job.catch_up()) == [("A", DAY, 20, 4.0, 4.05)]
    write_tables(
        tmp_path / "input",
        rating_history=make_snapshot("A", week_before, 2, [0, 0, 0, 20, 1]),
    )
    assert job.catch_up().isEmpty()


def test_late_capture_merges_two_episodes_despite_failure_between_writes(
    make_workspace, tmp_path
):
    def make_blocked_captures(*seconds):
        return [
            make_capture("A", 1, None, BLOCKED_PAGE, second=second)
            for second in seconds
        ]

    job = BlockEpisodes(
        make_workspace(
            captures=make_blocked_captures(0, 300, 600, 1200, 1500, 1800, 2101)
        )
    )
    assert collect_sorted_rows(job.catch_up(), "capture_count") == [(3,), (3,)]
    write_tables(tmp_path / "input", captures=make_blocked_captures(900))
    with failing_write(job.name), pytest.raises(StreamingQueryException):
        job.catch_up()
    assert collect_sorted_rows(job.catch_up(), "capture_count", "url_count") == [(7, 1)]
