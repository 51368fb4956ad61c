from datetime import date

import pytest

from starledger.operators.extraction import extract_fields
from starledger.operators.sheets import import_wide_table
from starledger.plans import intake
from starledger.plans.recovery import backfill_ratings
from starledger.plans.runs import run_ratings
from starledger.plans.workspace import Workspace
from starledger.schemas import RATING_HISTORY_SCHEMA
from starledger.sources.inputs import InputTables
from tests.support import (
    DAY,
    make_capture,
    failing_write,
    listed,
    make_page_html,
    read_output_table,
    make_rating_captures,
    collect_sorted_rows,
    make_snapshot,
    make_url_stem,
    write_tables,
)


def test_catalog_is_split_into_products_and_quarantine(make_workspace):
    workspace = make_workspace(
        product_catalog=[("A", "u"), ("A", "u"), ("A", None), (None, "u")]
    )
    intake.load_catalog(workspace)
    assert collect_sorted_rows(
        read_output_table(workspace, "products"), "merchandise", "copies", "has_marker"
    ) == [("A", 2, False)]
    assert collect_sorted_rows(
        read_output_table(workspace, "catalog_quarantine"), "verdict"
    ) == [("no_name",), ("no_url",)]


def test_new_products_get_empty_star_rows(make_workspace):
    history = make_snapshot("A", DAY, 1, [1]) + make_snapshot("B", DAY, 1, [1])
    workspace = make_workspace(
        product_catalog=[listed(name) for name in "AbbC"], rating_history=history
    )
    intake.reconcile_products(workspace)
    assert collect_sorted_rows(read_output_table(workspace, "star_frames")) == [
        (name, star, None) for name in "Cb" for star in range(1, 6)
    ]


@pytest.mark.parametrize("page_depth", [1, 5])
def test_request_count_scales_with_page_depth(make_workspace, page_depth):
    requests_df = intake.list_requests(
        make_workspace(product_catalog=[listed("A")]), page_depth
    )
    assert collect_sorted_rows(requests_df.groupBy("run_mode").count()) == [
        (0, 5),
        (1, 3 * page_depth),
        (2, 5 * page_depth),
    ]


@pytest.mark.parametrize("page_depth", [0, 6])
def test_list_requests_rejects_out_of_range_page_depth(make_workspace, page_depth):
    with pytest.raises(ValueError, match="page depth"):
        intake.list_requests(make_workspace(product_catalog=[listed("A")]), page_depth)


def test_page_store_keeps_latest_valid_capture_across_loads(
    spark, make_workspace, tmp_path
):
    retained = make_capture("A", 1, None, make_page_html(1), second=9)
    superseded = make_capture("A", 2, None, make_page_html(2), second=1)
    failed = make_capture("A", 1, None, None, second=20)
    workspace = make_workspace(
        product_catalog=[listed("A")],
        captures=[retained, retained, superseded, failed, failed],
    )
    with failing_write("pages"), pytest.raises(InterruptedError):
        intake.ingest_captures(workspace)
    intake.ingest_captures(workspace)
    assert collect_sorted_rows(intake.page_store(workspace).read(), "html") == [
        (retained[-1],),
        (superseded[-1],),
    ]

    stale = make_capture("A", 1, None, make_page_html(3), second=2)
    replacement = make_capture("A", 2, None, make_page_html(4), second=1)
    late_workspace = Workspace(
        InputTables(
            spark, write_tables(tmp_path / "late", captures=[stale, replacement])
        ),
        workspace.output,
    )
    intake.ingest_captures(late_workspace)
    index_df = intake.ingest_captures(workspace)
    assert collect_sorted_rows(index_df, "capture_id", "attempts") == [
        (retained[0], 3),
        (replacement[0], 2),
    ]
    assert collect_sorted_rows(intake.page_store(workspace).read(), "html") == [
        (retained[-1],),
        (replacement[-1],),
    ]
    assert intake.page_store(workspace).read_unmerged().count() == 3
    assert collect_sorted_rows(
        spark.read.parquet(workspace.path("capture_quarantine")), "capture_id"
    ) == [(failed[0],)]

    store_workspace = Workspace(
        InputTables(spark, tmp_path / "input", captures=workspace.path("pages")),
        workspace.output,
    )
    assert collect_sorted_rows(
        run_ratings(store_workspace, DAY), "star_1", "star_2"
    ) == [(1, 4)]


def test_repeated_ingest_does_not_rewrite_html(make_workspace, monkeypatch):
    workspace = make_workspace(captures=make_rating_captures("A", [1, 2]) * 2)
    intake.ingest_captures(workspace)
    monkeypatch.setattr(
        intake, "rows_at", lambda *_: pytest.fail("pages were read for the store again")
    )
    assert collect_sorted_rows(intake.ingest_captures(workspace), "attempts") == [
        (1,),
        (1,),
    ]
    assert intake.page_store(workspace).read_unmerged().count() == 2


def test_backfill_parses_only_pages_for_missing_snapshots(make_workspace, monkeypatch):
    days, parsed_pages = [date(2024, 3, 6), DAY], []
    workspace = make_workspace(
        product_catalog=[listed("A"), listed("B")],
        captures=[
            page
            for name in "AB"
            for day in days
            for page in make_rating_captures(name, [7] * 5, day)
        ],
        rating_history=make_snapshot("A", days[0], 1, [1] * 5)
        + make_snapshot("B", days[0], 1, [1] * 5)
        + make_snapshot("A", DAY, 2, [1] * 5),
    )

    def spy_extract_fields(df, *args):
        parsed_pages.extend(collect_sorted_rows(df, "stem", "snapshot_date"))
        return extract_fields(df, *args)

    monkeypatch.setattr("starledger.operators.pages.extract_fields", spy_extract_fields)
    assert (
        collect_sorted_rows(
            backfill_ratings(workspace), "merchandise", "snapshot_date", "rating_count"
        )
        == [("B", DAY, 7)] * 5
    )
    assert parsed_pages == [(make_url_stem("B"), DAY)] * 5


def test_workbook_import_and_merge(make_workspace):
    headers = [None, "Stars", "2024/3/7", "2024-03-07 00:00:00", "2024/3/1"]
    sheets = [("A", 1, headers), ("A", 2, ["x", "1", "4", "5", "3"])]
    workspace = make_workspace(
        rating_sheets=sheets, rating_history=make_snapshot("A", DAY, 1, [6])
    )
    assert intake.import_workbook(workspace).schema == RATING_HISTORY_SCHEMA
    expected = [
        ("A", date(2024, 3, 1), 1, 3, "sheet", None),
        ("A", DAY, 1, 6, "history", 5),
    ]
    assert collect_sorted_rows(intake.merge_workbook(workspace)) == expected
    assert collect_sorted_rows(intake.merge_workbook(workspace)) == expected


def test_wide_table_import_keeps_duplicate_columns_separate(spark):
    wide_df = spark.createDataFrame(
        [
            ("A", 1, 3.0, "1,204", "x"),
            ("A", 2, 2.5, None, "x"),
            ("A", 6, 9.0, "9", "x"),
        ],
        "a string, b int, c double, d string, e string",
    ).toDF("merchandise", "line", "2024/3/7", "2024/3/7", "notes")
    assert collect_sorted_rows(import_wide_table(wide_df)) == [
        ("A", DAY, 3, 1, 3, "ok"),
        ("A", DAY, 3, 2, None, "bad_count"),
        ("A", DAY, 4, 1, 1204, "ok"),
    ]
