import csv
from datetime import date, timedelta
from pathlib import Path

from starledger.operators.sheets import import_wide_table
from starledger.plans import exports
from starledger.plans.archive import archive_reviews
from starledger.plans.workspace import Workspace
from starledger.sources.inputs import InputTables
from tests.support import (
    DAY,
    assert_matches_sql,
    listed,
    read_output_table,
    review,
    collect_sorted_rows,
    make_snapshot,
)


def test_rating_report_has_one_column_per_date_and_round_trips(make_workspace):
    october = date(2023, 10, 10)
    february = date(2023, 2, 5)
    latest = make_snapshot("A", october, 3, [15, 1, 0, 0, 0]) + make_snapshot(
        "B", february, 1, [1, 2, 3, 4, 5_000_000_000]
    )
    superseded = make_snapshot("A", october, 2, [9] * 5)
    workspace = make_workspace(
        product_catalog=[listed("new")], rating_history=latest + superseded
    )
    exports.export_rating_report(workspace)

    report_df = read_output_table(workspace, "rating_report")
    assert report_df.columns == [
        "merchandise",
        "line",
        "metric",
        "2023/2/5",
        "2023/10/10",
    ]
    assert collect_sorted_rows(report_df.filter("line = 7")) == [
        ("A", 7, "average", None, 1.063),
        ("B", 7, "average", 5.0, None),
        ("new", 7, "average", None, None),
    ]
    assert collect_sorted_rows(import_wide_table(report_df).drop("run_seq")) == [
        row[:2] + row[3:] for row in latest
    ]


def test_review_report_files_are_sorted_and_fully_overwritten(
    spark, awkward_dir, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    workspace = Workspace(InputTables(spark, awkward_dir), tmp_path)
    report_df = exports.export_review_report(workspace)
    assert collect_sorted_rows(
        exports.read_review_report(workspace)
    ) == collect_sorted_rows(report_df.drop("row_no"))

    rows_by_file = []
    for path in sorted(Path(workspace.files_of("review_report")).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == [
            "merchandise",
            "DATE",
            "CUSTOMER",
            "RATING",
            "COMMENT",
            "OVERALL",
        ]
        rows_by_file.append(rows)
    expected = [
        ["" if value is None else str(value) for value in (name, *rest)]
        for name, _, *rest in collect_sorted_rows(report_df)
    ]
    assert len(rows_by_file) > 1
    assert [row for rows in rows_by_file for row in rows] == expected
    assert sum(len({row[0] for row in rows}) for rows in rows_by_file) == len(
        {row[0] for row in expected}
    )

    workspace.reviews.replace(workspace.reviews.read().filter("merchandise = 'Fan'"))
    exports.export_review_report(workspace)
    assert set(
        collect_sorted_rows(exports.read_review_report(workspace), "merchandise")
    ) == {("Fan",)}


def test_product_spanning_files_is_read_contiguously_and_in_order(
    make_workspace, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = {"A": 40, "B": 13_000, "C": 40}
    rows = [
        review(name, i, comment="x" * (i // 100), title=str(i))
        for name in counts
        for i in range(counts[name])
    ]
    workspace = make_workspace(reviews=rows[::-1])
    exports.export_review_report(workspace)
    files = Path(workspace.files_of("review_report")).glob("*.csv")
    assert sum("\nB," in path.read_text() for path in files) > 1
    actual = (
        exports.read_review_report(workspace).select("merchandise", "OVERALL").collect()
    )
    assert list(map(tuple, actual)) == [(row[0], row[5]) for row in rows]


def test_repaired_copy_contains_full_history(make_workspace):
    outcomes = {
        0: (5, "ok"),
        1: (0, "defaulted"),
        7: (None, "no_capture"),
        8: (0, "defaulted"),
        9: (6, "ok"),
    }
    history = [
        ("A", DAY + timedelta(offset), offset, 1, *outcome)
        for offset, outcome in outcomes.items()
    ]
    workspace = make_workspace(rating_history=history)
    repairs = collect_sorted_rows(
        exports.repair_history(workspace), "run_seq", "repaired_count", "false_zero"
    )
    assert repairs == [(1, 5, True), (7, 5, False), (8, None, False)]
    repaired_df = read_output_table(workspace, "repaired_history")
    assert collect_sorted_rows(repaired_df, "run_seq", "rating_count") == [
        (0, 5),
        (1, 5),
        (7, 5),
        (8, 0),
        (9, 6),
    ]
    assert collect_sorted_rows(workspace.history.read()) == history


def test_archive_upsert_is_independent_of_date_order(spark, awkward_dir, tmp_path):
    workspace = Workspace(InputTables(spark, awkward_dir), tmp_path)
    for days in ([7], [4], [5, 4]):
        archive_df = archive_reviews(workspace, [date(2024, 3, day) for day in days])
    assert_matches_sql(archive_df, "review_archive_upsert", awkward_dir)
