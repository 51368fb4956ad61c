"""Tests for migration, workbook export, backups and page compaction."""

import csv
import re
import shutil
import zipfile
from datetime import date, timedelta
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from starledger.cli import main
from starledger.operators.requests import RunMode
from starledger.operators.workbook import append_runs_to_sheets, explode_sheet_rows
from starledger.plans import backups, exports, migration, page_archive, runs
from starledger.plans.workspace import Workspace
from starledger.sources.files import Folder
from starledger.sources.inputs import InputTables
from starledger.sources.spreadsheet import column_letters
from tests.support import (
    DAY,
    make_review_html,
    make_capture,
    failing_write,
    listed,
    make_page_html,
    make_rating_captures,
    review,
    make_review_captures,
    collect_sorted_rows,
    make_snapshot,
)

JUNE = date(2023, 6, 5)
SHEET = [("A", 1, ["A", "Stars", "2023/6/5", "2024/3/7"])] + [
    ("A", star + 1, [None, str(star), "10", "2"]) for star in range(1, 6)
]


def read_csv(folder: str | Path) -> list[list[str]]:
    (path,) = Path(folder).glob("part-*")
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_migration_reports_old_and_new_dates_together(make_workspace):
    workspace = make_workspace(
        product_catalog=[listed("A")],
        rating_sheets=SHEET,
        rating_history=make_snapshot("A", DAY, 4, [3, 3]),
        captures=make_rating_captures("A", [15, 1, 0, 0, 0]),
    )
    assert collect_sorted_rows(migration.migrate(workspace, DAY)) == [
        ("A", 1, JUNE, "sheet", 10, 10, 10, 10, 10, 50, 3.0),
        ("A", 2, DAY, "sheet", 2, 2, 2, 2, 2, 10, 3.0),
        ("A", 3, DAY, "history", 3, 3, None, None, None, None, None),
        ("A", 4, DAY, "run", 15, 1, 0, 0, 0, 16, 1.063),
    ]
    header, *rows = read_csv(workspace.files_of("rating_report_csv"))
    assert header == ["merchandise", "line", "metric", "2023/6/5", "2024/3/7"]
    assert [row[3:] for row in rows] == [
        ["10", "15"],
        ["10", "1"],
        *[["10", "0"]] * 3,
        ["50", "16"],
        ["3", "1.063"],
    ]
    assert migration.adopt_workbook(workspace).isEmpty()
    assert workspace.history.read().count() == 17


def test_migrate_cli_accepts_custom_url_options(make_workspace, tmp_path):
    captures = [
        make_capture("A", star, None, make_page_html(star)) for star in range(1, 6)
    ]
    captures = [
        (
            capture[0],
            f"https://shop.example/A?ie=UTF8&all=1&filterByStar={slug}",
            *capture[2:],
        )
        for capture, slug in zip(captures, "abcde")
    ]
    workspace = make_workspace(
        product_catalog=[listed("A")], rating_sheets=SHEET, captures=captures
    )
    command = "migrate --date 2024-03-07 --base-query ie=UTF8&all=1 --star-slugs a,b,c,d,e --show 0"
    assert (
        main(
            [
                *command.split(),
                "--data",
                str(tmp_path / "input"),
                "--output",
                workspace.output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        workspace.history.read().filter("run_seq = 1"), "rating_count"
    ) == [(star,) for star in range(1, 6)]


def read_worksheet(path: Path, sheet_name: str) -> dict[str, object]:
    """Return a worksheet's cell values keyed by address, with each formula wrapped in a single-element list."""
    with zipfile.ZipFile(path) as archive:
        members = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (entry,) = (
        sheet
        for sheet in members["xl/workbook.xml"].findall(".//{*}sheet")
        if sheet.get("name") == sheet_name
    )
    (rel_id,) = (value for name, value in entry.items() if name.endswith("}id"))
    part_name = "xl/" + members["xl/_rels/workbook.xml.rels"].find(
        f"*[@Id='{rel_id}']"
    ).get("Target")
    assert (
        members["[Content_Types].xml"].find(f"*[@PartName='/{part_name}']") is not None
    )

    def parse_cell(cell: ElementTree.Element) -> object:
        if cell.get("t") == "inlineStr":
            return re.sub(
                "_x([0-9A-F]{4})_",
                lambda match: chr(int(match[1], 16)),
                cell.findtext("{*}is/{*}t"),
            )
        return (
            [f"={formula}"]
            if (formula := cell.findtext("{*}f"))
            else float(cell.findtext("{*}v"))
        )

    return {
        cell.get("r"): parse_cell(cell)
        for cell in members[part_name].findall(".//{*}c")
    }


def test_export_writes_one_tab_per_sheet_and_preserves_cell_addresses(
    make_workspace, monkeypatch
):
    monkeypatch.setattr("starledger.sources.spreadsheet.SHEETS_PER_WORKBOOK", 3)
    note = 'say "x",\r\n<y> & _x0041_\0'
    long_name = "🔌 [Drill]: 12\" & 'more' " * 9
    sheets = [
        ("A", 1, [note, "Stars", "2023/6/5"]),
        ("A", 3, ["", "2"]),
        ("A", 9, ["ignored"] * 9),
    ]
    sheets.append(("A", 7, ["=HYPERLINK(", "007", "=SUM(C2:C6)"]))
    history = (
        make_snapshot("A", DAY, 1, [7, None])
        + make_snapshot("a/..", DAY, 1, [1] * 5)
        + make_snapshot("a", DAY, 1, [2])
    )
    workspace = make_workspace(
        product_catalog=[listed(long_name)],
        rating_sheets=sheets,
        rating_history=history,
    )
    rows = collect_sorted_rows(exports.export_workbook(workspace))
    average_formula = "=ROUND(SUMPRODUCT(D2:D6,$B$2:$B$6)/SUM(D2:D6),3)"
    assert [
        cells for name, _, row_no, cells in rows if name == "A" and row_no in (2, 3, 8)
    ] == [
        [None, None, None, "7"],
        ["", "2", None, None],
        [None, None, None, average_formula],
    ]

    folder = Path(workspace.files_of("rating_workbook"))
    _, *index = read_csv(folder / "index")
    assert [entry[:2] for entry in index] == [
        ["A", "1"],
        ["a", "1"],
        ["a/..", "1"],
        [long_name, "1"],
    ]
    assert len(list(folder.glob("workbooks/*/*.xlsx"))) == 2
    assert all(len(tab) <= 31 and not set(tab) & set("[]:*?/\\'") for *_, tab in index)
    worksheets = {
        name: read_worksheet(folder / file, tab) for name, _, file, tab in index
    }
    assert worksheets["A"] == {
        **{
            "A1": note,
            "B1": "Stars",
            "C1": "2023/6/5",
            "D1": "2024/3/7",
            "D2": 7,
            "A3": "",
            "B3": 2,
        },
        **{
            "A7": "=HYPERLINK(",
            "B7": "007",
            "C7": ["=SUM(C2:C6)"],
            "D7": ["=SUM(D2:D6)"],
            "D8": [average_formula],
        },
    }
    for name, _, row_no, cells in rows:
        assert [
            f"{column}{row_no}" in worksheets[name] for column in "ABCD"[: len(cells)]
        ] == [c is not None for c in cells]


def test_export_without_sheets_writes_no_workbook(make_workspace):
    workspace = make_workspace()
    assert exports.export_workbook(workspace).isEmpty()
    assert list(Path(workspace.files_of("rating_workbook")).rglob("*.xlsx")) == []


def test_runs_overflow_to_new_sheet_at_column_limit(make_workspace):
    history = [
        row
        for run_seq in range(1, 5)
        for row in make_snapshot("A", DAY, run_seq, [run_seq])
    ]
    workspace = make_workspace(
        rating_sheets=[("A", 2, ["x", "1", "9"])], rating_history=history
    )
    sheets = append_runs_to_sheets(
        workspace.inputs.sheets(),
        workspace.history.read(),
        workspace.products(),
        max_columns=4,
    )
    assert collect_sorted_rows(
        explode_sheet_rows(sheets).filter("row_no IN (2, 7)"),
        "sheet_no",
        "row_no",
        "cells",
    ) == [
        (1, 2, ["x", "1", "9", "1"]),
        (1, 7, [None, None, None, "=SUM(D2:D6)"]),
        (2, 2, [None, "1", "2", "3"]),
        (2, 7, [None, "Total", "=SUM(C2:C6)", "=SUM(D2:D6)"]),
        (3, 2, [None, "1", "4"]),
        (3, 7, [None, "Total", "=SUM(C2:C6)"]),
    ]


def test_column_letters(spark):
    expected = {
        1: "A",
        26: "Z",
        27: "AA",
        52: "AZ",
        702: "ZZ",
        703: "AAA",
        1378: "AZZ",
        1379: "BAA",
        16_384: "XFD",
    }
    df = spark.range(20_000).filter(F.col("id").isin(*expected))
    assert (
        dict(collect_sorted_rows(df.withColumn("name", column_letters(F.col("id")))))
        == expected
    )


@pytest.fixture
def refreshed_thrice(make_workspace):
    days = [DAY - timedelta(days_ago) for days_ago in (2, 1, 0)]
    captures = [
        capture
        for day in days
        for capture in make_review_captures(
            "A", make_review_html(body=str(day.day)), day=day
        )
    ]
    workspace = make_workspace(
        product_catalog=[listed("A")], captures=captures, reviews=[review("A")]
    )
    runs.run_reviews(workspace, days[0], 1)
    runs.run_reviews(workspace, days[1], 1)
    with failing_write("rating_history"), pytest.raises(InterruptedError):
        runs.run_combined(workspace, DAY, 1)
    runs.run_combined(workspace, DAY, 1)
    return workspace


def list_versions_on_disk(workspace: Workspace) -> list[int]:
    """Return the versions that still have review data on disk."""
    bucket_dirs = Path(workspace.path("reviews")).glob("version=*/bucket=*")
    return sorted(int(path.parent.name.partition("=")[2]) for path in bucket_dirs)


def test_expiry_and_rollback_recover_from_interruptions_and_retain_one_backup(
    refreshed_thrice, monkeypatch
):
    workspace = refreshed_thrice
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "remove", lambda folder: 1 / 0)
        workspace.reviews.expire()
    with pytest.raises(ValueError, match="expired"):
        workspace.reviews.restore(1)
    assert backups.expire_versions(workspace) == []
    assert list_versions_on_disk(workspace) == [2, 4]
    assert collect_sorted_rows(workspace.reviews.read(), "comment") == [("7",)]

    without_captures = Workspace(
        workspace.inputs.with_tables(captures=None), workspace.output
    )
    with failing_write("reviews"), pytest.raises(InterruptedError):
        backups.restore_backups(without_captures)
    backups.restore_backups(without_captures)
    assert collect_sorted_rows(workspace.reviews.read(), "comment") == [("6",)]
    assert workspace.history.read().isEmpty()


def test_expiry_reports_but_does_not_delete_folders_from_other_processes(
    refreshed_thrice, tmp_path
):
    copy = Workspace(
        refreshed_thrice.inputs,
        shutil.copytree(refreshed_thrice.output, tmp_path / "copy"),
    )
    (bucket,) = copy.reviews.partitions()
    assert copy.reviews.expire() == [
        f"{copy.path('reviews')}/version={suffix}"
        for suffix in (f"1/bucket={bucket}", 3)
    ]
    assert list_versions_on_disk(copy) == [1, 2, 3, 4]


def test_compaction_deduplicates_consecutive_pages_with_unchanged_fields(
    make_workspace,
):
    pages = {
        0: make_page_html(1),
        2: make_page_html(1) + "<p>advert",
        3: make_page_html(2),
        4: make_page_html(1),
    }
    captures = [
        make_capture("A", 1, None, html, DAY + timedelta(day_offset))
        for day_offset, html in pages.items()
    ]
    workspace = make_workspace(captures=captures + captures[:1])
    assert collect_sorted_rows(
        page_archive.compact_pages(workspace), "capture_id", "dates", "freed_bytes"
    ) == [
        (captures[0][0], [DAY, DAY + timedelta(2)], len(pages[2])),
        (captures[2][0], [DAY + timedelta(3)], 0),
        (captures[3][0], [DAY + timedelta(4)], 0),
    ]
    stored_rows = collect_sorted_rows(
        page_archive.read_compacted_captures(workspace), "snapshot_date", "html"
    )
    assert [html for _, html in stored_rows] == [pages[0], pages[0], pages[3], pages[4]]


def test_compaction_preserves_results_in_all_run_modes(spark, awkward_dir, tmp_path):
    original = Workspace(InputTables(spark, awkward_dir), tmp_path / "whole")
    page_archive.compact_pages(original)
    compacted = Workspace(
        original.inputs.with_tables(
            captures=page_archive.read_compacted_captures(original)
        ),
        tmp_path / "compacted",
    )
    for mode in RunMode:
        assert collect_sorted_rows(
            runs.run(compacted, mode, DAY, 2)
        ) == collect_sorted_rows(runs.run(original, mode, DAY, 2))
