import shutil
from datetime import timedelta

import pytest

from starledger.cli import main
from starledger.plans import backups, intake
from starledger.plans.intake import expired_pages
from starledger.plans.retention import retain_pages
from starledger.plans.workspace import Workspace
from starledger.sources.files import Folder
from starledger.streaming.pages import StarCounts
from tests.support import (
    BLOCKED_PAGE,
    DAY,
    make_capture,
    get_parquet_mtimes,
    failing_write,
    listed,
    make_rating_captures,
    collect_sorted_rows,
    write_tables,
)

DAYS = [DAY + timedelta(offset) for offset in (0, 1, 5, 6, 7)]
# Per product: the HTML for each date in DAYS and its expected final verdict (if expired, the expiry date's index).
SCENARIOS = {
    "daily": (["a", "b", "c", "d", "e"], [2, 3, 4, "recent", "recent"]),
    "blocked": (
        ["a", "b", BLOCKED_PAGE, "", BLOCKED_PAGE],
        [2, "last_good", 4, "recent", "recent"],
    ),
    "returning": (["a", None, None, None, "é"], [4, None, None, None, "recent"]),
    "unlisted": (["a", None, None, "d", None], [2, None, None, "recent", None]),
}


@pytest.fixture
def tracker(make_workspace):
    """Return a workspace with the SCENARIOS captures and the expected final verdict for each page."""
    captures, expected_verdicts = [], []
    for name, (pages, outcomes) in SCENARIOS.items():
        for snapshot_date, html, outcome in zip(DAYS, pages, outcomes):
            captures.append(make_capture(name, 1, None, html, snapshot_date))
            if html is not None:
                verdict_and_expiry = (
                    (outcome, None)
                    if isinstance(outcome, str)
                    else ("expired", DAYS[outcome])
                )
                expected_verdicts.append(
                    (
                        captures[-1][1],
                        snapshot_date,
                        captures[-1][0],
                        len(html.encode()),
                        *verdict_and_expiry,
                    )
                )
    catalog = [listed(name) for name in SCENARIOS if name != "unlisted"]
    return make_workspace(product_catalog=catalog, captures=captures * 2), sorted(
        expected_verdicts
    )


def assert_holds_only_unexpired_pages(
    workspace: Workspace, verdicts: list[tuple]
) -> None:
    retained_ids = {verdict[2] for verdict in verdicts if verdict[4] != "expired"}
    expected = [
        row
        for row in collect_sorted_rows(
            workspace.inputs.captures().distinct(), "capture_id", "html"
        )
        if row[0] in retained_ids
    ]
    on_disk_df = workspace.spark.read.parquet(
        *map(str, get_parquet_mtimes(workspace.path("pages")))
    )
    for pages_df in (intake.page_store(workspace).read(), on_disk_df):
        assert collect_sorted_rows(pages_df, "capture_id", "html") == expected


def test_multi_date_load_is_idempotent(tracker):
    workspace, expected_verdicts = tracker
    assert collect_sorted_rows(retain_pages(workspace)) == expected_verdicts
    assert_holds_only_unexpired_pages(workspace, expected_verdicts)
    mtimes_before = get_parquet_mtimes(workspace.output)
    assert collect_sorted_rows(retain_pages(workspace)) == expected_verdicts
    assert get_parquet_mtimes(workspace.output) == mtimes_before
    intake.ingest_captures(workspace)
    assert_holds_only_unexpired_pages(workspace, expected_verdicts)


def test_incremental_load_recovers_from_failures_and_rewrites_only_partitions_with_expired_pages(
    tracker, monkeypatch
):
    workspace, expected_verdicts = tracker
    store = intake.page_store(workspace)
    retain_pages(workspace, dates=DAYS[:2])
    second_day_parts = store.parts(only=DAYS[1:2])
    with failing_write("pages"), pytest.raises(InterruptedError):
        retain_pages(workspace, dates=DAYS[2:3])
    assert (store.read().count(), expired_pages(workspace).read().count()) == (6, 3)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "remove", lambda folder: 1 / 0)
        retain_pages(workspace, dates=DAYS[2:3])
    assert store.read().count() == 5 and store.parts(only=DAYS[1:2]) == second_day_parts

    retain_pages(workspace, dates=DAYS[3:4])
    assert collect_sorted_rows(retain_pages(workspace)) == expected_verdicts
    assert expired_pages(workspace).read().count() == 7
    assert_holds_only_unexpired_pages(workspace, expected_verdicts)


def test_late_arriving_capture_replaces_page_and_delisting_expires_last_good_page(
    make_workspace, tmp_path
):
    old_capture = make_capture("A", 1, None, "old", DAYS[0])
    superseded_capture = make_capture("B", 1, None, "beaten", DAYS[1])
    workspace = make_workspace(
        product_catalog=[listed("A")], captures=[old_capture, superseded_capture]
    )
    assert collect_sorted_rows(retain_pages(workspace, keep_dates=1), "verdict") == [
        ("last_good",),
        ("recent",),
    ]
    late_capture = make_capture("B", 1, None, "late", DAYS[1], second=9)
    write_tables(tmp_path / "input", captures=[late_capture])
    delisted_workspace = Workspace(
        workspace.inputs.with_tables(product_catalog=None), workspace.output
    )
    verdicts = collect_sorted_rows(retain_pages(delisted_workspace, keep_dates=1))
    assert [verdict[2:] for verdict in verdicts] == [
        (old_capture[0], 3, "expired", DAYS[1]),
        (late_capture[0], 4, "recent", None),
    ]
    assert_holds_only_unexpired_pages(workspace, verdicts)


def test_retention_returns_empty_without_pages_and_rejects_zero_keep_dates(
    make_workspace,
):
    workspace = make_workspace(captures=[make_capture("A", 1, None, None)])
    assert retain_pages(workspace).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        retain_pages(workspace, keep_dates=0)


def test_run_reads_retained_pages(make_workspace, tmp_path):
    workspace = make_workspace(
        product_catalog=[listed("A")],
        captures=make_rating_captures("A", [1, 2, 3, 4, 5]),
    )
    for command in (
        "retain --keep-dates 1",
        "run --mode 0 --date 2024-03-07 --stored-pages --input captures=",
    ):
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
    assert collect_sorted_rows(workspace.history.read(), "rating_count") == [
        (count,) for count in range(1, 6)
    ]


def test_superseded_command_lists_versions_older_than_backup_for_all_outputs(
    spark, make_workspace, tmp_path, capsys
):
    workspace = make_workspace(
        product_catalog=[listed("A")], captures=make_rating_captures("A", [1])
    )
    stream = StarCounts(workspace)
    stream.catch_up()
    for _ in range(2):
        stream.table.replace(stream.table.read())
    for _ in range(3):
        workspace.publish_files("report", spark.range(1, numPartitions=1).write.csv)
    workspace_copy = Workspace(
        workspace.inputs, shutil.copytree(workspace.output, tmp_path / "copy")
    )

    assert (
        main(
            [
                "superseded",
                "--data",
                str(tmp_path / "input"),
                "--output",
                workspace_copy.output,
            ]
        )
        == 0
    )
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in lines] == [["report", "1"], ["star_counts", "1"]]
    assert backups.expire_versions(workspace_copy) == [folder for *_, folder in lines]
    assert all(
        Folder(spark, folder).size() == int(size) > 0 for *_, size, folder in lines
    )
    assert (
        backups.expire_versions(workspace)
        == backups.find_superseded_versions(workspace)
        == []
    )
    assert stream.catch_up().count() == 1
