import pytest

from starledger.cli import main
from tests.support import (
    make_review_html,
    listed,
    make_rating_captures,
    make_review_captures,
    collect_sorted_rows,
)


@pytest.fixture
def workspace(make_workspace):
    captures = make_rating_captures("Fan", [15, 1, 0, 0, 0]) + make_review_captures(
        "Fan", make_review_html()
    )
    return make_workspace(product_catalog=[listed("Fan")], captures=captures)


@pytest.fixture
def command(workspace, tmp_path):
    return lambda args: main(
        [*args.split(), "--data", str(tmp_path / "input"), "--output", workspace.output]
    )


def test_runs_append_versions_that_can_be_restored(command, workspace, capsys):
    assert command("run --mode 0 --date 2024-03-07 --input rating_history=") == 0
    assert "1.063" in capsys.readouterr().out
    assert command("run --mode combined --date 2024-03-07 --depth 1 --show 0") == 0
    assert command("versions --table history") == 0
    assert capsys.readouterr().out == "1\tappend\trun-1\n2\tappend\trun-2\n"
    assert command("query product_scorecard") == 0
    assert "3.667" in capsys.readouterr().out
    assert command("restore --table history --version 1") == 0
    assert set(collect_sorted_rows(workspace.history.read(), "run_seq")) == {(1,)}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("run --mode 1 --date 2024-03-07 --depth 6", "page depth"),
        ("run-strict --mode 2 --date 2024-03-07 --depth 2", "3 errors"),
    ],
)
def test_rejected_commands_print_error_and_exit_nonzero(
    command, capsys, text, complaint
):
    assert command(text) == 1
    assert complaint in capsys.readouterr().err


def test_query_result_can_be_saved(spark, workspace, tmp_path):
    assert (
        main(
            [
                "query",
                "rating_requests",
                "--data",
                str(tmp_path / "input"),
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 5
