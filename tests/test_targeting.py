"""Test the selection of products due for a review refresh, and review coverage against site-reported counts."""

from datetime import date, timedelta

import pytest

from starledger.cli import main
from starledger.plans.targeting import list_due_requests, refresh_due_products
from tests.support import (
    BLOCKED_PAGE,
    DAY,
    assert_matches_sql,
    make_review_html,
    make_capture,
    listed,
    make_page_html,
    make_rating_captures,
    review,
    make_review_captures,
    collect_sorted_rows,
    make_snapshot,
)

LAST_REFRESH = date(2024, 2, 26)
OLD = date(2023, 5, 1)
FRESH = date(2022, 3, 3)


def test_only_due_products_are_parsed_and_refreshed(make_workspace, parsed_pages):
    counts = {
        "steady": [1, 2, None, 99, 99],
        "moved": [1, 3, 0],
        "emptied": [0, 2, 0],
        "incomplete": [2, 2, 0],
        "unread": [1, "1.2K", 0],
        "new": [1, 2, 0],
    }
    history = [
        row
        for name in counts
        if name != "new"
        for row in make_snapshot(name, LAST_REFRESH, 5, [1, 2, 0])
    ]
    history += make_snapshot("steady", LAST_REFRESH, 6, [7, None, 7]) + make_snapshot(
        "steady", OLD, 9, [7, 7, 7]
    )
    history += [
        row
        for name in ("moved", "new")
        for row in make_snapshot(name, LAST_REFRESH + timedelta(1), 7, [1, 3, 0])
    ]
    pages = {
        name: make_review_captures(name, make_review_html(), make_review_html())[:3]
        for name in counts
    }
    pages |= {
        "emptied": make_review_captures("emptied")[:3],
        "incomplete": pages["incomplete"][:2],
    }
    stored_reviews = [review(name) for name in (*counts, "retired") if name != "new"]
    workspace = make_workspace(
        product_catalog=list(map(listed, counts)),
        rating_history=history,
        reviews=stored_reviews * 2,
        captures=[
            page
            for name in counts
            for page in make_rating_captures(name, counts[name]) + pages[name]
        ],
    )
    assert collect_sorted_rows(
        refresh_due_products(workspace, DAY, LAST_REFRESH, page_depth=1)
    ) == [
        ("emptied", "moved", True, 1, 0, None),
        ("incomplete", "moved", False, 1, 1, OLD),
        ("moved", "moved", True, 1, 2, FRESH),
        ("new", "no_baseline", True, 0, 2, FRESH),
        ("retired", "untracked", False, 1, 1, OLD),
        ("steady", "steady", False, 1, 1, OLD),
        ("unread", "unread", True, 1, 2, FRESH),
    ]
    assert len(parsed_pages) == 3 * len(counts) + 14 and {
        page[0] for page in pages["steady"]
    }.isdisjoint(parsed_pages)
    assert workspace.reviews.names().count() == 7
    workspace.reviews.restore(workspace.reviews.backup_version())
    assert collect_sorted_rows(
        workspace.reviews.read().drop("refreshed").distinct()
    ) == sorted(stored_reviews)
    assert workspace.reviews.names().count() == 6


def test_fetch_requests_include_only_due_products(make_workspace):
    workspace = make_workspace(
        product_catalog=[listed("moved"), listed("steady")],
        rating_history=[
            row
            for name in ("moved", "steady")
            for row in make_snapshot(name, LAST_REFRESH, 1, [1, 2, 3])
        ],
        captures=make_rating_captures("moved", [1, 2, 4])
        + make_rating_captures("steady", [1, 2, 3]),
    )
    requests = list_due_requests(workspace, DAY, LAST_REFRESH, page_depth=1)
    assert collect_sorted_rows(requests, "url") == sorted(
        (page[1],) for page in make_review_captures("moved")[:3]
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--since 2024-03-08", "lies after"),
        ("--since 2024-02-26 --depth 0", "page depth"),
    ],
)
def test_invalid_refresh_options_are_rejected(
    make_workspace, tmp_path, capsys, options, complaint
):
    path_args = ["--data", str(tmp_path / "input"), "--output", make_workspace().output]
    assert (
        main(["refresh-due", "--date", "2024-03-07", *options.split(), *path_args]) == 1
    )
    assert complaint in capsys.readouterr().err and not (tmp_path / "output").exists()


def test_coverage_distinguishes_reviews_beyond_page_depth_from_missing_reviews(
    report, tmp_path
):
    def make_page_with_review_count(count_text: str, *blocks: str) -> str:
        return make_page_html("2,050", *blocks).replace(
            "total ratings", f"total ratings,{count_text}"
        )

    undated_blocks = make_review_html(when=None), make_review_html(when="soon")
    captures = [
        make_capture(
            "A",
            1,
            1,
            make_page_with_review_count(
                " 1,204\n with&nbsp;reviews ",
                make_review_html(),
                make_review_html(body="Other."),
                *undated_blocks,
            ),
        ),
        make_capture(
            "A",
            1,
            2,
            make_page_with_review_count(" 9 with reviews", make_review_html()),
        ),
        make_capture("A", 1, 3, BLOCKED_PAGE),
        make_capture("A", 1, 4, ""),
        make_capture("A", 2, 1, make_page_with_review_count(" 7 with reviews")),
        make_capture(
            "A",
            2,
            1,
            make_page_with_review_count(
                " 1 with reviews", make_review_html(), make_review_html("Bo")
            ),
            second=5,
        ),
        make_capture(
            "A", 3, 1, make_page_with_review_count("3 with reviews", make_review_html())
        ),
        make_capture("B", 1, 1, make_page_with_review_count(" 1.2K with reviews")),
        make_capture("B", 2, 1, make_page_with_review_count(" 4 with Reviews")),
    ]
    coverage = report(
        "review_coverage",
        product_catalog=[listed("A"), listed("B")],
        captures=captures * 2,
    )
    assert collect_sorted_rows(coverage) == [
        ("A", 1, 1204, 3, 3, 1154, 47),
        ("A", 2, 1, 2, 4, 0, 0),
        ("A", 3, None, 1, 4, None, None),
        ("B", 1, None, 0, 4, None, None),
        ("B", 2, None, 0, 4, None, None),
        ("B", 3, None, 0, 5, None, None),
    ]
    assert_matches_sql(coverage, "review_coverage", str(tmp_path / "input"))
