from dataclasses import replace
from datetime import date

import pytest

from starledger.layout import DEFAULT_LAYOUT, SELECTORS
from starledger.operators.markup import Selector
from starledger.operators.requests import RunMode
from starledger.plans.dispatch import dispatch
from starledger.plans.recovery import backfill_ratings, resume_ratings
from starledger.plans.runs import (
    run,
    run_combined,
    run_ratings,
    run_reviews,
    run_strict,
)
from starledger.plans.workspace import Workspace
from starledger.sources.inputs import CatalogError, InputTables
from tests.support import (
    BLOCKED_PAGE,
    DAY,
    make_review_html,
    make_capture,
    failing_write,
    listed,
    make_page_html,
    read_output_table,
    make_rating_captures,
    review,
    make_review_captures,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

EARLIER_DAY = date(2024, 3, 1)


def test_ratings_run_appends_five_rows_per_product_and_can_be_rolled_back(
    make_workspace,
):
    initial_history = make_snapshot("A", EARLIER_DAY, 41, [1, 1, 1, 1, 1])
    workspace = make_workspace(
        product_catalog=[
            listed("A"),
            listed("A"),
            listed("B"),
            ("C", "u1"),
            ("C", "u2"),
        ],
        rating_history=initial_history,
        captures=[
            *make_rating_captures("A", [15, 1, 0, 0, 0]),
            *make_rating_captures("B", ["1,234", 9, "1.2K"]),
            make_capture("B", 1, None, None, second=5),
            make_capture("B", 2, None, BLOCKED_PAGE, second=5),
            make_capture("B", 4, None, make_page_html(8), day=EARLIER_DAY),
        ],
    )
    assert collect_sorted_rows(run_ratings(workspace, DAY)) == [
        ("A", DAY, 42, 15, 1, 0, 0, 0, 16, 1.063, False),
        ("B", DAY, 42, 1234, 0, None, None, None, None, None, True),
    ]
    history = collect_sorted_rows(workspace.history.read())
    assert history[:5] == initial_history
    assert [row[-1] for row in history[10:]] == [
        "ok",
        "defaulted",
        "bad_count",
        "no_capture",
        "no_capture",
    ]
    quarantine = read_output_table(workspace, "catalog_quarantine")
    assert collect_sorted_rows(quarantine, "url", "verdict") == [
        ("u1", "conflict"),
        ("u2", "conflict"),
    ]

    assert (
        collect_sorted_rows(run_ratings(workspace, DAY), "run_seq", "is_new")
        == [(43, False)] * 2
    )
    assert workspace.history.read().count() == 25
    workspace.history.restore(0)
    assert collect_sorted_rows(workspace.history.read()) == initial_history


def test_reviews_run_replaces_only_products_with_all_pages(make_workspace):
    workspace = make_workspace(
        product_catalog=[listed(name) for name in ("emptied", "incomplete", "renewed")],
        reviews=[
            review(name)
            for name in ("emptied", "incomplete", "incomplete", "renewed", "retired")
        ],
        captures=[
            *make_review_captures("emptied"),
            *make_review_captures("incomplete", make_review_html())[:2],
            *make_review_captures(
                "renewed",
                make_review_html(),
                make_review_html(),
                make_review_html(None, None, "", None),
            ),
        ],
    )
    first_result = run_reviews(workspace, DAY, 1)
    assert collect_sorted_rows(
        first_result,
        "merchandise",
        "position",
        "customer",
        "overall",
        "status",
        "refreshed",
    ) == [
        ("incomplete", 0, "Bo", "Old", "ok", False),
        ("renewed", 0, "Ann", "Poor", "ok", True),
        ("renewed", 1, "Ann", "Poor", "ok", True),
        ("renewed", 2, "NoneValue", "", "bad_date", True),
        ("retired", 0, "Bo", "Old", "ok", False),
    ]
    assert collect_sorted_rows(run_reviews(workspace, DAY, 1)) == collect_sorted_rows(
        first_result
    )
    assert collect_sorted_rows(
        workspace.reviews.read(0).drop("refreshed")
    ) == collect_sorted_rows(workspace.inputs.reviews())


@pytest.fixture
def one_product(make_workspace):
    return make_workspace(
        product_catalog=[listed("A")],
        reviews=[review("A")],
        captures=make_review_captures(
            "A", make_review_html(), make_review_html(), depth=2
        ),
    )


@pytest.mark.parametrize("stopped_at", ["reviews", "rating_history"])
def test_restarted_combined_run_writes_no_duplicates(one_product, stopped_at):
    with failing_write(stopped_at), pytest.raises(InterruptedError):
        run_combined(one_product, DAY, 2)
    report = run_combined(one_product, DAY, 2)
    assert collect_sorted_rows(report) == [
        ("A", 10, 20, 30, 40, 50, 150, 3.667, True, 2, date(2022, 3, 3))
    ]
    assert collect_sorted_rows(one_product.history.read()) == make_snapshot(
        "A", DAY, 1, [10, 20, 30, 40, 50]
    )


def test_strict_run_writes_all_or_nothing(one_product):
    errors = run_strict(one_product, RunMode.COMBINED, DAY, 3)
    assert collect_sorted_rows(errors, "star", "page", "error") == [
        (star, 3, "no_capture") for star in (1, 2, 3)
    ]
    assert collect_sorted_rows(
        read_output_table(one_product, "run_errors")
    ) == collect_sorted_rows(errors)
    assert one_product.history.commits() == one_product.reviews.commits() == []

    assert run_strict(one_product, RunMode.COMBINED, DAY, 2).isEmpty()
    assert collect_sorted_rows(one_product.history.read()) == make_snapshot(
        "A", DAY, 1, [10, 20, 30, 40, 50]
    )
    assert collect_sorted_rows(one_product.reviews.read(), "customer") == [
        ("Ann",),
        ("Ann",),
    ]


def test_strict_run_validates_only_inputs_for_its_mode(make_workspace, tmp_path):
    captures = make_rating_captures("A", [1, None, "1.2K", 4]) + make_review_captures(
        "A", make_review_html(when=None), make_review_html(when="soon")
    )
    workspace = make_workspace(product_catalog=[listed("A")], captures=captures)

    def collect_errors(mode):
        return collect_sorted_rows(
            run_strict(workspace, mode, DAY, 1), "star", "page", "error", "occurrences"
        )

    assert collect_errors(RunMode.RATINGS) == [
        (3, None, "bad_count", 1),
        (5, None, "no_capture", 1),
    ]
    assert collect_errors(RunMode.REVIEWS) == [(1, 1, "bad_date", 2)]
    write_tables(
        tmp_path / "input", captures=make_rating_captures("A", [1, None, 3, 4, 5])
    )
    assert collect_errors(RunMode.RATINGS) == []
    assert (len(workspace.history.commits()), workspace.reviews.commits()) == (1, [])


@pytest.mark.parametrize(("mode", "page_depth"), [(1, 0), (1, 6), (2, None), (3, 1)])
def test_invalid_parameters_are_rejected_before_any_write(
    one_product, tmp_path, mode, page_depth
):
    with pytest.raises(ValueError):
        run(one_product, mode, DAY, page_depth)
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("mode", RunMode)
def test_empty_catalog_is_rejected(make_workspace, mode):
    with pytest.raises(CatalogError):
        run(make_workspace(), mode, DAY, 1)


def test_custom_layout_overrides_star_slugs_and_selectors(make_inputs, tmp_path):
    capture_id, url, *rest = make_capture("A", 1, None, '<p id="n">12 ratings</p>')
    inputs = make_inputs(
        product_catalog=[listed("A")],
        captures=[(capture_id, url.replace("one_star", "1"), *rest)],
    )
    selectors = SELECTORS | {"count_hook": Selector("p", "id", "n")}
    layout = replace(DEFAULT_LAYOUT, star_slugs=tuple("12345"), selectors=selectors)
    assert collect_sorted_rows(
        run_ratings(Workspace(inputs, tmp_path / "output", layout), DAY), "star_1"
    ) == [(12,)]


@pytest.mark.parametrize("stopped_at", ["reviews", "run_journal"])
def test_dispatch_resumes_after_interruption(one_product, tmp_path, stopped_at):
    write_tables(
        tmp_path / "input",
        run_requests=[
            (3, DAY, "2", "2"),
            (1, DAY, "7", "1"),
            (2, EARLIER_DAY, "0", None),
        ],
    )
    with failing_write(
        stopped_at, after=int(stopped_at == "run_journal")
    ), pytest.raises(InterruptedError):
        dispatch(one_product, requests_per_pass=2)
    expected = [(1, "bad_mode", 0, 0, 0), (2, "done", 5, 0, 0), (3, "done", 5, 1, 2)]
    assert collect_sorted_rows(dispatch(one_product)) == expected
    assert one_product.history.read().count() == 10

    commits = one_product.history.commits()
    assert collect_sorted_rows(dispatch(one_product)) == expected
    assert one_product.history.commits() == commits


def test_batched_dispatch_matches_sequential_dispatch(spark, awkward_dir, tmp_path):
    requests = [(1, DAY, "2", "3"), (2, date(2024, 3, 5), "1", "2"), (3, DAY, "1", "x")]
    requests.append((1000, date(2024, 3, 4), "0", ""))
    queue_dir = write_tables(tmp_path / "queue", run_requests=requests)
    inputs = InputTables(
        spark, awkward_dir, run_requests=f"{queue_dir}/run_requests.parquet"
    )

    def dispatch_and_collect(requests_per_pass):
        workspace = Workspace(inputs, tmp_path / str(requests_per_pass))
        journal = collect_sorted_rows(dispatch(workspace, requests_per_pass))
        return (
            journal,
            collect_sorted_rows(workspace.history.read()),
            collect_sorted_rows(workspace.reviews.read().drop("refreshed")),
        )

    assert dispatch_and_collect(4) == dispatch_and_collect(1)


def test_resume_appends_only_rows_missing_from_interrupted_run(make_workspace):
    partial_rows = make_snapshot("A", DAY, 5, [None, 2]) + make_snapshot(
        "retired", DAY, 5, [3]
    )
    workspace = make_workspace(
        product_catalog=[listed("A")],
        rating_history=[
            *partial_rows,
            partial_rows[1],
            *make_snapshot("A", EARLIER_DAY, 9, [1] * 5),
        ],
        captures=make_rating_captures("A", [7, 7, 7, 7]),
    )
    assert collect_sorted_rows(
        resume_ratings(workspace), "merchandise", "star", "rating_count", "added"
    ) == [
        ("A", 1, None, False),
        ("A", 2, 2, False),
        ("A", 3, 7, True),
        ("A", 4, 7, True),
        ("A", 5, None, True),
        ("retired", 1, 3, False),
    ]
    assert resume_ratings(workspace).filter("added").isEmpty()
    assert workspace.history.read().count() == 12


def test_backfill_reappends_snapshot_only_if_late_pages_change_it(
    make_workspace, tmp_path
):
    workspace = make_workspace(
        product_catalog=[listed("A"), listed("B")],
        rating_history=make_snapshot("B", DAY, 10, [1] * 5),
        captures=make_rating_captures("A", [1] * 5, EARLIER_DAY)
        + make_rating_captures("A", [2] * 4)
        + make_rating_captures("B", [9] * 5),
    )
    added_rows = collect_sorted_rows(
        backfill_ratings(workspace), "merchandise", "snapshot_date", "run_seq"
    )
    assert added_rows == [("A", EARLIER_DAY, 11)] * 5 + [("A", DAY, 17)] * 5
    assert backfill_ratings(workspace).isEmpty()

    write_tables(
        tmp_path / "input", captures=[make_capture("A", 5, None, make_page_html(2))]
    )
    assert (
        collect_sorted_rows(
            backfill_ratings(workspace), "snapshot_date", "rating_count"
        )
        == [(DAY, 2)] * 5
    )
    assert workspace.history.read().count() == 20
