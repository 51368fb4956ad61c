"""Test boundary conditions of the rating history reports against hand-calculated values."""

from datetime import date, timedelta
from math import log

from tests.support import assert_rows_equal, listed, review, make_snapshot


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(offset)


def make_daily_snapshots(
    product: str, counts_by_day: dict[int, list], status: str = "ok"
) -> list[tuple]:
    return [
        row
        for offset, counts in counts_by_day.items()
        for row in make_snapshot(product, day(offset), offset, counts, status)
    ]


def make_polarized_counts(one_star_count: int | None, five_star_count: int) -> list:
    return [one_star_count, 0, 0, 0, five_star_count]


def test_rating_changes_skip_incomplete_days_and_use_latest_run(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(1, 1),
            1: make_polarized_counts(None, 9),
            3: make_polarized_counts(9, 9),
            4: make_polarized_counts(2, 4),
            5: make_polarized_counts(1, 6),
        },
    )
    history += make_snapshot(
        "A", day(3), 99, make_polarized_counts(2, 4)
    ) + make_daily_snapshots("single", {0: make_polarized_counts(1, 1)})
    assert_rows_equal(
        report("rating_changes", rating_history=history + history[:5]),
        [
            ("A", day(3), 3, 1, 0, 0, 0, 3, 4, False, 4.0),
            ("A", day(4), 1, 0, 0, 0, 0, 0, 0, False, None),
            ("A", day(5), 1, -1, 0, 0, 0, 2, 1, True, None),
        ],
    )


def test_weeks_run_from_monday_to_sunday(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(0, 0),
            2: make_polarized_counts(1, 3),
            3: make_polarized_counts(3, 1),
            6: make_polarized_counts(1, 1),
            7: make_polarized_counts(0, 0),
        },
    )
    assert_rows_equal(
        report("rating_weekly_summary", rating_history=history),
        [
            ("A", day(0), 4, None, 3.0, 2.0, 4.0, 2),
            ("A", day(7), 1, None, None, None, None, 0),
        ],
    )


def test_decline_streak_requires_three_strict_decreases_and_spans_gaps(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(0, 4),
            1: make_polarized_counts(1, 3),
            4: make_polarized_counts(0, 0),
            9: make_polarized_counts(2, 2),
            10: make_polarized_counts(3, 1),
            11: make_polarized_counts(3, 1),
        },
    )
    history += make_daily_snapshots("A", {2: make_polarized_counts(0, 4)}, "defaulted")
    history += make_daily_snapshots(
        "level",
        {
            0: make_polarized_counts(0, 4),
            1: make_polarized_counts(1, 3),
            2: make_polarized_counts(2, 2),
            3: make_polarized_counts(2, 2),
            4: make_polarized_counts(3, 1),
        },
    )
    assert_rows_equal(
        report("rating_decline_streaks", rating_history=history),
        [("A", day(0), day(10), 3, 5.0, 2.0)],
    )


def test_change_point_requires_20_ratings_per_side_and_breaks_ties_by_earliest_date(
    report,
):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(0, 0),
            1: make_polarized_counts(0, 20),
            2: make_polarized_counts(0, 20),
            3: make_polarized_counts(20, 20),
        },
    )
    history += make_daily_snapshots(
        "few",
        {
            0: make_polarized_counts(0, 0),
            1: make_polarized_counts(0, 19),
            2: make_polarized_counts(50, 19),
        },
    )
    assert_rows_equal(
        report("rating_change_points", rating_history=history),
        [("A", day(1), 20, 20, 5.0, 1.0, 160.0)],
    )


def test_averages_around_reviews_have_inclusive_bounds(report):
    review_counts = {5: 1, 6: 1, 13: 1, 14: 1, 20: 1, 21: 2, 27: 1, 28: 1}
    reviews = [
        review("A", 10 * offset + i, f"C{i}", day(offset))
        for offset in review_counts
        for i in range(review_counts[offset])
    ]
    reviews += [review("A", 999, "C0", day(21)), review("A", 998, day=None)]
    matched, unmatched = (day(20), 3.0), (None, None)
    expected_by_day = {
        6: unmatched + matched,
        13: unmatched + matched,
        21: matched + unmatched,
        27: matched + unmatched,
    }
    result = report(
        "rating_around_reviews",
        rating_history=make_daily_snapshots("A", {20: make_polarized_counts(1, 1)}),
        reviews=reviews,
    )
    assert_rows_equal(
        result,
        [
            (
                "A",
                day(offset),
                review_counts[offset],
                *expected_by_day.get(offset, unmatched + unmatched),
            )
            for offset in review_counts
        ],
    )


def test_gaps_start_at_first_attempt_and_trailing_gap_stays_open(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(None, 1),
            2: make_polarized_counts(1, 1),
            4: make_polarized_counts(-1, 1),
            6: make_polarized_counts(1, 1),
        },
    ) + make_daily_snapshots("B", {8: make_polarized_counts(1, 1)})
    assert_rows_equal(
        report("history_gaps", rating_history=history),
        [
            ("A", day(0), day(1), 2, 1, False),
            ("A", day(3), day(5), 3, 1, False),
            ("A", day(7), day(8), 2, 0, True),
        ],
    )


def test_compaction_starts_new_period_when_counts_revert(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(1, 1),
            3: make_polarized_counts(1, 1),
            4: make_polarized_counts(2, 1),
            6: make_polarized_counts(1, 1),
        },
    )
    assert_rows_equal(
        report("history_compaction", rating_history=history),
        [
            ("A", day(0), day(3), day(4), 2, *make_polarized_counts(1, 1)),
            ("A", day(4), day(4), day(6), 1, *make_polarized_counts(2, 1)),
            ("A", day(6), day(6), None, 1, *make_polarized_counts(1, 1)),
        ],
    )


def test_daily_quality_counts_duplicate_rows_once(report):
    history = 2 * make_snapshot("A", day(0), 1, [1] * 5) + make_snapshot(
        "A", day(0), 2, [None], "bad_count"
    )
    history += make_snapshot("B", day(0), 1, [None] * 5, "no_capture") + make_snapshot(
        "B", day(1), 3, [0] * 5, "defaulted"
    )
    result = report("daily_run_quality", rating_history=history)
    assert_rows_equal(result, [(day(0), 2, 1, 5, 0, 1, 5), (day(1), 1, 1, 0, 5, 0, 0)])


def test_blocked_pages_do_not_shorten_the_polling_interval(report):
    history = make_daily_snapshots(
        "blocked weekly", {offset: [4] * 5 for offset in range(29) if offset % 7 != 3}
    )
    history += make_daily_snapshots(
        "blocked weekly", {offset: [0] * 5 for offset in range(3, 29, 7)}, "defaulted"
    )
    history += make_daily_snapshots(
        "unrated", {offset: [0] * 5 for offset in range(29)}, "defaulted"
    )
    history += make_daily_snapshots(
        "busy", {offset: [offset + 1] * 5 for offset in range(-1, 29)}
    )
    assert_rows_equal(
        report("polling_intervals", rating_history=history),
        [
            ("blocked weekly", 24, 0, 28, 0.0, 14),
            ("unrated", 28, 0, 28, 0.0, 14),
            ("busy", 28, 28, 28, log(57), 1),
        ],
    )


def test_scorecard_looks_back_at_least_28_days(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(1, 0),
            2: make_polarized_counts(1, 3),
            3: make_polarized_counts(0, 1),
            30: make_polarized_counts(2, 2),
        },
    )
    history += make_daily_snapshots(
        "young", {3: make_polarized_counts(0, 1), 30: make_polarized_counts(1, 0)}
    )
    reviews = [
        review("A", 0, day=day(5), page=2),
        review("A", 1, day=day(5), title="First"),
        review("A", 0, day=None),
    ]
    catalog = [listed("A"), listed("young"), listed("new")]
    assert_rows_equal(
        report(
            "product_scorecard",
            product_catalog=catalog,
            rating_history=history,
            reviews=reviews * 2,
        ),
        [
            ("A", day(30), 4, 3.0, -1.0, 3, day(5), "First"),
            ("young", day(30), 1, 1.0, None, 0, None, None),
            ("new", None, None, None, None, 0, None, None),
        ],
    )


def test_top_movers_require_50_ratings_within_28_days_and_break_ties_by_name(report):
    history = make_daily_snapshots(
        "b",
        {
            0: make_polarized_counts(99, 0),
            1: make_polarized_counts(25, 25),
            29: make_polarized_counts(25, 75),
        },
    )
    history += make_daily_snapshots(
        "B", {9: make_polarized_counts(50, 50), 29: make_polarized_counts(50, 150)}
    ) + make_daily_snapshots(
        "falls", {1: make_polarized_counts(0, 50), 2: make_polarized_counts(50, 50)}
    )
    history += make_daily_snapshots(
        "small", {1: make_polarized_counts(49, 0), 29: make_polarized_counts(49, 49)}
    ) + make_daily_snapshots(
        "still", {1: make_polarized_counts(30, 30), 5: make_polarized_counts(40, 40)}
    )
    assert_rows_equal(
        report("top_rating_movers", rating_history=history),
        [
            ("up", 1, "B", 3.0, 4.0, 1.0),
            ("up", 2, "b", 3.0, 4.0, 1.0),
            ("down", 1, "falls", 5.0, 3.0, -2.0),
        ],
    )


def test_rollup_distinguishes_null_host_from_all_hosts_total(report):
    history = make_daily_snapshots(
        "A",
        {
            0: make_polarized_counts(9, 9),
            30: make_polarized_counts(1, 3),
            31: make_polarized_counts(0, 0),
        },
    ) + make_daily_snapshots("B", {5: make_polarized_counts(4, 0)})
    history += make_daily_snapshots("retired", {5: make_polarized_counts(7, 7)})
    assert_rows_equal(
        report(
            "storefront_rollup",
            product_catalog=[listed("A"), ("B", "no-scheme")],
            rating_history=history,
        ),
        [
            (day(0), False, "shop.example", 1, 4, 4.0, 0.25),
            (day(0), False, None, 1, 4, 1.0, 1.0),
            (day(0), True, None, 2, 8, 2.5, 0.625),
            (day(31), False, "shop.example", 1, 0, None, None),
            (day(31), True, None, 1, 0, None, None),
        ],
    )
