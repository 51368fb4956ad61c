"""Test review and capture reports against hand-computed values. All names and texts are synthetic."""

from datetime import date, timedelta
from math import log

from tests.support import (
    BLOCKED_PAGE,
    DAY,
    assert_rows_equal,
    make_review_html,
    make_capture,
    listed,
    make_page_html,
    make_rating_captures,
    review,
    make_review_captures,
    make_url_stem,
    make_page_url,
)

HOST = "shop.example"


def date_in_may(day: int) -> date:
    return date(2023, 5, day)


def make_two_count_html(hook_count: str, class_count: str) -> str:
    hook_html = (
        f'<div data-hook="cr-filter-info-review-rating-count">{hook_count}</div>'
    )
    return (
        f'{hook_html}<div class="a-row a-spacing-base a-size-base">{class_count}</div>'
    )


def make_capture_for_url(url: str, html: str | None, day: date = DAY) -> tuple:
    capture_id, _, *rest = make_capture("", 1, None, html, day)
    return capture_id, url, *rest


def test_page_depth_reach_counts_only_critical_reviews_in_first_five_pages(report):
    rows = [
        review("A", page=2, day=None),
        review("A", page=3, day=date_in_may(9)),
        review("A", 1, page=3, day=date_in_may(9)),
    ]
    rows += [
        review("A", page=5, day=date_in_may(2)),
        review("A", page=6),
        review("A", rating=4),
    ]
    assert_rows_equal(
        report("page_depth_reach", reviews=rows * 2),
        [
            ("A", 1, 0, 0.0, None),
            ("A", 2, 1, 0.25, None),
            ("A", 3, 3, 0.75, date_in_may(9)),
            ("A", 4, 3, 0.75, date_in_may(9)),
        ]
        + [("A", 5, 4, 1.0, date_in_may(2))],
    )


def test_pagination_audit_detects_duplicates_short_pages_and_out_of_order_reviews(
    report,
):
    rows = [review("A", i, f"C{i}", date_in_may(20)) for i in range(10)]
    rows += [
        review("A", 0, "C9", date_in_may(20), page=2),
        review("A", 1, day=None, page=2),
        review("A", 0, day=date_in_may(21), page=4),
    ]
    result = report(
        "pagination_audit", reviews=rows + rows[:2] + [review("A", rating=2)]
    )
    assert_rows_equal(result, [("A", 1, 13, 4, 1, 1, 1), ("A", 2, 1, 1, 0, 0, 0)])


def test_monthly_report_compares_with_previous_calendar_month(report):
    december = date(2022, 12, 1)
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    rows = [review("A", i, day=december + timedelta(30)) for i in (0, 1)]
    rows += [
        review("A", 2, day=december, rating=3, comment="NoneValue"),
        review("A", 3, day=january, rating=2, comment=""),
    ]
    rows += [
        review("A", 4, day=march),
        review("A", 5, day=None, comment=None),
        review("A", 6, day=march, rating=4),
    ]
    assert_rows_equal(
        report("critical_reviews_monthly", reviews=rows),
        [
            ("A", december, 1, 0, 1, 2, 1, 0),
            ("A", january, 0, 1, 0, 1, 0, 2),
            ("A", march, 1, 0, 0, 1, 1, 0),
            ("A", None, 1, 0, 0, 1, 0, None),
        ],
    )


def test_latest_reviews_break_ties_by_rating_then_first_position(report):
    rows = [
        review("A", 0, "third", date_in_may(9), rating=2),
        review("A", 5, "second", date_in_may(9)),
        review("A", 8, "undated", None),
    ]
    rows += [
        review("A", 0, "first", date_in_may(9), page=2),
        review("A", 4, "first", date_in_may(9)),
    ]
    rows += [
        review("A", i, name, date_in_may(8 - i), rating=3)
        for i, name in enumerate(["fourth", "fifth", "sixth"])
    ]
    result = report("latest_critical_reviews", reviews=rows).select("place", "customer")
    assert_rows_equal(
        result, list(enumerate(["first", "second", "third", "fourth", "fifth"], 1))
    )


def test_complaint_terms_require_two_reviews_and_exclude_terms_common_to_all_products(
    report,
):
    rows = [
        review("A", 0, comment="Bad LEAK, leak, drip once"),
        review("A", 1, comment="bad leak drip"),
    ]
    rows += [review("B", i, comment="bad twin") for i in (0, 1)] + [
        review("silent", comment="NoneValue")
    ]
    score = 2 * log(2 / 1)
    assert_rows_equal(
        report("complaint_terms", reviews=rows),
        [("A", 1, "drip", 2, score), ("A", 2, "leak", 2, score)],
    )


def test_search_scores_by_bm25_and_breaks_ties_by_name(report):
    texts = {
        "A": "battery battery",
        "C": "battery died",
        "B": "Battery, dead",
        "D": "too loud",
        "E": None,
    }
    idf = log(1 + 1.5 / 3.5)
    result = report(
        "review_search",
        reviews=[review(name, comment=text) for name, text in texts.items()],
    )
    ranking = [(1, "A", idf * 4.4 / 3.2), (2, "B", idf), (3, "C", idf)]
    assert_rows_equal(
        result,
        [
            ("battery charge", rank, name, 1, 1, 0, score)
            for rank, name, score in ranking
        ],
    )


def test_safety_mentions_match_whole_words_in_body_or_title(report):
    rows = [
        review("A", i, day=date_in_may(3), comment="FIRE-risk, fire!", title="Fire")
        for i in (0, 1)
    ]
    rows += [
        review("A", 2, day=date_in_may(8), comment=None, title="fire"),
        review("A", 3, day=None, comment="smoke"),
    ]
    result = report(
        "safety_mentions", reviews=rows + [review("B", comment="fireplace")]
    )
    assert_rows_equal(
        result,
        [
            ("A", "fire", 2, date_in_may(3), date_in_may(8)),
            ("A", "smoke", 1, None, None),
        ],
    )


def test_reviewer_profiles_require_named_reviewer_and_two_products(report):
    rows = [review("A", i, "Bo", date_in_may(1)) for i in (0, 1)] + [
        review("B", 0, "Bo", date_in_may(1), 2),
        review("B", 1, "Bo", date_in_may(4), 3),
    ]
    rows += [review(name, 2, "Undated", None) for name in "AB"] + [
        review(name, 3, "Shop Customer") for name in "AB"
    ]
    rows += [review("A", i, "Loyal", date_in_may(i)) for i in (4, 5)]
    result = report("reviewer_profiles", reviews=rows)
    assert_rows_equal(
        result,
        [
            ("Bo", 3, 2, 2.0, date_in_may(1), date_in_may(4), 2),
            ("Undated", 2, 2, 1.0, None, None, 0),
        ],
    )


def test_review_campaigns_require_sixty_characters_and_three_reviewers(report):
    long_text = "a " + "b" * 58
    short_text = "a " + "b" * 57
    other_text = "c" * 60
    rows = [
        review("A", 0, "X", date_in_may(2), comment=long_text),
        review("A", 1, "Y", None, comment=f" {long_text.upper()}\n"),
    ]
    rows += [
        review("B", 0, "Z", date_in_may(7), comment=long_text.replace(" ", "\xa0 "))
    ]
    rows += [review("C", i, name, comment=short_text) for i, name in enumerate("XYZ")]
    rows += [
        review("D", i, name, comment=other_text)
        for i, name in enumerate(["X", "Y", "Y", "NoneValue"])
    ]
    assert_rows_equal(
        report("review_campaigns", reviews=rows),
        [(long_text, 3, 2, date_in_may(2), date_in_may(7))],
    )


def test_selector_drift_counts_each_error_type_and_skips_blocked_pages(report):
    blocks = (
        make_review_html(),
        make_review_html(when=None),
        make_review_html(when="on May 32, 2020"),
        make_review_html(body=None),
    )
    pages = [
        make_page_html("1.2K", *blocks),
        make_page_html(),
        make_two_count_html("1", "2"),
        BLOCKED_PAGE,
        None,
    ]
    captures = [make_capture("A", 1, 1, html) for html in pages] * 2 + [
        make_capture_for_url("probe", make_page_html(3))
    ]
    result = report("selector_drift", captures=captures)
    assert_rows_equal(
        result,
        [(HOST, DAY, 3, 1, 1, 1, 1, 4, 2, 1), (None, DAY, 1, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_orphan_captures_match_urls_exactly_and_report_size_in_bytes(report):
    sixth_page_url = make_page_url(make_url_stem("A"), 1, 6)
    uppercase_url = make_page_url(make_url_stem("A"), 1).upper()
    captures = [
        make_capture("A", 5, 5, "kept"),
        *[make_capture_for_url(sixth_page_url, "né")] * 2,
        make_capture_for_url(sixth_page_url, None, DAY + timedelta(1)),
    ]
    result = report(
        "orphan_captures",
        product_catalog=[listed("A")],
        captures=captures + [make_capture_for_url(uppercase_url, None)],
    )
    assert_rows_equal(
        result, [(sixth_page_url, 2, 3, DAY + timedelta(1)), (uppercase_url, 1, 0, DAY)]
    )


def test_retry_yield_counts_recovered_and_regressed_pages(report):
    attempts = {
        1: [None, "page"],
        2: ["page", BLOCKED_PAGE],
        3: ["page", None],
        4: ["", "page", ""],
        5: ["page"],
    }
    captures = [
        make_capture("A", star, None, html, second=i)
        for star in attempts
        for i, html in enumerate(attempts[star])
    ]
    assert_rows_equal(
        report("retry_yield", captures=captures * 2), [(HOST, DAY, 5, 5, 2, 1, 2)]
    )


def test_mode_count_agreement_compares_counts_each_mode_would_store(report):
    raw_counts = {
        1: (None, 500),
        2: (None, 0),
        3: (None, None),
        4: ("1.2K", 7),
        5: ("1.2K", None),
    }
    captures = [
        make_capture("A", star, page, make_page_html(text))
        for star in raw_counts
        for page, text in zip((None, 1), raw_counts[star])
    ]
    result = report(
        "mode_count_agreement", captures=captures + make_rating_captures("alone", [1])
    )
    assert_rows_equal(result, [(HOST, DAY, 1, 1, 1, 1, 500)])


def test_both_count_elements_are_parsed(report):
    html = make_two_count_html("1,204 x", "2K")
    result = report(
        "parse_count", captures=[make_capture("A", star, None, html) for star in (1, 2)]
    )
    assert_rows_equal(
        result, [("count_hook", "1,204 x", 2, 1204), ("count_class", "2K", 2, None)]
    )


def test_review_diff_ignores_position_changes_and_incomplete_products(report):
    review_date = date(2022, 3, 3)
    blocks = (
        make_review_html("New"),
        make_review_html("Moved"),
        make_review_html("Edited", body="Worse."),
        make_review_html("Blank", body=""),
    )
    comments = {
        "Moved": "It broke.",
        "Gone": "It broke.",
        "Edited": "It broke.",
        "Blank": None,
    }
    stored_reviews = [
        review(product, i, name, review_date, comment=comments[name], title="Poor")
        for product in "AB"
        for i, name in enumerate(comments)
    ]
    captures = make_review_captures("A", *blocks, depth=5) + make_review_captures(
        "B", depth=4
    )
    assert_rows_equal(
        report(
            "review_changes",
            product_catalog=[listed("A"), listed("B")],
            captures=captures,
            reviews=stored_reviews,
        ),
        [
            ("A", review_date, "New", 1, "Poor", "added", None, "It broke."),
            ("A", review_date, "Gone", 1, "Poor", "removed", "It broke.", None),
            ("A", review_date, "Edited", 1, "Poor", "edited", "It broke.", "Worse."),
        ],
    )


def test_refetch_requests_report_each_reason(report):
    attempts = {
        2: [None, None],
        3: ["page", ""],
        4: [BLOCKED_PAGE, None],
        5: [BLOCKED_PAGE, "page"],
    }
    captures = [
        make_capture("A", star, None, html, second=i)
        for star in attempts
        for i, html in enumerate(attempts[star])
    ]
    captures += make_review_captures("A", depth=5) + make_rating_captures(
        "A", [1], DAY - timedelta(1)
    )
    result = report(
        "refetch_requests",
        product_catalog=[listed("A"), ("alias", make_url_stem("A"))],
        captures=captures * 2,
    )
    reasons = {
        1: ("never_fetched", 0),
        2: ("no_html", 2),
        3: ("empty", 2),
        4: ("blocked", 2),
    }
    assert_rows_equal(
        result,
        [
            (make_page_url(make_url_stem("A"), star), *reason, 2)
            for star, reason in reasons.items()
        ],
    )
