"""Check sketch-based estimates against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from random import Random
from string import ascii_lowercase

from starledger.analytics.complaints import find_frequent_trigrams
from starledger.analytics.reviewers import estimate_monthly_reach
from starledger.analytics.standings import compute_daily_percentiles
from starledger.operators.reviews import deduplicate_reviews
from starledger.operators.snapshots import get_daily_snapshots, with_averages
from tests.support import ANONYMOUS_NAMES, review, collect_sorted_rows, tokenize


def assert_phrases_within_bounds(reviews_df):
    counts = defaultdict(Counter)
    for rating, comment in collect_sorted_rows(
        deduplicate_reviews(reviews_df), "rating", "comment"
    ):
        tokens = tokenize(comment)
        counts[rating].update(map(" ".join, zip(tokens, tokens[1:], tokens[2:])))
    totals = {rating: phrases.total() for rating, phrases in counts.items()}

    estimates = collect_sorted_rows(find_frequent_trigrams(reviews_df))
    for rating, phrase, occurrences, total in estimates:
        assert total == totals[rating]
        assert (
            counts[rating][phrase]
            >= total / 2000
            >= abs(occurrences - counts[rating][phrase])
        )
    required = {
        (r, phrase)
        for r in counts
        for phrase, count in counts[r].items()
        if count >= totals[r] / 1000
    }
    assert required and required <= {row[:2] for row in estimates}


def test_frequent_phrases(tables):
    assert_phrases_within_bounds(tables.reviews())


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(make_inputs):
    rng = Random(0)
    vocabulary = ["".join(letters) for letters in product(ascii_lowercase, repeat=2)]
    common_phrases = [" ".join(rng.choices(vocabulary, k=3)) for _ in range(40)]
    texts = [
        rng.choices(vocabulary, k=90) + rng.choices(common_phrases, range(40), k=3)
        for _ in range(2000)
    ]
    rows = [review("A", i, comment=" ".join(text)) for i, text in enumerate(texts)]
    assert_phrases_within_bounds(make_inputs(reviews=rows).reviews())


def test_daily_percentiles_are_within_rank_error(tables):
    values_by_day = defaultdict(list)
    snapshots_df = with_averages(get_daily_snapshots(tables.history())).filter(
        "total > 0"
    )
    for day, *values in collect_sorted_rows(
        snapshots_df, "snapshot_date", "average", "total"
    ):
        values_by_day[day].append(values)

    estimates = collect_sorted_rows(compute_daily_percentiles(tables.history()))
    assert [row[:2] for row in estimates] == list(
        product(values_by_day, (10, 25, 50, 75, 90, 99))
    )
    for day, percentile, product_count, *values in estimates:
        assert product_count == len(values_by_day[day])
        for value, sorted_values in zip(values, map(sorted, zip(*values_by_day[day]))):
            ranks = range(
                bisect_left(sorted_values, value) + 1,
                bisect_right(sorted_values, value) + 1,
            )
            assert (
                min(abs(rank - product_count * percentile / 100) for rank in ranks)
                <= 1 + product_count / 100
            )


def test_monthly_reach_is_within_five_percent(tables):
    reviewers_by_month = defaultdict(set)
    products_by_month = defaultdict(set)
    for day, customer, name in collect_sorted_rows(
        tables.reviews(), "review_date", "customer", "merchandise"
    ):
        if day and customer not in ANONYMOUS_NAMES:
            reviewers_by_month[day.replace(day=1)].add(customer)
            products_by_month[day.replace(day=1)].add(name)

    estimates = collect_sorted_rows(estimate_monthly_reach(tables.reviews()))
    seen_reviewers = set()
    assert [row[0] for row in estimates] == list(reviewers_by_month)
    for month, *values in estimates:
        seen_reviewers |= reviewers_by_month[month]
        for value, exact in zip(
            values,
            map(
                len,
                (reviewers_by_month[month], seen_reviewers, products_by_month[month]),
            ),
        ):
            assert abs(value - exact) <= max(2, 0.05 * exact)
