"""Boundary tests for values exactly at a report's threshold, where rounding errors would change the result."""

from datetime import timedelta

from starledger.analytics import complaints, standings, trends
from starledger.operators.catalog import products
from tests.support import DAY, listed, review, collect_sorted_rows, make_snapshot


def make_daily_snapshots(name: str, counts_by_day: list[list[int]]) -> list[tuple]:
    return [
        row
        for i, counts in enumerate(counts_by_day)
        for row in make_snapshot(name, DAY + timedelta(i), i, counts)
    ]


def test_gain_of_exactly_three_stddevs_is_not_a_spike(make_inputs):
    def make_history(name: str, scale: int, extra_gain: int) -> list[tuple]:
        # Baseline daily gains alternate between 1 and 3: mean 2, standard deviation 1.
        counts = [scale * count for count in (0, 1, 4, 5, 8, 9, 12, 13, 16, 21)]
        return make_daily_snapshots(
            name, [[count] for count in [*counts[:-1], counts[-1] + extra_gain]]
        )

    cases = [
        ("on", 1, 0),
        ("over", 1, 1),
        ("huge on", 10**16 + 1, 0),
        ("huge over", 10**16 + 1, 1),
    ]
    history_df = make_inputs(
        rating_history=[row for case in cases for row in make_history(*case)]
    ).history()
    assert collect_sorted_rows(
        trends.detect_one_star_spikes(history_df), "merchandise", "baseline_days"
    ) == [("huge over", 8), ("over", 8)]


def test_constant_series_has_zero_slope(make_inputs):
    history_df = make_inputs(
        rating_history=make_daily_snapshots("A", [[1, 2, 3, 4, 7]] * 4)
    ).history()
    assert collect_sorted_rows(
        trends.compute_rolling_trends(history_df), "slope_28"
    ) == [(None,), (0.0,), (0.0,), (0.0,)]


def test_equal_scores_share_a_rank(make_inputs):
    counts = {
        "top": [0, 0, 0, 0, 900],
        "tie": [0, 0, 0, 90, 0],
        "tie too": [0, 0, 45, 0, 45],
        "low": [900, 0, 0, 0, 0],
    }
    inputs = make_inputs(
        product_catalog=[
            listed("top"),
            listed("tie"),
            ("tie too", "no host"),
            ("low", "none either"),
        ],
        rating_history=[
            row
            for name, values in counts.items()
            for row in make_daily_snapshots(name, [values])
        ],
    )
    ranks_df = standings.rank_products(products(inputs.catalog()), inputs.history())
    assert collect_sorted_rows(
        ranks_df, "overall_rank", "merchandise", "host_rank"
    ) == [
        (1, "top", 1),
        (2, "tie", 2),
        (2, "tie too", 1),
        (4, "low", 2),
    ]


def test_word_with_lift_of_exactly_two_is_trending(make_inputs):
    recent = [
        review("A", i, f"C{i}", DAY - timedelta(27 * (i > 0)), comment="rust dust")
        for i in range(5)
    ]
    baseline_texts = ["rust dust", "rust dust", "dust", None, "NoneValue"]
    baseline = [
        review("B", i, f"C{i}", DAY - timedelta(111), comment=text)
        for i, text in enumerate(baseline_texts)
    ]
    out_of_window = [review("C", day=DAY - timedelta(112), comment="rust")]
    result_df = complaints.find_trending_words(
        make_inputs(reviews=recent + baseline + out_of_window).reviews()
    )
    assert collect_sorted_rows(result_df) == [("rust", 5, 2, 2.0)]
