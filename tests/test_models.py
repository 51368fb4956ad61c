"""Validate models against brute-force results, held-out data and synthetic data with known structure."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starledger.models.effects import compute_adjusted_ratings
from starledger.models.forecast import forecast_totals
from starledger.models.neighbours import find_similar_products
from starledger.models.segments import cluster_rating_distributions
from starledger.models.severity import predict_ratings
from starledger.models.suspicion import compute_suspicion_scores
from starledger.models.topics import compute_topic_mix
from starledger.operators.reviews import deduplicate_reviews
from starledger.operators.snapshots import (
    get_daily_snapshots,
    filter_observed_counts,
    with_averages,
)
from starledger.sources.inputs import InputTables
from tests.support import (
    ANONYMOUS_NAMES,
    DAY,
    review,
    collect_sorted_rows,
    make_snapshot,
    tokenize,
)

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def generated(spark, data_root):
    return InputTables(spark, data_root / "sf0.01")


def compute_exact_cosine_similarities(reviews_df) -> pd.DataFrame:
    term_counts = defaultdict(Counter)
    for name, comment in collect_sorted_rows(
        reviews_df.distinct(), "merchandise", "comment"
    ):
        term_counts[name].update(set(tokenize(comment)))
    term_matrix = pd.DataFrame(
        {name: counts for name, counts in term_counts.items() if counts}
    ).T.fillna(0)
    tfidf = term_matrix * np.log(len(term_matrix) / (term_matrix > 0).sum())
    unit_vectors = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0).dropna()
    return unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))


def compute_neighbour_recall(
    result_df, cosines: pd.DataFrame, tolerance: float
) -> float:
    actual = {}
    for name, rank, neighbour, similarity in collect_sorted_rows(result_df):
        assert (
            similarity == pytest.approx(cosines.at[name, neighbour], abs=1e-12)
            and similarity > 0
        )
        actual[name, rank] = similarity
    expected = {
        (name, rank): score
        for name in cosines
        for rank, score in enumerate(cosines[name].nlargest(5), 1)
        if score > 0
    }
    return np.mean(
        [
            actual.get(key, -1) >= similarity - tolerance
            for key, similarity in expected.items()
        ]
    )


def test_neighbour_search_is_exact_within_one_block(tables):
    assert (
        compute_neighbour_recall(
            find_similar_products(tables.reviews()),
            compute_exact_cosine_similarities(tables.reviews()),
            1e-12,
        )
        == 1
    )


def test_neighbour_search_has_high_recall_across_blocks(spark, data_root):
    reviews_df = InputTables(spark, data_root / "sf0.1").reviews()
    assert (
        compute_neighbour_recall(
            find_similar_products(reviews_df, block_size=48),
            compute_exact_cosine_similarities(reviews_df),
            0.05,
        )
        >= 0.9
    )


def make_synthetic_words(count: int, prefix: str = "w") -> list[str]:
    return [
        prefix + "".join(letters) for letters in product("abcdefghijklmn", repeat=3)
    ][:count]


def test_neighbour_search_has_high_recall_on_60k_products_with_shared_vocabulary(
    make_inputs,
):
    rng = Random(0)
    vocabulary = make_synthetic_words(150)
    term_matrix = np.zeros((60_000, 150))
    for group_start in range(0, len(term_matrix), 6):
        shared_terms = rng.sample(range(150), 20)
        for product_idx in range(group_start, group_start + 6):
            term_matrix[
                product_idx, [*rng.sample(shared_terms, 19), rng.randrange(150)]
            ] = 1
    rows = [
        review(
            str(i),
            comment=" ".join(
                vocabulary[term_idx] for term_idx in np.flatnonzero(vector)
            ),
        )
        for i, vector in enumerate(term_matrix)
    ]
    result_pdf = (
        find_similar_products(make_inputs(reviews=rows).reviews())
        .toPandas()
        .astype({"merchandise": int, "neighbour": int})
    )

    unit_vectors = term_matrix * np.log(len(term_matrix) / term_matrix.sum(axis=0))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    sample_pdf = result_pdf[result_pdf.merchandise < 600]
    assert sample_pdf.similarity.to_numpy() == pytest.approx(
        (unit_vectors[sample_pdf.merchandise] * unit_vectors[sample_pdf.neighbour]).sum(
            axis=1
        )
    )
    actual = np.zeros((600, 5))
    actual[sample_pdf.merchandise, sample_pdf.place - 1] = sample_pdf.similarity
    expected = -np.sort(-unit_vectors[:600] @ unit_vectors.T, axis=1)[:, 1:6]
    assert (actual >= expected - 0.05).mean() >= 0.99


def test_adjusted_ratings_match_closed_form_ridge_solution(tables):
    reviews_pdf = deduplicate_reviews(tables.reviews()).toPandas()
    reviews_pdf = reviews_pdf[~reviews_pdf.customer.isin(ANONYMOUS_NAMES)]
    product_dummies = pd.get_dummies(reviews_pdf.merchandise)
    design = np.hstack([product_dummies, pd.get_dummies(reviews_pdf.customer)]).astype(
        float
    )
    global_mean = reviews_pdf.rating.mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (reviews_pdf.rating - global_mean),
    )

    names, counts, means, adjusted_ratings = zip(
        *collect_sorted_rows(compute_adjusted_ratings(tables.reviews()))
    )
    assert list(names) == list(product_dummies.columns)
    assert list(counts) == list(product_dummies.sum())
    assert means == pytest.approx(
        list(reviews_pdf.groupby("merchandise").rating.mean())
    )
    assert adjusted_ratings == pytest.approx(
        global_mean + effects[: len(names)], abs=1e-8
    )


def test_severity_model_beats_majority_baseline_without_label_leakage(generated):
    reviews_df = generated.reviews()
    train_label_counts = Counter(
        collect_sorted_rows(
            reviews_df.where(F.col("review_date") < NEW_YEAR).distinct(), "rating"
        )
    )
    (majority_label,), _ = train_label_counts.most_common(1)[0]
    predictions_pdf = predict_ratings(reviews_df, NEW_YEAR).toPandas()
    assert (
        len(predictions_pdf)
        == reviews_df.distinct().count() - train_label_counts.total()
    )
    assert (predictions_pdf.rating == predictions_pdf.predicted_rating).mean() >= (
        predictions_pdf.rating == majority_label
    ).mean() + 0.1

    permuted_rating = F.when(
        F.col("review_date") < NEW_YEAR, F.col("rating")
    ).otherwise(F.col("rating") % 3 + 1)
    permuted_predictions_df = predict_ratings(
        reviews_df.withColumn("rating", permuted_rating), NEW_YEAR
    )
    assert collect_sorted_rows(permuted_predictions_df) == sorted(
        predictions_pdf.assign(rating=predictions_pdf.rating % 3 + 1).itertuples(
            index=False, name=None
        )
    )


@pytest.mark.parametrize(
    ("seen", "predicted"), [([], [1, 1]), ([3], [3, 3]), ([1, 3], [1, 3])]
)
def test_severity_model_handles_few_training_labels(make_inputs, seen, predicted):
    comments = {1: "awful", 3: "okay"}
    train_rows = [
        review("old", rating=rating, comment=comments[rating]) for rating in seen
    ]
    test_rows = [
        review("new", position, day=None, rating=2, comment=text, title=None)
        for position, text in enumerate(comments.values())
    ]
    result_df = predict_ratings(
        make_inputs(reviews=train_rows + test_rows).reviews(), NEW_YEAR
    )
    assert collect_sorted_rows(result_df, "position", "predicted_rating") == list(
        enumerate(predicted)
    )


def test_forecast_halves_naive_baseline_error_without_lookahead(generated):
    history_df = generated.history()
    cutoff_date = date(2024, 2, 18)
    forecast_df = forecast_totals(history_df, cutoff_date)
    actual_df = with_averages(
        get_daily_snapshots(filter_observed_counts(history_df))
    ).withColumnRenamed("snapshot_date", "forecast_date")
    joined_pdf = forecast_df.join(
        actual_df, ["merchandise", "forecast_date"]
    ).toPandas()
    assert (joined_pdf.forecast_total - joined_pdf.total).abs().mean() <= (
        joined_pdf.last_total - joined_pdf.total
    ).abs().mean() / 2

    past_only_forecast_df = forecast_totals(
        history_df.where(F.col("snapshot_date") <= cutoff_date), cutoff_date
    )
    assert collect_sorted_rows(past_only_forecast_df) == collect_sorted_rows(
        forecast_df
    )


def test_forecast_handles_gaps_and_ignores_removed_ratings(make_inputs):
    totals = {
        ("grows", 9): 100,
        ("grows", 7): 104,
        ("grows", 6): 50,
        ("grows", 5): 52,
        ("once", 30): 7,
    }
    snapshots = [
        make_snapshot(name, DAY - timedelta(days_ago), 1, [total, 0, 0, 0, 0])
        for (name, days_ago), total in totals.items()
    ]
    history = [row for snapshot in snapshots for row in snapshot]
    result_df = forecast_totals(
        make_inputs(rating_history=history).history(), DAY, horizon_days=1
    )
    assert collect_sorted_rows(result_df, "merchandise", "forecast_total") == [
        ("grows", pytest.approx(64)),
        ("once", 7),
    ]


def compute_within_cluster_sse(shares: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((shares[labels == k] - shares[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def test_clustering_assigns_products_to_nearest_centroid(tables):
    result_pdf = cluster_rating_distributions(tables.history()).toPandas()
    shares = np.stack(result_pdf.shares)
    labels = result_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert shares.sum(axis=1) == pytest.approx(1)
    centroids = np.array([shares[labels == k].mean(axis=0) for k in range(4)])
    assert (
        ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


def test_clustering_is_optimal_for_few_near_identical_distributions(make_inputs):
    rng = Random(3)
    history = [
        row
        for i in range(8)
        for row in make_snapshot(f"P{i}", DAY, 1, rng.choices(range(9000, 9050), k=5))
    ]
    result_pdf = cluster_rating_distributions(
        make_inputs(rating_history=history).history()
    ).toPandas()
    shares = np.stack(result_pdf.shares)
    min_sse = min(
        compute_within_cluster_sse(shares, np.array((0, *labels)))
        for labels in product(range(4), repeat=7)
    )
    assert compute_within_cluster_sse(
        shares, result_pdf.segment.to_numpy()
    ) == pytest.approx(min_sse)


def test_clustering_separates_dense_clusters_despite_outliers(make_inputs):
    rng = np.random.default_rng(0)
    true_labels = np.arange(30_000) % 4
    inlier_counts = (
        1900
        + 500 * np.eye(5, dtype=int)[true_labels]
        + rng.integers(0, 20, (len(true_labels), 5))
    )
    counts = np.vstack([inlier_counts, rng.integers(1, 1000, (60, 5))])
    history = [
        row
        for i, star_counts in enumerate(counts.tolist())
        for row in make_snapshot(f"{i:05}", DAY, 1, star_counts)
    ]
    result_pdf = (
        cluster_rating_distributions(make_inputs(rating_history=history).history())
        .orderBy("merchandise")
        .toPandas()
    )
    shares = np.stack(result_pdf.shares)
    labels = result_pdf.segment.to_numpy()

    def assign_to_nearest_centroid(initial_labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                shares[: len(initial_labels)][initial_labels == k].mean(axis=0)
                for k in range(4)
            ]
        )
        return ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert compute_within_cluster_sse(
        shares, labels
    ) <= 1.25 * compute_within_cluster_sse(
        shares, assign_to_nearest_centroid(true_labels)
    )
    assert (assign_to_nearest_centroid(labels) == labels).mean() >= 0.98


def test_segment_count_is_limited_by_distinct_distributions(make_inputs):
    counts = {
        "a": [1, 0, 0, 0, 0],
        "b": [7, 0, 0, 0, 0],
        "c": [0, 0, 0, 0, 2],
        "unrated": [0] * 5,
    }
    history = [
        row
        for name, star_counts in counts.items()
        for row in make_snapshot(name, DAY, 1, star_counts)
    ]
    result_df = cluster_rating_distributions(
        make_inputs(rating_history=history).history()
    )
    assert collect_sorted_rows(result_df, "merchandise", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_topic_model_recovers_known_topics_and_ignores_boilerplate(make_inputs):
    rng = Random(0)
    topics = list(
        map(
            str.split,
            [
                "battery charge drains cable",
                "leaks water seal drips",
                "loud motor hums rattles",
            ],
        )
    )
    rows = [review("silent", comment=None), review("silent", 1, comment="NoneValue")]
    for product_idx, position in product(range(45), range(20)):
        topic = topics[product_idx % 3] if rng.random() < 0.85 else rng.choice(topics)
        boilerplate = rng.choice(["Money thrown away.", "Sadly wasted weekend."])
        rows.append(
            review(
                str(product_idx),
                position,
                f"C{position}",
                comment=" ".join([*rng.sample(topic, 2), boilerplate]),
            )
        )

    topic_mix_pdf = compute_topic_mix(
        make_inputs(reviews=rows).reviews(), topics=3
    ).toPandas()
    assert list(topic_mix_pdf.groupby("merchandise").share.sum()) == pytest.approx(
        [1] * 45
    )
    for dominant_topic in topic_mix_pdf.loc[
        topic_mix_pdf.groupby("merchandise").share.idxmax()
    ].itertuples():
        assert set(dominant_topic.topic_words.split(", ")) == set(
            topics[int(dominant_topic.merchandise) % 3]
        )


def test_topic_model_recovers_rare_topic_among_frequent_noise_words(make_inputs):
    rng = Random(1)
    noise_words = make_synthetic_words(1200)
    topics = [make_synthetic_words(6, prefix) for prefix in "xyz"]
    topic_by_product = {
        str(i): topics[0] if i < 12 else topics[1 + i % 2] for i in range(150)
    }
    rows = [review("vague", comment="the zzz")]
    for (name, topic), position in product(topic_by_product.items(), range(20)):
        rows.append(
            review(
                name,
                position,
                comment=" ".join(rng.sample(topic, 3) + rng.sample(noise_words, 25)),
            )
        )

    topic_mix_pdf = compute_topic_mix(
        make_inputs(reviews=rows).reviews(), topics=3
    ).toPandas()
    assert list(topic_mix_pdf.groupby("merchandise").share.sum()) == pytest.approx(
        [1] * 151
    )
    dominant_topics = (
        topic_mix_pdf.loc[topic_mix_pdf.groupby("merchandise").share.idxmax()]
        .set_index("merchandise")
        .topic_words
    )
    assert all(
        set(dominant_topics[name].split(", ")) == set(topic)
        for name, topic in topic_by_product.items()
    )


@pytest.mark.parametrize(
    ("comment", "expected"), [(None, []), ("It broke.", [("A", 0, "broke, it", 1.0)])]
)
def test_topic_model_returns_at_most_one_topic_for_single_review(
    make_inputs, comment, expected
):
    assert (
        collect_sorted_rows(
            compute_topic_mix(
                make_inputs(reviews=[review("A", comment=comment)]).reviews()
            )
        )
        == expected
    )


def test_fake_review_campaign_scores_above_all_genuine_reviews(make_inputs):
    # The campaign text and the names are fictional.
    spam_text = "Do not buy this, the one from the other shop is far better and also much cheaper"
    genuine_reviews = [
        review(
            name,
            i,
            f"{name} fan {i}",
            DAY - timedelta(3 * i),
            comment=f"Broke after {i} days.",
        )
        for name, i in product("ABC", range(25))
    ]
    cross_listed_reviews = [
        review(name, 30, "Eve", date(2023, 1, 1), comment=spam_text[::-1])
        for name in "AB"
    ]
    incomplete_reviews = [
        review("A", 31, None, None, comment=None),
        review("A", 32, "Shop Customer", None, comment=""),
    ]
    fake_reviews = [
        review(name, 40 + i, f"Paid {i}", DAY, comment=spam_text)
        for name, i in product("ABC", range(8))
    ]
    one_star_counts = enumerate([140, *range(99, 70, -1)])
    history = [
        row
        for days_ago, count in one_star_counts
        for row in make_snapshot(
            "A", DAY - timedelta(days_ago), -days_ago, [count] + [1] * 4
        )
    ]
    inputs = make_inputs(
        reviews=genuine_reviews
        + cross_listed_reviews
        + incomplete_reviews
        + fake_reviews
        + fake_reviews[:3],
        rating_history=history,
    )

    scores_pdf = compute_suspicion_scores(inputs.reviews(), inputs.history()).toPandas()
    is_fake = scores_pdf.position >= 40
    assert len(scores_pdf) == len(
        genuine_reviews + cross_listed_reviews + incomplete_reviews + fake_reviews
    )
    assert (
        1
        >= scores_pdf.suspicion[is_fake].min()
        > 0.9
        > 0.7
        > scores_pdf.suspicion[~is_fake].max()
    )
    assert (scores_pdf.suspicion[scores_pdf.position.between(30, 32)] == 0).all()
    assert set(scores_pdf.merchandise[scores_pdf.rating_surge > 0]) == {"A"}
