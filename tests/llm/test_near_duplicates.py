from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.llm.batches import from_binary
from starledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    compute_signatures,
)
from starledger.llm.prefix_filter import find_candidate_groups
from starledger.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    RARE_WORDS,
    make_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_rows,
    prose,
    get_ngrams,
    words_of,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [set(get_ngrams(words_of(row[1]), shingle_size)) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_groups_match_brute_force(spark, corpus_dir, generated_rows):
    at_threshold = RARE_WORDS[:101]
    below_threshold = RARE_WORDS[200:301]
    texts = [
        at_threshold,
        at_threshold[:81],
        below_threshold,
        below_threshold[:80],
        ["ONE"],
        ["one", "one"],
        ["É"],
        ["é"],
    ]
    texts += [RARE_WORDS[start : start + 100] for start in range(400, 700, 10)]
    injected_rows = [
        (10**6 - i, " ".join(words), "en", "a") for i, words in enumerate(texts)
    ]
    rows = [
        *generated_rows,
        *make_edge_case_rows(),
        *injected_rows,
        (10**7, apply_random_edits(prose(-1, 60_000), 500, seed=0), "en", "a"),
    ]
    expected = brute_force_near_duplicates(rows, 2)
    assert [kept for *_, kept in expected[-len(injected_rows) - 1 :][:4]] == [
        False,
        True,
        True,
        True,
    ]
    assert_rows_equal(near_duplicate_groups(spark, corpus_dir(rows)), expected)


def test_multi_block_group_preserves_edges_between_outliers(spark):
    rng, original = Random(0), prose(0, 200)
    texts = [
        apply_random_edits(original, rng.randrange(1, 18), seed) for seed in range(220)
    ]
    texts += [
        apply_random_edits(text, 8, seed=-i) for i, text in enumerate(texts[::4], 1)
    ]
    rows = make_document_rows(rng.sample(texts, len(texts)))
    expected = brute_force_near_duplicates(rows, 2)
    assert 20 < sum(kept for *_, kept in expected) < 150
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=2, block_members=24),
    )
    assert_rows_equal(
        groups_df.select("doc_key.doc_id", "n_shingles", "component_id", "kept"),
        expected,
    )


def test_groups_of_variable_length_templated_texts_match_brute_force(spark):
    rng, template = Random(1), RARE_WORDS[:100]
    texts = [
        template[rng.randrange(25) :]
        + rng.choices(RARE_WORDS[100:130], k=rng.randrange(12, 30))
        for _ in range(300)
    ]
    rows = make_document_rows(list(map(" ".join, texts)))
    expected = brute_force_near_duplicates(rows, 2)
    assert 20 < sum(kept for *_, kept in expected) < 298
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=2, block_members=16),
    )
    assert_rows_equal(
        groups_df.select("doc_key.doc_id", "n_shingles", "component_id", "kept"),
        expected,
    )


def test_pairs_in_large_group_must_pass_odd_sketch_filter(spark, monkeypatch):
    monkeypatch.setattr(SimilarityConfig, "max_odd_bits", -1)
    docs = make_documents_df(
        spark,
        make_document_rows(
            [apply_random_edits(prose(0, 200), 1, seed) for seed in range(60)]
        ),
    )
    assert (
        group_near_duplicates(docs, SimilarityConfig(shingle_words=2, block_members=16))
        .filter("kept")
        .count()
        == 60
    )


def test_prefix_filter_splits_large_group_by_rare_shingles(spark):
    # All sets share 100 shingles. Each subgroup of 30 shares 13 more, making its sets identical.
    passage_start = 100 + F.col("id") % 100 * 13
    shingles = F.concat(
        F.sequence(F.lit(0), F.lit(99)), F.sequence(passage_start, passage_start + 12)
    )
    shingles_df = (
        spark.range(3000)
        .select(F.lit(0), "id", "id", shingles)
        .toDF("group", "node", "label", "shingles")
    )
    assert (
        collect_sorted_rows(
            find_candidate_groups(shingles_df, Fraction(4, 5)).groupBy("group").count(),
            "count",
        )
        == [(30,)] * 100
    )


def test_prefix_filter_prunes_candidates_just_below_threshold(spark):
    # All 3000 sets share 100 shingles and have 13 unique ones, except that the last duplicates the first.
    unique_start = 100 + F.col("id") % 2999 * 13
    shingles = F.concat(
        F.sequence(F.lit(0), F.lit(99)), F.sequence(unique_start, unique_start + 12)
    ).alias("shingles")
    shingles_df = spark.range(3000).select(
        F.lit(0).alias("group"),
        F.col("id").alias("node"),
        F.col("id").alias("label"),
        shingles,
    )
    assert collect_sorted_rows(
        find_candidate_groups(shingles_df, Fraction(4, 5)), "node"
    ) == [(0,), (2999,)]


def test_prefix_filter_has_no_false_negatives(spark):
    rng = Random(2)
    sets = [
        set(rng.sample(range(12), rng.randint(6, 11))) | {rng.randrange(12, 60)}
        for _ in range(150)
    ]
    rows = [(0, node, node // 2, list(shingles)) for node, shingles in enumerate(sets)]
    groups_by_node = defaultdict(set)
    shingles_df = spark.createDataFrame(
        rows, "group long, node long, label long, shingles array<long>"
    )
    for group, node in collect_sorted_rows(
        find_candidate_groups(shingles_df, Fraction(4, 5))
    ):
        groups_by_node[node].add(group)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert similar_pairs and all(
        groups_by_node[a] & groups_by_node[b] or a // 2 == b // 2
        for a, b in similar_pairs
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_odd_sketches_estimate_jaccard_similarity(similarity):
    config = SimilarityConfig(shingle_words=1)
    subset_size = round(200 * similarity)
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(size))
        for pair in range(400)
        for size in (200, subset_size)
    ]
    sketches = from_binary(compute_signatures(pa.array(texts), config)[-1], np.uint64)[
        1
    ].reshape(len(texts), -1)
    odd_bits = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = 1 + config.sketch_bits / (4 * config.samples) * np.log(
        1 - 2 * odd_bits / config.sketch_bits
    )
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < (1.1 - similarity) / 8
    )
    assert (odd_bits <= config.max_odd_bits).mean() == pytest.approx(
        float(similarity >= 0.8), abs=0.1 * (similarity < 0.8)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = prose(1, 300)
    rows = [(5, text, "en", "a")] * 2 + [
        (7, apply_random_edits(text, 2, 0), "en", "b"),
        (None, text, "en", "c"),
        (5, prose(2), "en", "d"),
    ]
    docs = make_documents_df(
        spark,
        rows
        + [
            (8, apply_random_edits(text, 12, 1), "en", "e"),
            (9, "", "en", "f"),
            (10, "", "en", "g"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (5, "a"),
        (5, "d"),
        (8, "e"),
        (9, "f"),
        (10, "g"),
    ]
