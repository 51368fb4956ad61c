from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from starledger.llm import decontamination
from starledger.llm.decontamination import OverlapConfig, find_contamination
from starledger.llm.queries import benchmark_contamination
from starledger.llm.tables import read_table
from starledger.operators.skew import join_salted
from tests.llm.corpus import (
    alphanumerics_of,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    prose,
    get_ngrams,
)
from tests.support import assert_rows_equal, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def test_exact_overlaps_match_brute_force(
    spark, corpus_dir, generated_dir, generated_rows
):
    passage = "One two three four five six seven eight nine ten eleven"
    items = list(map(tuple, read_table(spark, generated_dir, "benchmark").collect()))
    items += [
        (900, passage),
        (1000, passage),
        (1000, passage),
        (None, "nameless item"),
        (901, None),
        (902, "?!"),
    ]
    items += [
        (903, "ONE"),
        (904, "nine ten"),
        (905, "ß σ"),
        (906, "la la la la"),
        (907, prose(-1, 60_000)[-200:]),
        (908, prose(-2)),
    ]
    texts = [
        passage.upper().replace(" ", "-\n"),
        passage[4:-7],
        f"x {passage[:-7]} y {passage[4:]}",
        "la " * 9,
        "la la la",
    ]
    rows = [
        *generated_rows,
        *make_edge_case_rows(),
        *make_document_rows([*texts, "a nameless item", "nine", "ten"]),
    ]
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in get_ngrams(alphanumerics_of(text), 10):
            item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))

    def build_expected_row(doc_id: int, text: str | None, *_) -> tuple:
        words = alphanumerics_of(text)
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(get_ngrams(words, length))
            if ngram in item_ids_by_window
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        ids = sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in item_ids_by_window[ngram] - {None}
            }
        )
        return (
            doc_id,
            len(words),
            len(matched_positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(matched_positions),
        )

    assert_rows_equal(
        benchmark_contamination(spark, corpus_dir(rows, benchmark=items)),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(8, 2, 0.7), OverlapConfig(7, 1, 0.85)], ids=str
)
def test_prefix_filtering_preserves_all_partial_matches(spark, overlap):
    rng = Random(0)
    items, texts = (
        [rng.choices("aabcd", k=rng.randint(5, max_words)) for _ in range(count)]
        for max_words, count in ((12, 6), (40, 80))
    )

    def get_matched_positions(words: list[str]) -> set[int]:
        positions = set()
        for window in (
            window
            for item in items
            for window in get_ngrams(item, overlap.window_words)
        ):
            shingles = get_ngrams(list(window), overlap.shingle_words)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    left == right
                    for left, right in zip(
                        shingles, get_ngrams(words[start:], overlap.shingle_words)
                    )
                )
                positions |= (
                    set(range(start, start + len(window)))
                    if n_matches >= overlap.containment * len(shingles)
                    else set()
                )
        return positions

    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    actual = collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, make_document_rows(list(map(" ".join, texts)))),
            benchmark_df,
            overlap,
        ),
        "doc_id",
        "spans",
    )
    assert [
        {pos for span in spans for pos in range(*span)} for _, spans in actual
    ] == list(map(get_matched_positions, texts))
    assert 5 < sum(bool(spans) for _, spans in actual) < len(texts)


def test_passage_shared_by_many_items_and_documents_is_verified_once(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_row_counts = {}

    def join_salted_spy(df, lookup_df, join_keys):
        joined_df = join_salted(df, lookup_df, join_keys)
        join_row_counts[join_keys[0]] = joined_df.count()
        return joined_df

    monkeypatch.setattr(decontamination, "join_salted", join_salted_spy)
    n_items = 40
    n_docs = 600
    passage = " ".join(f"w{i}" for i in range(50))
    benchmark_df = spark.createDataFrame(
        [(i, f"{passage} question{i}") for i in range(n_items)], BENCHMARK_SCHEMA
    )
    docs_df = make_documents_df(
        spark,
        make_document_rows([f"text{i} {'x ' * 9}{passage}" for i in range(n_docs)]),
    )
    actual = collect_sorted_rows(find_contamination(docs_df, benchmark_df))
    assert actual == [(i, 60, [(10, 60)], list(range(n_items))) for i in range(n_docs)]
    assert join_row_counts["shingle"] == len(get_ngrams(passage.split(), 10))
    assert join_row_counts["owners"] == n_items * n_docs


def test_finds_all_matches_for_shingle_shared_by_many_excerpts(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark_df = spark.createDataFrame(
        [(1, "a b c d"), (2, "a b c d e")], BENCHMARK_SCHEMA
    )
    docs_df = make_documents_df(
        spark,
        make_document_rows([f"text{i} a b c d {'ef'[i % 2]}" for i in range(900)]),
    )
    with_e = (6, [(1, 6)], [1, 2])
    with_f = (6, [(1, 5)], [1])
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == [
        (i, *(with_e, with_f)[i % 2]) for i in range(900)
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        make_documents_df(spark, make_document_rows(["a b c"])),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [(0, 3, [], [])]
