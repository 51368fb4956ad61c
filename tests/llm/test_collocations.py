import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm.batches import pack_ints, unpack_ints
from starledger.llm.collocations import CollocationConfig, mine_collocations
from starledger.llm.tiles import encode_shards, count_pairs, iter_shard_totals
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    words_of,
)
from tests.support import assert_rows_equal


def brute_force_collocations(
    rows: list[tuple], config: CollocationConfig
) -> list[tuple]:
    def get_all_ngrams(words: tuple, max_size: int) -> list[tuple]:
        return [
            words[i : i + size]
            for size in range(1, max_size + 1)
            for i in range(len(words) - size + 1)
        ]

    collocations = []
    for lang in {row[2] or "und" for row in rows}:
        texts = [
            text or "" for _, text, doc_lang, _ in rows if (doc_lang or "und") == lang
        ]
        segments = [
            tuple(words_of(segment))
            for text in texts
            for segment in re.split("[.,;:!?\n-\r]", text)
        ]
        counts = Counter(
            phrase
            for segment in segments
            for phrase in get_all_ngrams(segment, config.max_words)
        )
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        nested_pairs = (
            (subphrase, parent)
            for parent in candidates
            for subphrase in get_all_ngrams(parent, len(parent) - 1)
        )
        scored = []
        for phrase in candidates - {
            subphrase
            for subphrase, parent in nested_pairs
            if 100 * counts[parent] >= 80 * counts[subphrase]
        }:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            score, split = min(
                (2_000_000 * counts[phrase] // sum(pair), split)
                for split, pair in enumerate(split_counts)
            )
            scored.append(
                (
                    -score,
                    -counts[phrase],
                    " ".join(phrase).encode(),
                    *split_counts[split],
                )
            )
        n_words = sum(map(len, segments))
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored), 1
        ):
            collocations.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    n_words,
                    -score,
                )
            )
    return collocations


@pytest.mark.parametrize("size", [0, 50, 400_000])
def test_pair_counts_match_numpy_for_dense_and_sparse_tiles(size):
    rng = np.random.default_rng(0)
    left, right = rng.zipf(1.2, (2, size)) % (1 << 20)
    left[::3], right[::3] = 700 + left[::3] % 9, 300 + right[::3] % 9
    pairs = left << 20 | right
    weights = rng.integers(1, 1 << 30, size)
    distinct, inverse, counts = np.unique(
        pairs, return_inverse=True, return_counts=True
    )
    assert np.array_equal(count_pairs(pairs, 20), (distinct, counts))
    assert np.array_equal(
        count_pairs(pairs, 20, weights), (distinct, np.bincount(inverse, weights))
    )


@pytest.mark.parametrize(
    "numbers", [[], [0], [255, 256], [-1, 5], [2**63 - 1, -(2**63)]]
)
def test_pack_ints_round_trip(numbers):
    assert unpack_ints(pack_ints(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize("n_shards", [1, 700])
def test_sharded_counts_round_trip_and_sum_across_tasks(n_shards):
    rng = np.random.default_rng(0)
    coordinates = np.unique(rng.integers(0, 2**63, 2000) >> rng.integers(0, 63, 2000))
    counts = rng.zipf(1.5, len(coordinates))
    batch = pa.record_batch(
        list(encode_shards(coordinates % n_shards, coordinates, counts)),
        ["shard", "steps", "counts"],
    )
    two_task_batches = (
        pa.Table.from_batches([batch, batch])
        .sort_by("shard")
        .to_batches(max_chunksize=7)
    )
    totals = [
        entry
        for total in iter_shard_totals(two_task_batches, pool=5)
        for entry in zip(*total)
    ]
    assert sorted(totals) == list(zip(coordinates, 2 * counts))


@pytest.mark.parametrize("cached_ranks", [1 << 20, 7])
def test_collocations_match_brute_force_regardless_of_broadcast_size(
    spark, monkeypatch, cached_ranks
):
    monkeypatch.setattr("starledger.llm.collocations._PAIRS_PER_SHARD", 5000)
    rng = Random(0)
    config = CollocationConfig(min_count=4, cached_ranks=cached_ranks)
    tokens = [
        "a ",
        "a ",
        "A\t",
        "b ",
        "É ",
        "é ",
        "￿ ",
        "😀 ",
        "new york city ",
        "x\xa0y ",
        ".",
        "?",
        "\r",
        "\v",
    ]
    random_rows = [
        (i, "".join(rng.choices(tokens, k=i)), ["und", None, "fr"][i % 3], "")
        for i in range(150)
    ]
    threshold_texts = [
        "hot dog stand. " * 4 + "hot dog",
        "cold cut plate; " * 4 + "cold cut, cold cut",
        "la " * 7,
    ]
    rows = [*random_rows, *make_edge_case_rows(), *make_document_rows(threshold_texts)]
    expected = brute_force_collocations(rows, config)
    assert {row[2] for row in expected} & {"hot dog", "cold cut", "la la la la"} == {
        "cold cut",
        "la la la la",
    }
    assert_rows_equal(
        mine_collocations(make_documents_df(spark, rows), config), expected
    )


def test_phrases_do_not_span_documents_segments_or_languages(spark):
    rows = make_document_rows(["one", "two"] * 3 + ["one, two\none"] * 3) + [
        (0, "one two", lang, "") for lang in "abc"
    ]
    assert (
        mine_collocations(
            make_documents_df(spark, rows), CollocationConfig(min_count=2)
        ).collect()
        == []
    )
