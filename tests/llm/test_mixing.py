from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm.mixing import (
    MixConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from starledger.llm.queries import source_mix
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, words_of
from tests.support import collect_sorted_rows


def compute_expected_targets(sizes: Counter) -> dict:
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sizes.total() - sum(capped.values()), sum(uncapped_weights.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: float(scale * weight)
                for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_half_a_document(
    spark, corpus_dir, generated_rows
):
    small_source_rows = [
        (10**6 + i, prose(i, 4000 * i), "en", source)
        for i, source in enumerate(["blank", "Z", "\uffff", "😀"])
    ]
    rows = [*generated_rows, *make_edge_case_rows(), *small_source_rows]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))

    result = source_mix(spark, corpus_dir(rows)).collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in result if row.source == source]
        full_copies = target // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            full_copies * row.size <= row.taken <= min(full_copies + 1, 3) * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    text = F.repeat(F.lit("word "), F.lit([1, 2, 4, 30])[(F.col("id") % 4).cast("int")])
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("only").alias("source")
    )
    allocated_df = allocate_copies(
        docs,
        assign_cyclic_weights(docs),
        MixConfig(volume=1 + 34.2 / 37, length_bias=1),
    )
    _, inclusion, copies = np.array(
        collect_sorted_rows(
            allocated_df.groupBy("size").agg(F.avg("inclusion"), F.avg("copies"))
        )
    ).T
    assert inclusion == pytest.approx([0.2, 0.4, 0.8, 1])
    assert copies == pytest.approx(1 + inclusion, abs=0.015)


def test_documents_are_sampled_in_pareto_rank_order(spark):
    docs = make_documents_df(
        spark, [(i, prose(i, 5 + i * i % 190), "en", "abc"[i % 3]) for i in range(600)]
    )
    hashes = dict(
        collect_sorted_rows(
            docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text"))
        )
    )

    def compute_pareto_rank(row) -> float:
        draw = (hashes[row.doc_id] % 2**52 + 0.5) / 2**52
        return draw / (1 - draw) * (1 - row.inclusion) / row.inclusion

    ranked_rows = sorted(
        allocate_copies(docs, assign_cyclic_weights(docs)).collect(),
        key=compute_pareto_rank,
    )
    for source_rows in (
        [row for row in ranked_rows if row.source == source] for source in "abc"
    ):
        full_copies, remaining = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in source_rows:
            assert row.copies == full_copies + (row.size / 2 <= remaining)
            remaining -= row.size


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(i, prose(i, 10 + i), "en", "abc"[i % 3]) for i in range(60)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("absent", 9)], "source string, weight int"
    )
    copies = collect_sorted_rows(allocate_copies(docs, weights_df), "doc_id", "copies")
    mixed_df = mix_sources(docs.repartition(7), weights_df)
    assert mixed_df.columns == [*docs.columns, "copy_"]
    assert collect_sorted_rows(mixed_df, "doc_id", "copy_") == [
        (doc_id, copy) for doc_id, count in copies for copy in range(count)
    ]
    assert [
        {count for doc_id, count in copies if doc_id % 3 == source}
        for source in range(3)
    ] == [{0, 1}, {2, 3}, {0}]


def test_computes_targets_for_many_skewed_sources_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = Counter(
        {f"host{i}": 1 + 60_000 // i**2 for i in range(1, 3000)} | {None: 7}
    )
    docs = make_documents_df(
        spark,
        [
            (i, "word " * size, "en", source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(
        allocate_copies(docs, assign_cyclic_weights(docs))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(compute_expected_targets(sizes))


def test_volume_above_all_caps_allocates_max_copies_to_positive_weight_sources(spark):
    docs = make_documents_df(
        spark, [(i, prose(i, 10 + i), "en", "abc"[i % 3]) for i in range(9)]
    )
    weights_df = spark.createDataFrame(
        [("a", 0.1), ("b", 0.7), ("c", -1.0)], "source string, weight double"
    )
    allocated_df = allocate_copies(docs, weights_df, MixConfig(volume=10))
    assert set(collect_sorted_rows(allocated_df, "source", "copies")) == {
        ("a", 3),
        ("b", 3),
        ("c", 0),
    }
