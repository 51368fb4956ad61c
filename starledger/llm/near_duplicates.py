"""Near-duplicate document detection using MinHash LSH and odd sketches.

1. A single scan computes MinHash samples for each text, then derives LSH band hashes and an odd sketch: a bitmap
   in which each sample flips one bit (Mitzenmacher, Pagh and Pham, 2014). Identical shingle sets map to one node.
2. Nodes that share a band are candidates. Equal samples cancel in the XOR of two sketches, so its popcount
   estimates their similarity, most accurately when similarity is high. Candidates that pass form clusters.
3. Only the texts of clustered nodes are shuffled. Each candidate pair is prefiltered by its odd sketches,
   then verified against the full shingle sets.

Bucket sizes are not capped. Buckets that exceed one block are filtered block by block in step 3.
An exact prefix filter then regroups nodes that may still match across blocks, keyed by the shingles they could
match on. These groups are compared by sketch first, and texts are reshuffled only for the members that pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    Columns,
    to_binary,
    to_list_array,
    from_binary,
    map_batches,
    map_texts,
    sizes_to_offsets,
    offsets_to_run_ids,
)
from starledger.llm.columns import doc_key, row_struct
from starledger.llm.hash_filter import BloomFilter
from starledger.llm.linking import (
    PairTest,
    combine_pair_tests,
    find_component_roots,
    link_in_blocks,
    link_small_groups,
    link_across_labels,
    split_candidate_groups,
)
from starledger.llm.prefix_filter import find_candidate_groups
from starledger.llm.tables import exclude_keys
from starledger.llm.words import TokenizedTexts, combine_hashes, mix64
from starledger.operators.graph import component_stars
from starledger.operators.skew import (
    broadcast_if_small,
    skew_aware_join,
    top_n_per_group,
)
from starledger.sources.scratch import materialize

_STANDARD_ERRORS = 5.5
_SHINGLES_PER_MEMBER = 256
_PARITY_BITS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    There are no false positives. With the defaults, the false negative rate is about four per million
    for pairs exactly at the threshold, and a few per billion at 0.85. A lower threshold needs fewer
    ``band_samples`` and more ``sketch_bits``. Each task compares blocks of ``block_members`` sketches or
    short texts; the block size does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_samples: int = 6
    sketch_bits: int = 512
    block_members: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.sketch_bits % 64:
            raise ValueError(
                "the threshold must lie in (0, 1] and sketch_bits must be a multiple of 64"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def max_odd_bits(self) -> float:
        """Statistical upper bound on the Hamming distance between the sketches of a pair at the threshold."""
        bits = self.sketch_bits
        flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = (1 - 2 / bits) ** flips
        collision_variance = (
            bits
            + bits * (bits - 1) * (1 - 4 / bits) ** flips
            - (bits * parity_bias) ** 2
        ) / 4
        sampling_variance = 2 * flips * self.threshold * parity_bias**2
        return bits * (1 - parity_bias) / 2 + _STANDARD_ERRORS * math.sqrt(
            collision_variance + sampling_variance
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_key, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields
    one shingle; a null or blank text yields none and matches nothing. component_id is the minimum id in the
    connected component, and ``kept`` flags the document with that id. Null ids sort last, and ties on id are
    broken by text hash. Very long texts are compared in full and take up more of a block.
    Duplicate rows get identical results, other columns are ignored, and empty input gives empty output.
    """
    signature_schema = (
        "n_shingles long, set_hash binary, bands array<long>, sketch binary"
    )
    hashed = map_texts(
        docs.select(doc_key(), "text"),
        lambda texts: compute_signatures(texts, config),
        signature_schema,
    )
    signatures = materialize(
        hashed.withColumn("serial", F.monotonically_increasing_id())
    )
    non_empty = signatures.filter(F.col("n_shingles") > 0)

    sort_key = F.struct(F.col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")
    sets = materialize(
        non_empty.groupBy("set_hash").agg(
            F.min("serial").alias("node"), F.min(sort_key).alias("first")
        )
    )
    nodes = non_empty.withColumnRenamed("serial", "node").join(
        sets, "node", "left_semi"
    )
    node_attrs = non_empty.select(
        F.col("serial").alias("node"), "doc_key", "n_shingles", "sketch"
    )
    clusters = materialize(_cluster_by_sketch(nodes, config).join(node_attrs, "node"))
    stars = component_stars(_build_verified_edges(docs, clusters, config))

    components = sets.join(stars, "node", "left").withColumn(
        "component", F.coalesce("lower", "node")
    )
    canonical_docs = components.groupBy("component").agg(
        F.min("first")["doc_key"].alias("winner")
    )
    assignments = skew_aware_join(components, canonical_docs, ["component"]).select(
        "set_hash", "winner"
    )
    canonical = F.coalesce("winner", "doc_key")
    return skew_aware_join(signatures, assignments, ["set_hash"], "left").select(
        "doc_key",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical == F.col("doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``group_near_duplicates`` group, even if the input contains exact duplicate rows."""
    key_counts = group_near_duplicates(docs, config).groupBy("doc_key", "kept").count()
    duplicates = materialize(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique = exclude_keys(docs, doc_key(), duplicates.select("doc_key"))
    repeated_keys = broadcast_if_small(duplicates.filter("kept").select("doc_key"))
    repeated = docs.select(doc_key(), row_struct()).join(
        repeated_keys, "doc_key", "left_semi"
    )
    return unique.union(
        top_n_per_group(
            repeated, ["doc_key"], [F.xxhash64(F.to_json("row"))], 1
        ).select("row.*")
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    offsets, hashes = TokenizedTexts(texts).shingles(width)
    ordered = map(np.sort, np.split(mix64(hashes), offsets[1:-1]))
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in ordered
    ]


def compute_signatures(texts: pa.Array, config: SimilarityConfig) -> Columns:
    """Return the size, 128-bit hash, band hashes and odd sketch of each text's shingle set."""
    sets = compute_shingle_sets(texts, config.shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    row_offsets = np.arange(len(sets) + 1)
    non_empty = sizes > 0
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    set_hashes = np.zeros((len(sets), 2), np.uint64)
    set_hashes[non_empty] = np.stack(
        [np.add.reduceat(lane, starts) for lane in (shingles, mix64(shingles))], axis=1
    )

    salts = mix64(np.arange(1, config.samples + 1, dtype=np.uint64))
    hashes32 = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes32, coeff, out=permuted), starts)
        for coeff in salts.astype(np.uint32) | 1
    ]
    samples = np.zeros((len(sets), config.samples), np.uint64)
    samples[non_empty] = mix64(np.stack(minhashes, axis=1) + salts)

    bands = np.zeros((len(sets), config.bands), np.uint64)
    for sample_slice in np.split(samples, config.band_samples, axis=1):
        bands = combine_hashes(bands, sample_slice)
    return (
        sizes,
        to_binary(row_offsets * 2, set_hashes.ravel()),
        to_list_array(row_offsets * config.bands, bands.ravel().view(np.int64)),
        _build_odd_sketches(
            row_offsets * config.samples, samples.ravel(), config.sketch_bits
        ),
    )


def _build_odd_sketches(
    offsets: np.ndarray, hashes: np.ndarray, n_bits: int
) -> pa.Array:
    """Build a bitmap for each run of hashes by flipping one bit per hash."""
    bit_indices = (hashes % n_bits).astype(np.int64) + offsets_to_run_ids(
        offsets
    ) * n_bits
    parities = np.bincount(bit_indices, minlength=(len(offsets) - 1) * n_bits) & 1
    return to_binary(np.arange(len(offsets)) * (n_bits // 8), np.packbits(parities))


def _make_hamming_distance(sketches: pa.Array) -> PairTest:
    """Return a function that computes the Hamming distance between pairs of sketches, given their indices."""
    bits = from_binary(sketches, np.uint64)[1].reshape(len(sketches), -1)
    return lambda left, right: np.bitwise_count(bits[left] ^ bits[right]).sum(
        1, dtype=np.int64
    )


def _make_sketch_filter(sketches: pa.Array, config: SimilarityConfig) -> PairTest:
    distance = _make_hamming_distance(sketches)
    max_distance = config.max_odd_bits
    return lambda left, right: distance(left, right) <= max_distance


def _cluster_by_sketch(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a ``group`` to each node whose LSH bucket is oversized or holds another node with a similar sketch."""
    buckets = nodes.select(
        "node", F.lit(1).alias("weight"), F.explode("bands").alias("group")
    )
    sketches = nodes.select("node", F.col("sketch").alias("payload"))

    def find_roots(
        payloads: pa.Array, offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        return find_component_roots(
            offsets, roots, _make_sketch_filter(payloads, config)
        )

    stars = component_stars(
        link_small_groups(buckets, sketches, find_roots, config.block_members)
    )
    return (
        stars.select(F.explode(F.array("node", "lower")), "lower")
        .toDF("node", "group")
        .distinct()
    )


def _build_verified_edges(
    docs: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build edges connecting the nodes in each cluster whose exact Jaccard similarity meets the threshold."""

    def with_payload(members: DataFrame) -> DataFrame:
        return members.join(_get_clustered_texts(docs, clusters), "doc_key").withColumn(
            "payload", F.struct("sketch", "text")
        )

    def find_roots(
        payloads: pa.Array, offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        tiles = zip(offsets[:-1], offsets[1:])
        return np.concatenate(
            [
                lo + _verify_tile(payloads[lo:hi], roots[lo:hi] - lo, config)
                for lo, hi in tiles
            ]
        )

    members = clusters.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_SHINGLES_PER_MEMBER))
    )
    block_weight = config.block_members * _SHINGLES_PER_MEMBER
    labelled = materialize(
        link_in_blocks(members, with_payload, find_roots, block_weight)
    )
    edges = labelled.select("node", "label")
    unresolved = labelled.filter(F.col("payload").isNotNull())
    if unresolved.isEmpty():
        return edges
    candidates = materialize(_find_cross_label_candidates(unresolved, config)).join(
        unresolved.drop("group"), "node"
    )
    return edges.union(link_across_labels(candidates, find_roots, block_weight))


def _find_cross_label_candidates(
    unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split oversized clusters into small groups of nodes that may match across labels, without shuffling text.

    Uses a second odd sketch built from all shingles rather than from samples. Its Hamming distance never exceeds
    the size of the sets' symmetric difference, so it prunes near misses that the first sketch cannot,
    with no false negatives.
    """
    threshold = config.ratio

    def list_shingles(texts: pa.Array) -> Columns:
        return [
            pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in compute_shingle_sets(texts, config.shingle_words)
                ]
            )
        ]

    def sketch_shingles(texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(texts, config.shingle_words)
        sizes = np.array(list(map(len, sets)))
        return sizes, _build_odd_sketches(
            sizes_to_offsets(sizes), np.concatenate(sets), _PARITY_BITS
        )

    def find_roots(
        payloads: pa.Array, offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        labels, sizes, sketches, parities = payloads.flatten()
        labels, sizes, parity_distance = (
            labels.to_numpy(),
            sizes.to_numpy(),
            _make_hamming_distance(parities),
        )

        def can_meet_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            bound = (sizes[left] + sizes[right]) * (
                threshold.denominator - threshold.numerator
            )
            return (
                parity_distance(left, right)
                * (threshold.denominator + threshold.numerator)
                <= bound
            )

        may_match = combine_pair_tests(
            _make_sketch_filter(sketches, config), can_meet_threshold
        )
        return find_component_roots(
            offsets,
            roots,
            combine_pair_tests(
                lambda left, right: labels[left] != labels[right], may_match
            ),
        )

    members = unresolved.select("group", "node", "label", "payload.*")
    sets = map_texts(members.drop("sketch"), list_shingles, "shingles array<long>")
    sketched = map_texts(
        members.drop("group"), sketch_shingles, "size long, parities binary"
    )
    payload = F.struct("label", "size", "sketch", "parities").alias("payload")
    summaries = materialize(
        sketched.select("node", "label", F.lit(1).alias("weight"), payload)
    )
    candidates = materialize(find_candidate_groups(sets, threshold)).join(
        summaries, "node"
    )
    return split_candidate_groups(candidates, find_roots, config.block_members)


def _get_clustered_texts(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the texts of clustered documents. A Bloom filter drops nearly all others before the shuffle."""
    bloom_filter = BloomFilter(clusters.select(F.xxhash64("doc_key")))
    texts = docs.select(doc_key(), "text")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch.filter(
                bloom_filter.may_hold(batch["key_hash"].to_numpy())
            ).drop_columns("key_hash").columns

    hashed = texts.withColumn("key_hash", F.xxhash64("doc_key"))
    return map_batches(hashed, filter_batches, texts.schema).dropDuplicates(["doc_key"])


def _verify_tile(
    payloads: pa.Array, roots: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Find a tile's component roots by exact Jaccard similarity, using bit sets over shingles in two or more texts."""
    sketches, texts = payloads.flatten()
    sets = compute_shingle_sets(texts, config.shingle_words)
    sizes = np.array(list(map(len, sets)))
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    bit_indices = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]]
    bit_sets = np.zeros((len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bit_sets,
        (offsets_to_run_ids(sizes_to_offsets(sizes))[is_shared], bit_indices // 64),
        1 << (bit_indices % 64).astype(np.uint64),
    )
    threshold = config.ratio

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bit_sets[left] & bit_sets[right]).sum(
            1, dtype=np.int64
        )
        return (
            overlap * threshold.denominator
            >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
        )

    return find_component_roots(
        np.array([0, len(sets)]),
        roots,
        combine_pair_tests(_make_sketch_filter(sketches, config), meets_threshold),
    )
