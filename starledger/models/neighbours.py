"""Nearest-neighbour search for products with similar critical reviews."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.complaints import compute_tfidf
from starledger.models import block_search
from starledger.models.block_search import (
    compute_hyperplane_signatures,
    find_nearest_in_block,
)
from starledger.operators.skew import skew_aware_join, with_prefix_sum, top_n_per_group
from starledger.schemas import REVIEW_POSITION_KEY
from starledger.sources.scratch import materialize

cloudpickle.register_pickle_by_value(block_search)

_PAIR_KEY = ["merchandise", "neighbour"]
# Signatures use more bits than are needed to index the blocks, because hyperplanes split the vectors unevenly.
_SPARE_BITS = 8


def find_similar_products(
    reviews: DataFrame,
    top_k: int = 5,
    block_size: int = 1024,
    tables_per_level: int = 2,
    min_gain: float = 0.005,
) -> DataFrame:
    """Return up to ``top_k`` nearest neighbours per product, with the exact cosine similarity of their TF-IDF vectors.

    Full vectors are compared within blocks of ``block_size``. Each LSH table sorts the products by a
    random-hyperplane signature and splits them into blocks, so similar products tend to share a block. Each
    level (a halving needed to fit the products into a block) can separate neighbours, so it adds more tables.
    Neighbours of neighbours are then compared until an iteration improves mean similarity by less than ``min_gain``.
    """
    vectors = materialize(
        _build_unit_vectors(
            compute_tfidf(reviews.select(*REVIEW_POSITION_KEY, "comment").distinct())
        )
    )
    num_products = vectors.count()
    num_levels = math.ceil(math.log2(max(num_products / block_size, 1)))
    lsh_blocks = _build_lsh_blocks(
        vectors, 1 + tables_per_level * num_levels, num_levels + _SPARE_BITS, block_size
    )
    top_matches = _keep_top_matches(_search_blocks(lsh_blocks, vectors, top_k), top_k)

    previous_total = 0.0
    current_total = _total_similarity(top_matches)
    while (
        num_levels and current_total - previous_total > min_gain * top_k * num_products
    ):
        neighbourhood_blocks = _build_neighbourhood_blocks(
            top_matches, top_k, math.ceil(num_products * (2 * top_k + 1) / block_size)
        )
        top_matches = _keep_top_matches(
            _search_blocks(neighbourhood_blocks, vectors, top_k).unionByName(
                top_matches.drop("place")
            ),
            top_k,
        )
        previous_total = current_total
        current_total = _total_similarity(top_matches)
    return top_matches.select(
        "merchandise",
        "place",
        "neighbour",
        F.least("similarity", F.lit(1.0)).alias("similarity"),
    )


def _build_unit_vectors(tfidf: DataFrame) -> DataFrame:
    """Return one row per product: the hashed ``words`` it shares with others and their L2-normalised ``weights``."""
    entry = F.when(
        F.col("products") > 1, F.struct(F.xxhash64("word").alias("word"), "score")
    )
    by_product = tfidf.repartition("merchandise").groupBy("merchandise")
    entries = by_product.agg(
        F.collect_list(entry).alias("entries"),
        F.sqrt(F.sum(F.pow("score", 2))).alias("norm"),
    )
    return entries.filter(F.size("entries") > 0).select(
        "merchandise",
        F.col("entries.word").alias("words"),
        F.transform("entries.score", lambda score: score / F.col("norm")).alias(
            "weights"
        ),
    )


def _build_lsh_blocks(
    vectors: DataFrame, num_tables: int, num_bits: int, block_size: int
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compute_hyperplane_signatures(batch, table_id, num_bits)
            for batch in filter(len, batches)
            for table_id in range(num_tables)
        )

    signatures = materialize(
        vectors.mapInArrow(
            compute_signatures, "merchandise string, table bigint, signature bigint"
        )
    )
    # Salt each signature into 16 buckets by product name so that identical vectors do not create a hot key.
    salted_signature = F.col("signature") * 16 + F.pmod(
        F.xxhash64("table", "merchandise"), F.lit(16)
    )
    ranked = with_prefix_sum(
        signatures.withColumn("count", F.lit(1)),
        ["table"],
        salted_signature,
        ["merchandise"],
    )
    block_id = F.floor(F.col("rows_before") / block_size) * num_tables + F.col("table")
    return ranked.select("merchandise", block_id.alias("block"))


def _build_neighbourhood_blocks(
    top_matches: DataFrame, top_k: int, num_blocks: int
) -> DataFrame:
    """Assign each product to a block together with its top matches and its closest reverse neighbours."""
    reverse_neighbours = top_n_per_group(
        top_matches, ["neighbour"], [F.desc("similarity"), "merchandise"], top_k
    )
    pairs = top_matches.select(*_PAIR_KEY).union(
        reverse_neighbours.select(*_PAIR_KEY[::-1])
    )
    block_id = F.pmod(F.xxhash64("merchandise"), F.lit(num_blocks)).alias("block")
    return (
        pairs.select(block_id, F.explode(F.array(*_PAIR_KEY)).alias("member"))
        .toDF("block", "merchandise")
        .distinct()
    )


def _search_blocks(blocks: DataFrame, vectors: DataFrame, top_k: int) -> DataFrame:
    def search_block(table: pa.Table) -> pa.Table:
        return find_nearest_in_block(table, top_k)

    block_vectors = skew_aware_join(blocks, vectors, ["merchandise"])
    return block_vectors.groupBy("block").applyInArrow(
        search_block, "merchandise string, neighbour string, similarity double"
    )


def _keep_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    pairs = matches.groupBy(*_PAIR_KEY).agg(F.max("similarity").alias("similarity"))
    return materialize(
        top_n_per_group(
            pairs, ["merchandise"], [F.desc("similarity"), "neighbour"], top_k
        )
    )


def _total_similarity(matches: DataFrame) -> float:
    return matches.agg(F.sum("similarity")).first()[0] or 0.0
