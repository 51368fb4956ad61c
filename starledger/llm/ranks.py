"""Rank corpus keys by frequency and encode long key sequences as ranks.

The rank table grows with the corpus, so only its head is broadcast. The head holds the most frequent keys and
serves most lookups. Each block of a sequence deduplicates its remaining keys and resolves them with a join.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    Columns,
    iter_block_rows,
    map_batches,
    pack_ints,
    unpack_ints,
)
from starledger.llm.hash_filter import BloomFilter
from starledger.llm.tables import with_group_index
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize, release

# Converts record batches to blocks, each a pair of 64-bit hashes to encode and a numeric pass-through payload.
Sequences = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]


def rank_by_frequency(key_counts: DataFrame) -> DataFrame:
    """Add a 1-based ``rank``, by descending ``uses``, to a materialized table of distinct ``key`` values."""
    indexed = with_group_index(key_counts, [], [F.desc("uses"), "key"])
    return materialize(
        indexed.select(*key_counts.columns, (F.col("place") + 1).alias("rank"))
    )


def to_ranks(
    df: DataFrame,
    extract_sequences: Sequences,
    rank_table: DataFrame,
    broadcast_limit: int,
) -> DataFrame:
    """Materialize one row per block with its packed ``ranks`` (0 for unranked keys) and ``carried`` payload.

    The first ``broadcast_limit`` ranks are broadcast. The limit does not affect the result.
    """
    head = (
        rank_table.where(F.col("rank") <= broadcast_limit)
        .select("key", "rank")
        .toArrow()
        .sort_by("rank")
    )
    head_index = df.sparkSession.sparkContext.broadcast(
        pd.Index(head["key"].to_numpy())
    )
    tail = rank_table.where(F.col("rank") > broadcast_limit).select("key", "rank")
    tail_filter = (
        BloomFilter(tail.select("key")) if len(head) == broadcast_limit else None
    )

    def resolve_head_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, payload in extract_sequences(batches):
            ranks = head_index.value.get_indexer(keys) + 1
            pending = np.flatnonzero(
                (ranks == 0) & (tail_filter.may_hold(keys) if tail_filter else False)
            )
            lookup_keys, lookup_indices = np.unique(keys[pending], return_inverse=True)
            ranks[pending] = broadcast_limit + 1 + lookup_indices
            yield [pack_ints(ranks)], [pack_ints(payload)], [lookup_keys]

    def resolve_tail_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_block_rows(batches):
            ranks = unpack_ints(block["ranks"].as_py())
            pending = np.flatnonzero(ranks > broadcast_limit)
            ranks[pending] = get_lookup_values(block)[
                ranks[pending] - broadcast_limit - 1
            ]
            yield [pack_ints(ranks)], [block["carried"].as_py()]

    blocks = number_blocks(
        map_batches(
            df, resolve_head_ranks, "ranks binary, carried binary, asked array<long>"
        )
    )
    if tail_filter is None:
        return blocks
    joined = with_lookup_values(blocks, tail).drop("asked")
    resolved = materialize(
        map_batches(joined, resolve_tail_ranks, "ranks binary, carried binary")
    )
    release(blocks)
    return resolved


def number_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each block a unique ``serial`` and materialize the result so the IDs are stable across reads."""
    return materialize(blocks.withColumn("serial", F.monotonically_increasing_id()))


def with_lookup_values(blocks: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Attach values from a (key, integer) lookup table for the ``asked`` keys of blocks from ``number_blocks``."""
    lookup_keys = blocks.select("serial", F.posexplode("asked").alias("slot", "key"))
    matched = skew_aware_join(
        lookup_keys, lookup_table.toDF("key", "value"), ["key"]
    ).repartition("serial")
    values_by_block = matched.groupBy("serial").agg(
        F.collect_list(F.struct("slot", "value")).alias("answers")
    )
    return blocks.withColumn("n_asked", F.size("asked")).join(
        values_by_block, "serial", "left"
    )


def get_lookup_values(block: dict[str, pa.Scalar]) -> np.ndarray:
    """Return the value for each of a block's lookup keys, in order, with 0 for unmatched keys."""
    values = np.zeros(block["n_asked"].as_py(), np.int64)
    if block["answers"].is_valid:
        indices, matched_values = block["answers"].values.flatten()
        values[indices.to_numpy()] = matched_values.to_numpy()
    return values
