"""Exact counts of frequency-rank pairs, using direct addressing for dense tiles and sorting for sparse ones.

The (left rank, right rank) matrix is split into square tiles. Because ranks are ordered by frequency, a few tiles
near the origin hold a large fraction of all pairs. Pairs in those tiles are used as ``bincount`` indices. Sparse
tiles are counted as a sorted coordinate list. Each pair is packed into one integer, ``left << shift | right``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.llm.batches import (
    Columns,
    encode_varints,
    decode_varints,
    map_batches,
    sizes_to_offsets,
    coalesce_arrays,
    find_run_starts,
    slice_batches,
)

TILE_BITS = 8
# The number of tiles per axis that may be dense, and the pair count at which a tile is dense: a quarter of its cells.
_CORNER_TILES = 64
_DENSE_TILE_THRESHOLD = 1 << (2 * TILE_BITS - 2)
_TILE_MASK = (1 << TILE_BITS) - 1

# Distinct coordinates in ascending order, and the count of each.
PairCounts = tuple[np.ndarray, np.ndarray]
SHARDS_SCHEMA = "shard long, steps binary, counts binary"


def count_pairs(
    pairs: np.ndarray, shift: int, weights: np.ndarray | None = None
) -> PairCounts:
    """Count the occurrences of each pair, or sum its weights if given."""
    left = pairs >> shift
    right = pairs & ((1 << shift) - 1)
    in_corner = (left | right) < _CORNER_TILES << TILE_BITS
    tile = np.where(
        in_corner,
        (left >> TILE_BITS) * _CORNER_TILES + (right >> TILE_BITS),
        _CORNER_TILES**2,
    )
    is_dense = (
        np.bincount(tile, minlength=_CORNER_TILES**2 + 1) >= _DENSE_TILE_THRESHOLD
    )
    is_dense[-1] = False
    dense_mask = is_dense[tile]

    slot = (np.cumsum(is_dense) - 1)[tile[dense_mask]]
    address = (slot << TILE_BITS | left[dense_mask] & _TILE_MASK) << TILE_BITS | right[
        dense_mask
    ] & _TILE_MASK
    cells = np.bincount(address, None if weights is None else weights[dense_mask])
    nonzero = np.flatnonzero(cells)
    row, column = np.divmod(
        np.flatnonzero(is_dense)[nonzero >> 2 * TILE_BITS], _CORNER_TILES
    )
    left = row << TILE_BITS | nonzero >> TILE_BITS & _TILE_MASK
    right = column << TILE_BITS | nonzero & _TILE_MASK

    sparse, counts = count_sorted(
        pairs[~dense_mask], None if weights is None else weights[~dense_mask]
    )
    return count_sorted(
        np.append(sparse, left << shift | right),
        np.append(counts, cells[nonzero].astype(np.int64)),
    )


def count_sorted(
    coordinates: np.ndarray, weights: np.ndarray | None = None
) -> PairCounts:
    """Count coordinates by sorting. With weights, the input is expected to consist of a few sorted runs."""
    if weights is None:
        sorted_coords = np.sort(coordinates)
        starts = find_run_starts(sorted_coords)
        return sorted_coords[starts], np.diff(starts, append=len(sorted_coords))
    order = np.argsort(coordinates, kind="stable")
    starts = find_run_starts(coordinates[order])
    return coordinates[order[starts]], np.add.reduceat(weights[order], starts)


def aggregate_pair_counts(
    df: DataFrame,
    extract_pairs: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shift: int,
    assign_shards: Callable[[np.ndarray], np.ndarray],
    finalize: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    pool: int = 1 << 21,
) -> DataFrame:
    """Count pairs across all rows and apply ``finalize`` to the exact totals of each shard.

    Each task pre-aggregates about ``pool`` pairs at a time before the shuffle, so the most frequent pair costs no
    more than a rare one. Shards are not aligned with tiles, because the first tile alone would overload a task.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (pairs,) in coalesce_arrays(
            ([pairs] for pairs in extract_pairs(batches)), pool
        ):
            pairs, counts = count_pairs(pairs, shift)
            yield encode_shards(assign_shards(pairs), pairs, counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = iter_shard_totals(
            batches, pool, lambda pairs, counts: count_pairs(pairs, shift, counts)
        )
        return (finalize(*total) for total in totals)

    return map_batches(
        repartition_by_shard(map_batches(df, pre_aggregate, SHARDS_SCHEMA)),
        merge_counts,
        schema,
    )


def encode_shards(
    shard_ids: np.ndarray, coordinates: np.ndarray, counts: np.ndarray
) -> Columns:
    """Encode ``PairCounts`` as one ``SHARDS_SCHEMA`` row per shard, with delta-encoded coordinates."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    deltas = np.diff(coordinates[order], prepend=0)
    deltas[starts], offsets = coordinates[order[starts]], np.append(starts, len(order))
    return (
        shard_ids[order[starts]],
        encode_varints(offsets, deltas),
        encode_varints(offsets, counts[order]),
    )


def repartition_by_shard(rows: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Repartition and sort by shard so each shard's rows are contiguous, in at most ``n_shards`` partitions if set."""
    partitioned = rows.repartition("shard")
    return (
        partitioned.coalesce(n_shards) if n_shards else partitioned
    ).sortWithinPartitions("shard")


def iter_shard_totals(
    batches: Iterator[pa.RecordBatch],
    pool: int,
    merge_counts: Callable[..., PairCounts] = count_sorted,
) -> Iterator[PairCounts]:
    """Yield each shard's totals from ``repartition_by_shard`` output, merging ``pool`` counts at a time."""

    def iter_shard_runs() -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "steps"):
            boundaries = np.append(
                find_run_starts(batch["shard"].to_numpy()), len(batch)
            )
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    for _, runs in groupby(iter_shard_runs(), lambda rows: rows["shard"][0].as_py()):
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for chunk in coalesce_arrays(map(_decode_shards, runs), pool):
            total = merge_counts(*map(np.append, total, chunk))
        yield total


def _decode_shards(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    offsets, deltas = decode_varints(rows["steps"])
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        decode_varints(rows["counts"])[1],
    )
