"""Find connected components within groups using a pairwise match test, without materializing the pairs.

Members are rows (group, node, weight, payload), partitioned into tiles of bounded weight. Within a tile, a task
skips pairs that are already connected and assigns each member a ``label``: a node that represents its component.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    Columns,
    map_batches,
    sizes_to_offsets,
    offsets_to_run_ids,
    find_run_starts,
)
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Takes the payloads, offsets and known roots of a batch of tiles, and returns the roots from ``find_component_roots``.
TileSolver = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_NUM_PIVOTS = 8


def link_small_groups(
    members: DataFrame, payloads: DataFrame, solver: TileSolver, max_size: int
) -> DataFrame:
    """Return edges (node, label) linking each group's matching pairs. Groups over ``max_size`` are linked untested."""
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("least")
    )
    node = F.col("node")
    is_oversized = F.col("size") > max_size
    tiled_members = (
        skew_aware_join(members, group_sizes.filter(F.col("size") > 1), ["group"])
        .join(payloads, "node")
        .withColumn("tile", F.when(is_oversized, node).otherwise(0))
        .withColumn("label", F.when(is_oversized, F.col("least")).otherwise(node))
    )
    return _solve_tiles(tiled_members, solver).select("node", "label")


def link_in_blocks(
    members: DataFrame,
    with_payload: Callable[[DataFrame], DataFrame],
    solver: TileSolver,
    block_weight: int,
) -> DataFrame:
    """Hash-partition each group into blocks and label the members by their component within each block.

    This fully resolves single-block groups. In larger groups, a few pivots are replicated to every block, which
    links large duplicate clusters in linear time, and each member keeps its payload in one row for the next stage.
    """
    node = F.col("node")
    is_pivot = F.col("scout")
    num_blocks = F.col("blocks")
    block_id = F.pmod(F.hash(node), num_blocks)
    required_blocks = F.ceil(F.sum("weight") / block_weight)
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), required_blocks.alias("blocks")
    )
    tiled_members = (
        with_payload(skew_aware_join(members, group_sizes, ["group"]))
        .withColumns(
            {
                "scout": (num_blocks > 1)
                & (F.pmod(F.xxhash64(node), "size") < _NUM_PIVOTS),
                "label": node,
            }
        )
        .withColumn(
            "tile",
            F.explode(
                F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
                    F.array(block_id)
                )
            ),
        )
    )
    return _solve_tiles(
        tiled_members,
        solver,
        leads=is_pivot,
        goes_on=(num_blocks > 1) & (F.col("tile") == block_id),
    )


def link_across_labels(
    labelled: DataFrame, solver: TileSolver, block_weight: int
) -> DataFrame:
    """Return edges (node, label) linking all matching pairs with different labels within each group."""
    return _solve_tiles(_assign_tiles(labelled, block_weight), solver).select(
        "node", "label"
    )


def split_candidate_groups(
    labelled: DataFrame, solver: TileSolver, block_weight: int
) -> DataFrame:
    """Split each group into subgroups connected by matching pairs, returned as (group, node) rows.

    Sharing a label does not count as a link here, so members with no match are dropped. Identical
    subgroups that arise from different groups are deduplicated.
    """
    unlabelled = _assign_tiles(labelled, block_weight).withColumn(
        "label", F.col("node")
    )
    edges = _solve_tiles(unlabelled, solver).filter(F.col("node") != F.col("label"))
    members = materialize(
        edges.select(
            "group", "label", F.explode(F.array("node", "label")).alias("node")
        ).distinct()
    )
    fingerprints = members.groupBy("group", "label").agg(
        F.bit_xor(F.xxhash64("node")).alias("who")
    )
    return (
        skew_aware_join(members, fingerprints, ["group", "label"])
        .select(F.col("who").alias("group"), "node")
        .distinct()
    )


def _assign_tiles(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles so that any two in the same group with different labels share a tile.

    Members of a group's largest component (the core) need no further comparison with each other. Each non-core
    block is paired with every other block, so the cost scales with the non-core count times the group size.
    """
    node = F.col("node")
    label = F.col("label")
    block_id = F.col("home")
    components = labelled.groupBy("group", label).agg(F.sum("weight").alias("weight"))
    block_counts = components.groupBy("group").agg(
        F.max(F.struct("weight", label))["label"].alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    in_core = label == F.col("core")
    num_noncore = F.col("stray_blocks")
    num_core = F.col("core_blocks")
    assigned_block = F.when(
        in_core, num_noncore + F.pmod(F.hash(node), num_core)
    ).otherwise(F.pmod(F.hash(node), num_noncore))
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_noncore).otherwise(num_noncore + num_core) - 1
    )
    return (
        skew_aware_join(labelled, block_counts.filter(num_noncore > 0), ["group"])
        .withColumn("home", assigned_block)
        .withColumn("away", F.explode(F.array_remove(paired_blocks, block_id)))
        .withColumn(
            "tile",
            F.least(block_id, "away") * (num_noncore + num_core)
            + F.greatest(block_id, "away"),
        )
    )


def _solve_tiles(
    tiled_members: DataFrame,
    solver: TileSolver,
    leads: Column | bool = False,
    goes_on: Column | bool = False,
) -> DataFrame:
    """Assign one label to each connected component of a tile, preferring that of a row where ``leads`` is true."""
    is_non_pivot = (~F.lit(leads)).alias("follows")
    keeps_payload = F.lit(goes_on).alias("goes_on")
    members = F.sort_array(
        F.collect_list(
            F.struct(is_non_pivot, "label", "node", keeps_payload, "weight", "payload")
        )
    )
    tiles = (
        tiled_members.repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(members.alias("members"))
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
            _, labels, nodes, payload_mask, weights, payloads = (
                batch["members"].flatten().flatten()
            )
            component_offsets = np.union1d(find_run_starts(labels.to_numpy()), offsets)
            roots = solver(
                payloads,
                offsets,
                component_offsets[offsets_to_run_ids(component_offsets)],
            )
            retained_payloads = pc.if_else(payload_mask, payloads, None)
            yield batch["group"].take(offsets_to_run_ids(offsets)), nodes, labels.take(
                roots
            ), weights, retained_payloads

    payload_type = dict(tiled_members.dtypes)["payload"]
    return map_batches(
        tiles,
        solve_batches,
        f"group long, node long, label long, weight long, payload {payload_type}",
    )


def combine_pair_tests(cheap_test: PairTest, expensive_test: PairTest) -> PairTest:
    """Combine two tests with a short-circuit AND: the expensive test runs only on pairs that pass the cheap one."""

    def combined_test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        passed = cheap_test(left, right)
        passed[passed] = expensive_test(left[passed], right[passed])
        return passed

    return combined_test


def find_component_roots(
    offsets: np.ndarray, roots: np.ndarray, pair_test: PairTest
) -> np.ndarray:
    """Return each row's root, the first row of its connected component in the tile, starting from the known ``roots``.

    Rows are compared with their neighbours at distance 1, 2 and so on, vectorized across all tiles. Pairs that
    are already connected are skipped, and a tile stops early once it forms a single component.
    """
    tile_ids = offsets_to_run_ids(offsets)
    active_rows = np.arange(len(roots))
    distance = 1
    distance_to_end = offsets[1:][tile_ids] - active_rows
    while len(active_rows := active_rows[distance_to_end[active_rows] > distance]):
        candidates = active_rows[roots[active_rows] != roots[active_rows + distance]]
        if len(matched := candidates[pair_test(candidates, candidates + distance)]):
            roots = _merge(roots, matched, matched + distance)
            is_unresolved = np.maximum.reduceat(roots, offsets[:-1]) != offsets[:-1]
            active_rows = active_rows[is_unresolved[tile_ids[active_rows]]]
        distance += 1
    return roots


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
