"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def link_to_min_node(members: DataFrame) -> DataFrame:
    """Connect the ``node`` values sharing a ``key`` with edges to the key's minimum node rather than pairwise."""
    node_ranges = members.groupBy("key").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    shared_keys = node_ranges.filter(F.col("least") != F.col("greatest")).drop(
        "greatest"
    )
    return skew_aware_join(members, shared_keys, ["key"]).select("node", "least")


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each non-isolated node with its ``component`` (the minimum node) and the component's ``size``."""
    star_edges = component_stars(edges, links_per_task)
    sizes = star_edges.groupBy("lower").agg((F.count("*") + 1).alias("size"))
    members = skew_aware_join(star_edges, sizes, ["lower"]).unionByName(
        sizes.withColumn("node", F.col("lower"))
    )
    return members.withColumnRenamed("lower", "component")


def component_stars(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return an edge from each non-root ``node`` to its root ``lower``, the minimum node of its component.

    ``edges`` must have two columns of the same type. Implements the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and a path of n nodes takes about log n iterations. Neighbourhoods are only aggregated to their
    minimum, so the edges of a high-degree node are never collected in a single task.
    """
    src, dst = (F.col(name) for name in edges.columns)
    ordered_endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
        "lower"
    )
    current_edges = pending_edges = materialize(
        edges.filter(src != dst).select(*ordered_endpoints)
    )
    while True:
        num_partitions = current_edges.count() // links_per_task + 1
        current_edges = materialize(
            _contract_locally(pending_edges.coalesce(num_partitions), links_per_task)
        )
        if num_partitions == 1 or _is_star_forest(current_edges):
            return current_edges
        pending_edges = _small_star(_large_star(current_edges))


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges into stars, saving iterations without a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk, num_edges = [first_batch], len(first_batch)
            while (
                num_edges < chunk_size
                and (next_batch := next(batches, None)) is not None
            ):
                chunk.append(next_batch)
                num_edges += len(next_batch)
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = (
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
                .unique()
                .sort()
            )
            src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[src], parent[dst]),
                    np.minimum(parent[src], parent[dst]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            star_edges = pa.record_batch(
                [nodes, nodes.take(parent)], names=first_batch.column_names
            )
            yield star_edges.filter(parent != np.arange(len(nodes)))

    return edges.mapInArrow(contract_partition, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = skew_aware_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "lower"),
        ["lower"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one edge, pointing to a root."""
    node_occurrences = edges.select("node").union(edges.select("lower").distinct())
    return node_occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
