"""Exchange clustering of a full vocabulary, using parallel sweeps over the corpus's bigrams.

Bigrams are counted once and sharded by word. Each sweep aggregates a word's context counts by the current classes
of its neighbours, then reassigns words independently of one another. Because simultaneous moves can conflict, a
sweep is accepted only if the exact likelihood increases; otherwise a smaller fraction of words moves next time.
There are many sweeps and even empty tasks have overhead, so their stages use at most one task per shard.

Lowering the move fraction does not help when a class is nearly empty: every word would gain from moving there
alone, so the class is overfilled at any fraction. Such a class is closed to new words, and sweeps resume at the
full move fraction.

The most frequent words start in singleton classes and the rest share one, as in Martin, Liermann and Ney (1998),
but with only a few coarse classes. After these converge, each is split at random and the sweeps continue. This gives
a low-resource language with one coarse class several final ones, regardless of competition from larger languages.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    Columns,
    iter_block_rows,
    map_batches,
    sizes_to_offsets,
    offsets_to_run_ids,
    pack_ints,
    find_run_starts,
    slice_batches,
    unpack_ints,
)
from starledger.llm.exchange import (
    END,
    FIXED_CLASSES,
    RARE,
    find_best_classes,
    find_overgrown_classes,
    log_likelihood,
)
from starledger.llm.ranks import (
    get_lookup_values,
    number_blocks,
    to_ranks,
    with_lookup_values,
)
from starledger.llm.tiles import (
    SHARDS_SCHEMA,
    encode_shards,
    repartition_by_shard,
    count_sorted,
    iter_shard_totals,
    aggregate_pair_counts,
)
from starledger.llm.words import TokenizedTexts, combine_hashes, mix64
from starledger.sources.scratch import materialize, release

_COARSE_CLASSES = FIXED_CLASSES + 15
_MOVE_FRACTION = 0.8
# Halving the move fraction doubles the sweeps needed, so a fraction below this is raised after any successful sweep.
_LOW_MOVE_FRACTION = _MOVE_FRACTION / 4
_TOKENS_PER_SHARD = 1 << 19
_PAIR_BUFFER_SIZE = 1 << 20
_EDGES_AT_ONCE, _WORDS_AT_ONCE = 1 << 16, 1 << 12


def cluster_words(
    texts: DataFrame, vocab: DataFrame, n_classes: int, tolerance: float, n_cached: int
) -> DataFrame:
    """Return the ``word_class`` for each ``rank`` in the vocabulary. Out-of-vocabulary words stay in the rare class.

    Sweeps stop when their gains are decreasing and below ``tolerance``, in nats per token. Classes of the ``n_cached``
    most frequent words are broadcast at one byte each and the rest are joined; the cutoff does not affect the result.
    """
    # A word's node ID is its rank plus one, which reserves the first two IDs for the fixed classes.
    node = F.col("rank") + RARE
    n_coarse = min(n_classes, _COARSE_CLASSES)
    classes = vocab.select(
        node.alias("node"),
        F.least(node, F.lit(n_coarse - 1)).cast("int").alias("word_class"),
    )
    n_words, n_tokens = vocab.agg(F.count("*"), F.sum("uses")).first()
    if FIXED_CLASSES + n_words > n_coarse:
        graph = _WordGraph(
            texts,
            vocab,
            n_words,
            n_tokens // _TOKENS_PER_SHARD + 1,
            max(n_cached, FIXED_CLASSES),
        )
        if n_coarse < n_classes:
            classes = _split(graph.settle(classes, n_coarse, 4 * tolerance), n_classes)
        classes = graph.settle(classes, n_classes, tolerance)
        release(graph.edges)
    return classes.select((F.col("node") - RARE).alias("rank"), "word_class")


class _WordGraph:
    """Left and right neighbour counts for every word. An edge packs ``2 * node + side`` with the neighbour."""

    def __init__(
        self,
        texts: DataFrame,
        vocab: DataFrame,
        n_words: int,
        n_shards: int,
        n_cached: int,
    ):
        self.n_nodes = FIXED_CLASSES + n_words
        self.shards = n_shards
        self.cached = n_cached
        self.shift = shift = self.n_nodes.bit_length()

        def hash_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for words in (
                TokenizedTexts(batch["text"]) for batch in slice_batches(batches)
            ):
                yield words.hashes().view(np.int64), words.counts

        def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in iter_block_rows(batches):
                ranks = unpack_ints(block["ranks"].as_py())
                sizes = unpack_ints(block["carried"].as_py())
                nodes = np.insert(ranks + RARE, sizes_to_offsets(sizes), END)
                yield np.append(
                    2 * nodes[1:] << shift | nodes[:-1],
                    2 * nodes[:-1] + 1 << shift | nodes[1:],
                )

        def assign_shards(edges: np.ndarray) -> np.ndarray:
            # The word of rank r has at most 1/r of the tokens, so salting it across 1/r of the shards is enough.
            node = edges >> shift + 1
            return (
                node
                + (edges & (1 << shift) - 1)
                % (n_shards // np.maximum(node - RARE, 1) + 1)
            ) % n_shards

        def encode_edges(edges: np.ndarray, counts: np.ndarray) -> Columns:
            nodes = np.append(edges >> shift + 1, edges & (1 << shift) - 1)
            return (
                [pack_ints(np.diff(edges, prepend=0))],
                [pack_ints(counts)],
                [np.unique(nodes[nodes >= n_cached])],
            )

        blocks = to_ranks(texts, hash_tokens, vocab, n_cached // 8)
        schema = "steps binary, counts binary, asked array<long>"
        self.edges = number_blocks(
            aggregate_pair_counts(
                blocks,
                extract_edges,
                shift,
                assign_shards,
                encode_edges,
                schema,
                _PAIR_BUFFER_SIZE,
            )
        )
        release(blocks)

    def settle(self, classes: DataFrame, n_classes: int, tolerance: float) -> DataFrame:
        contexts, pairs = self._contexts(classes, n_classes)
        fraction = _MOVE_FRACTION
        last_gain = 0.0
        closed = []
        for sweep in count():
            new_classes = self._moves(contexts, pairs, fraction, sweep, closed)
            new_contexts, new_pairs = self._contexts(new_classes, n_classes)
            gain = (log_likelihood(new_pairs) - log_likelihood(pairs)) / pairs.sum()
            if gain > 0:
                release(classes, contexts)
                classes = new_classes
                contexts = new_contexts
                pairs = new_pairs
            else:
                release(new_classes, new_contexts)
                if (closed or fraction <= _LOW_MOVE_FRACTION) and (
                    overgrown := find_overgrown_classes(pairs, new_pairs)
                ):
                    fraction = _MOVE_FRACTION
                    last_gain = 0.0
                    closed = closed + overgrown
                    continue
            if abs(gain) <= min(tolerance * fraction, last_gain):
                release(contexts)
                return classes
            fraction = (
                fraction / 2
                if gain < 0
                else max(fraction, min(2 * fraction, _LOW_MOVE_FRACTION))
            )
            last_gain = abs(gain)

    def _contexts(
        self, classes: DataFrame, n_classes: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return sharded counts keyed by (node, node class, context entry), and the class bigram count matrix."""
        shift = self.shift
        n_shards = self.shards
        width = 2 * n_classes + 1
        head = (
            classes.filter(F.col("node") < self.cached)
            .select(F.col("node").cast("int"), "word_class")
            .toArrow()
        )
        class_lookup = np.append(np.uint8([END, RARE]), np.zeros(len(head), np.uint8))
        class_lookup[head["node"].to_numpy()] = head["word_class"].to_numpy()
        broadcast_lookup = classes.sparkSession.sparkContext.broadcast(class_lookup)

        def lookup_classes(
            nodes: np.ndarray, block: dict[str, pa.Scalar]
        ) -> np.ndarray:
            labels = broadcast_lookup.value.take(nodes, mode="clip")
            if len(misses := np.flatnonzero(nodes >= len(broadcast_lookup.value))):
                labels[misses] = get_lookup_values(block)[
                    np.searchsorted(block["asked"].values.to_numpy(), nodes[misses])
                ]
            return labels

        def sum_by_cell(
            keys: np.ndarray, entry: np.ndarray, counts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            starts = find_run_starts(keys)
            sums = np.bincount(
                offsets_to_run_ids(np.append(starts, len(keys))) * width + entry, counts
            )
            nonzero = np.flatnonzero(sums)
            return keys[starts][nonzero // width] * width + nonzero % width, sums[
                nonzero
            ].astype(np.int64)

        def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_block_rows(batches):
                edges, counts = np.cumsum(
                    unpack_ints(block["steps"].as_py())
                ), unpack_ints(block["counts"].as_py())
                node, follows, neighbour = (
                    edges >> shift + 1,
                    edges >> shift & 1,
                    edges & (1 << shift) - 1,
                )
                node_class, neighbour_class = lookup_classes(node, block).astype(
                    np.int32
                ), lookup_classes(neighbour, block)
                pairs = np.bincount(
                    node_class * n_classes + neighbour_class,
                    counts * follows,
                    n_classes**2,
                )
                entry, self_loops = (
                    follows * n_classes + neighbour_class,
                    np.flatnonzero(node == neighbour),
                )
                entry[self_loops], counts[self_loops] = (
                    width - 1,
                    counts[self_loops] * follows[self_loops],
                )
                splits = range(_EDGES_AT_ONCE, len(edges), _EDGES_AT_ONCE)
                partials = map(
                    sum_by_cell,
                    *(
                        np.split(values, splits)
                        for values in (node * n_classes + node_class, entry, counts)
                    ),
                )
                cells, totals = count_sorted(*map(np.concatenate, zip(*partials)))
                if len(cells):
                    rows = encode_shards(
                        cells // (width * n_classes) % n_shards, cells, totals
                    )
                    yield *rows, [pairs, *[None] * (len(rows[0]) - 1)]

        edges = self.edges
        if self.n_nodes > self.cached:
            edges = with_lookup_values(
                edges, classes.filter(F.col("node") >= self.cached)
            )
        contexts = materialize(
            map_batches(
                edges.coalesce(n_shards),
                count_contexts,
                f"{SHARDS_SCHEMA}, pairs array<double>",
            )
        )
        cells = (
            contexts.select(F.posexplode("pairs"))
            .groupBy("pos")
            .sum("col")
            .coalesce(n_shards)
            .toArrow()
        )
        return contexts, np.bincount(
            *(column.to_numpy() for column in cells.columns)
        ).reshape(n_classes, n_classes)

    def _moves(
        self,
        contexts: DataFrame,
        pairs: np.ndarray,
        fraction: float,
        sweep: int,
        closed: list[int],
    ) -> DataFrame:
        """Move a hash-sampled ``fraction`` of the words to their best classes, and return the classes of all words."""
        width = 2 * len(pairs) + 1

        def reassign_words(cells: np.ndarray, counts: np.ndarray) -> Columns:
            starts = find_run_starts(cells // width)
            node, classes = np.divmod(cells[starts] // width, len(pairs))
            context_counts = np.zeros((len(starts), width))
            context_counts[
                offsets_to_run_ids(np.append(starts, len(cells))), cells % width
            ] = counts
            is_word = node >= FIXED_CLASSES
            sampled = is_word & (
                mix64(combine_hashes(node.view(np.uint64), np.uint64(sweep)))
                < fraction * 2.0**64
            )
            classes[sampled] = find_best_classes(
                pairs, classes[sampled], context_counts[sampled], closed
            )
            return node[is_word], classes[is_word]

        def reassign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for cells, counts in iter_shard_totals(batches, _PAIR_BUFFER_SIZE):
                splits = find_run_starts(cells // width)[_WORDS_AT_ONCE::_WORDS_AT_ONCE]
                yield from map(
                    reassign_words, np.split(cells, splits), np.split(counts, splits)
                )

        sharded = repartition_by_shard(contexts.drop("pairs"), self.shards)
        return materialize(
            map_batches(sharded, reassign_partition, "node long, word_class int")
        )


def _split(classes: DataFrame, n_classes: int) -> DataFrame:
    """Split each class into subclasses by hash. Subclasses are allocated evenly, as far as class sizes allow."""
    sizes = dict(sorted(classes.groupBy("word_class").count().collect()))
    subclasses = {old: [] for old in sizes}
    for new in range(FIXED_CLASSES, n_classes):
        subclasses[
            min(
                sizes,
                key=lambda old: (
                    2 * len(subclasses[old]) >= sizes[old],
                    len(subclasses[old]),
                ),
            )
        ].append(new)
    node_hash = F.xxhash64("node")
    cases = (
        F.when(
            F.col("word_class") == old,
            F.lit(new)[F.pmod(node_hash, F.lit(len(new))).cast("int")],
        )
        for old, new in subclasses.items()
    )
    return classes.withColumn("word_class", F.coalesce(*cases))
