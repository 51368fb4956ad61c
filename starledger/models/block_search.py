"""Executor-side steps of the nearest-neighbour search: LSH signatures and top-k matching within a block."""

import numpy as np
import pandas as pd
import pyarrow as pa

_COLUMNS_PER_STEP = 4096


def compute_hyperplane_signatures(
    vectors: pa.RecordBatch, table: int, bits: int
) -> pa.RecordBatch:
    """Compute each row's random-hyperplane signature for one LSH table. Word hashes set the +1/-1 coefficients."""
    words, weights = (
        vectors[name].flatten().to_numpy() for name in ("words", "weights")
    )
    starts = np.r_[0, np.cumsum(vectors["words"].value_lengths().to_numpy())[:-1]]
    hashes = pd.util.hash_array(words + table)
    thresholds = np.add.reduceat(weights, starts) / 2
    signatures = np.zeros(len(vectors), np.int64)
    for bit in range(bits):
        signatures = 2 * signatures + (
            np.add.reduceat(weights * (hashes >> bit & 1), starts) > thresholds
        )
    table_ids = np.full(len(vectors), table)
    return pa.record_batch(
        {
            "merchandise": vectors["merchandise"],
            "table": table_ids,
            "signature": signatures,
        }
    )


def find_nearest_in_block(block: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` neighbours of each ``merchandise`` by dot product, keeping only positive scores.

    Each sparse vector is stored in the ``words`` and ``weights`` lists. Vectors are densified a few
    thousand columns at a time, so memory use depends on the block size but not on the vocabulary size.
    """
    words = block["words"].combine_chunks()
    weights = block["weights"].combine_chunks().flatten().to_numpy()
    n_rows = len(words)
    rows = np.repeat(np.arange(n_rows), words.value_lengths().to_numpy())
    _, codes, word_counts = np.unique(
        words.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = word_counts > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]

    dot_products = np.zeros((n_rows, n_rows))
    for start in range(0, is_shared.sum(), _COLUMNS_PER_STEP):
        dense = np.zeros((n_rows, min(_COLUMNS_PER_STEP, is_shared.sum() - start)))
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_STEP)
        dense[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        dot_products += dense @ dense.T
    np.fill_diagonal(dot_products, 0)

    k = min(count, n_rows)
    query = np.repeat(np.arange(n_rows), k)
    neighbour = np.argpartition(dot_products, -k, axis=1)[:, -k:].ravel()
    names = block["merchandise"].cast(pa.string())
    similarity = dot_products[query, neighbour]
    matches = pa.table(
        {
            "merchandise": names.take(query),
            "neighbour": names.take(neighbour),
            "similarity": similarity,
        }
    )
    return matches.filter(similarity > 0)
