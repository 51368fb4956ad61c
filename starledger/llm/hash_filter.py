"""A bounded-size Bloom filter for pruning rows during a scan, before they reach a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SLOTS = 1 << 21


class BloomFilter:
    """A blocked Bloom filter over a column of 64-bit hashes, built by aggregation and broadcast (at most 16 MB).

    There are no false negatives. The false positive rate rises beyond roughly ten million hashes,
    which slows down the exact join that follows but does not affect its result.
    """

    def __init__(self, hashes_df: DataFrame):
        num_slots = min(_MAX_SLOTS, 1 << (4 * hashes_df.count()).bit_length())
        bitmasks = hashes_df.toDF("hash").selectExpr(
            f"shiftrightunsigned(hash, 12) & {num_slots - 1} AS slot",
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)) AS bits",
        )
        occupied_slots = (
            bitmasks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
        self._slots = hashes_df.sparkSession.sparkContext.broadcast(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots.value
        hashes = hashes.view(np.int64)
        bitmasks = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
        return slots[(hashes >> 12) & (len(slots) - 1)] & bitmasks == bitmasks
