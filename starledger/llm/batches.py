"""Helpers for vectorized text processing inside Spark tasks, in Arrow batches of a few megabytes."""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[np.ndarray | pa.Array]

_BYTES_PER_ROW = 64
_PACK_HEADER_FORMAT = "<qq"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays, casting its output to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``, computed by ``func`` with one output row per text."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_batches(
        df,
        process_partition,
        StructType(passthrough_fields + StructType.fromDDL(added_schema).fields),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``size`` bytes of ``column``. Oversized values are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // size)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_arrays(
    chunks: Iterable[Sequence[np.ndarray]], size: int = 1 << 21
) -> Iterator[list[np.ndarray]]:
    """Concatenate parallel arrays until they reach ``size`` entries, to improve map-side aggregation before a shuffle."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= size:
            merged = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield list(map(np.concatenate, zip(*buffer)))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode each run of numbers as a binary value, which Spark transfers far more cheaply than an array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(encoded: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array without nulls into offsets and values; the inverse of ``to_binary``."""
    encoded = encoded.cast(pa.large_binary())
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def encode_varints(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode runs of non-negative integers as varints (seven bits per byte). Many short runs add no extra cost."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_binary(byte_offsets[offsets], data)


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into offsets and values; the inverse of ``encode_varints``."""
    byte_offsets, data = from_binary(encoded, np.uint8)
    positions = ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.arange(len(ends))
    while len(continued := np.flatnonzero(data[positions - 1] > 127)):
        positions = positions[continued] - 1
        pending = pending[continued]
        values[pending] = values[pending] << 7 | data[positions] & 127
    return np.searchsorted(ends, byte_offsets), values


def pack_ints(values: np.ndarray) -> bytes:
    """Pack small integers into one compressed value, grouping bytes of equal significance (byte shuffling)."""
    unsigned = np.ascontiguousarray(values, np.int64).view(np.uint64)
    width = (int(unsigned.max(initial=1)).bit_length() + 7) // 8
    planes = unsigned.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return struct.pack(_PACK_HEADER_FORMAT, width, len(values)) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack_ints(packed: bytes) -> np.ndarray:
    width, count = struct.unpack_from(_PACK_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_PACK_HEADER_FORMAT) :],
        width * count,
        "zstd",
        asbytes=True,
    )
    value_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(np.int64).ravel()


def iter_block_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, pa.Scalar]]:
    """Iterate over rows as dicts. Intended for tables where each row holds a block of packed integers."""
    return (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
