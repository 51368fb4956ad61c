"""Vectorized tokenization, word hashing and shingling for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.batches import (
    to_binary,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
)

# Lookup tables marking the UTF-8 bytes that can be part of a word. Non-ASCII bytes always can.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return prefix_hashes * _ODD_MULTIPLIER + next_hashes


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words. The words of text ``i`` start at index ``offsets[i]``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        text_starts, self.data = from_binary(
            pc.binary_join_element_wise(lowercased, "", "\n"), np.uint8
        )
        self._inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return to_binary(sizes_to_offsets(self.lengths), self.data[self._inside]).view(
            pa.large_string()
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
                + lengths.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, n_tail_chunks)
        byte_offset = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_index] + byte_offset,
            self.lengths[word_index] - byte_offset,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def sequence_hashes(self, width: int) -> list[np.ndarray]:
        """Hash the n-gram starting at each word for every n up to ``width``, truncating at the end of its text."""
        word_hashes = self.hashes()
        remaining = self.remaining()
        by_length = [word_hashes]
        for step in range(1, width):
            by_length.append(
                np.where(
                    remaining > step,
                    combine_hashes(by_length[-1], np.roll(word_hashes, -step)),
                    by_length[-1],
                )
            )
        return by_length

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of each text's ``width``-word shingles. A shorter text with any words has one."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            sizes_to_offsets(counts),
            self.sequence_hashes(width)[-1][concat_ranges(self.offsets[:-1], counts)],
        )
