"""NumPy utilities for processing a batch of texts as bytes, words and spans within a single task."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: long, end: long>>"

_CACHE_BLOCK_SIZE = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PACKED_HEADER = struct.Struct("<3sq")
_ZSTD = pa.Codec("zstd", 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values in place."""
    for start in range(0, len(values), _CACHE_BLOCK_SIZE):
        block = values[start : start + _CACHE_BLOCK_SIZE]
        block ^= block >> 30
        block *= MIX_MULTIPLIERS[0]
        block ^= block >> 27
        block *= MIX_MULTIPLIERS[1]
        block ^= block >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    hashes = left * GOLDEN_RATIO_64
    hashes += right
    return mix64(hashes)


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(bounds_of(values)[bounds])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def build_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_binary_array(bounds: np.ndarray, data) -> pa.BinaryArray:
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def pack(values: np.ndarray) -> bytes:
    """Compress an array for a shuffle. Splitting it into byte planes helps small or sorted values compress."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.ravel()
    )
    return _PACKED_HEADER.pack(values.dtype.str.encode(), len(planes)) + _ZSTD.compress(
        planes, asbytes=True
    )


def unpack_array(packed: bytes) -> np.ndarray:
    dtype_code, size = _PACKED_HEADER.unpack_from(packed)
    dtype = np.dtype(dtype_code.decode())
    planes = np.frombuffer(
        _ZSTD.decompress(packed[_PACKED_HEADER.size :], size, asbytes=True), np.uint8
    )
    interleaved = np.empty(size, np.uint8)
    for byte_index, plane in enumerate(planes.reshape(dtype.itemsize, -1)):
        interleaved[byte_index :: dtype.itemsize] = plane
    return interleaved.view(dtype)


class HashGroups:
    """Hashes grouped by value.

    ``order`` holds the indices that sort the hashes, ``keys`` the distinct values, and ``firsts`` the start of
    each group in sorted order.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        # Sorting values is several times faster than argsort, so pack each index into the low bits of its hash.
        # The few hashes that differ only in those bits are reordered by a second sort.
        index_bits = len(hashes).bit_length()
        common_prefix_bits = (
            64 - int(hashes.min() ^ hashes.max() | 1).bit_length() if len(hashes) else 0
        )
        sort_keys = hashes << common_prefix_bits
        sort_keys &= ~np.uint64(0) << index_bits
        sort_keys |= np.arange(len(hashes), dtype=np.uint64)
        sort_keys.sort()
        sort_keys &= (1 << index_bits) - 1
        self.order = sort_keys.view(np.int64)
        hashes = hashes.take(self.order)
        if (hashes[1:] < hashes[:-1]).any():
            corrected_order = np.argsort(hashes, kind="stable")
            self.order = self.order[corrected_order]
            hashes = hashes[corrected_order]
        self.firsts = find_run_starts(hashes)
        self.keys, self.sizes = hashes.take(self.firsts), np.diff(
            self.firsts, append=len(hashes)
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter one value per group back to the original positions of that group's hashes."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = values.repeat(self.sizes)
        return result


class TextBuffer:
    """A contiguous UTF-8 buffer of texts, each terminated by a line feed. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        column = column.cast(pa.binary()).fill_null(b"")
        self.sizes = pc.binary_length(column).to_numpy().astype(np.int64)
        self.bounds = bounds_of(self.sizes + 1)
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:] - 1
        # Pad the buffer so an 8-byte read is safe at any offset.
        joined = b"\n".join([*column.to_pylist(), bytes(8)])
        self.buffer = joined.lower() if lower else joined
        self.data = np.frombuffer(self.buffer, np.uint8, self.bounds[-1])
        self.octets = np.ndarray(self.bounds[-1], "<u8", self.buffer, strides=1)

    def __len__(self) -> int:
        return len(self.sizes)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace (0x20 and 0x09-0x0D)."""
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        buffer = self.buffer
        return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        sizes = ends - starts
        hashes = combine_hashes(
            sizes.view(np.uint64),
            self.octets[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"),
        )
        medium_idx = np.flatnonzero(sizes > 8)
        hashes[medium_idx] = combine_hashes(
            hashes[medium_idx], self.octets[ends[medium_idx] - 8]
        )
        long_idx = medium_idx[sizes[medium_idx] > 16]
        hashes[long_idx] = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.slices(starts[long_idx], ends[long_idx])
            ),
            np.uint64,
        )
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given spans removed. Spans must be sorted and disjoint."""
        removed_bytes = segment_sums(
            ends - starts, np.searchsorted(starts, self.bounds)
        )
        remaining_slices = self.slices(
            np.sort(np.append(self.starts, ends)), np.sort(np.append(starts, self.ends))
        )
        return build_binary_array(
            bounds_of(self.sizes - removed_bytes), b"".join(remaining_slices)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted spans into one list per text, with byte offsets relative to the start of that text."""
        text_starts = self.starts[self.text_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return build_list_array(np.searchsorted(starts, self.bounds), spans)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of all words in a batch. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts), dtype=np.int32), self.counts)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every word n-gram that lies within a single text."""
        count = max(len(self.starts) - ngram_size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, ngram_size):
            hashes = combine_hashes(hashes, self.hashes[offset : offset + count])
        ngram_starts = np.flatnonzero(
            self.text_of[:count] == self.text_of[ngram_size - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]
