"""Vectorized 64-bit hashing, lookup and grouping. Hashes are uniformly distributed, so their high bits index buckets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from meterhouse.llm.words import combine_hashes, lengths_to_offsets, text_bytes

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)
# Block sizes small enough for intermediate arrays to stay in the CPU cache between steps.
_CACHE_BLOCK_BYTES = 2**18
_CACHE_BLOCK_HASHES = 2**15


class HashIndex:
    """Index of distinct hashes, built once for repeated lookups."""

    def __init__(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        bits = max(len(hashes).bit_length() + 1, 12)
        self._shift = np.uint64(64 - bits)
        self._sorted = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        self._starts = lengths_to_offsets(
            np.bincount(self._slots(hashes), minlength=2**bits)
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's position in the array the index was built from, or -1 if not found."""
        starts = range(0, max(len(hashes), 1), _CACHE_BLOCK_HASHES)
        return np.concatenate(
            [
                self._find_some(hashes[start : start + _CACHE_BLOCK_HASHES])
                for start in starts
            ]
        )

    def _find_some(self, hashes: np.ndarray) -> np.ndarray:
        positions = self._starts.take(self._slots(hashes)).astype(np.int64)
        probed_hashes = self._sorted.take(positions)
        pending = np.flatnonzero(probed_hashes < hashes)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            probed_hashes[pending] = next_hashes = self._sorted.take(next_positions)
            pending = pending.compress(next_hashes < hashes.take(pending))
        return self._places.take(positions) | -(probed_hashes != hashes).view(np.int8)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word. Only words longer than 32 bytes fall back to a Python loop."""
    data, offsets = text_bytes(words)
    return _hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets))


def hash_texts(
    texts: pa.Array, translation_table: bytes, end_marker: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's word hashes followed by `end_marker`, and the number of entries per text.

    Hashes match `hash_words`, but are computed from the buffer without copying each word. Null text has no words.
    """
    data, offsets = text_bytes(texts)
    block_bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets[1:] // _CACHE_BLOCK_BYTES)) + 1),
        len(texts),
    ]
    view, hashes, counts = memoryview(data), [], []
    for block_start, block_end in pairwise(block_bounds):
        bounds = offsets[block_start : block_end + 1]
        buffer = b" 0 ".join(
            [b"", *(view[start:stop] for start, stop in pairwise(bounds.tolist())), b""]
        )
        # The word "0" is a placeholder for each end marker. Trim the leading separator to a single space.
        buffer = buffer[2:].translate(translation_table)
        in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = word_bounds[::2] + 1
        hashes.append(_hash_spans(buffer, starts, word_bounds[1::2] - word_bounds[::2]))
        counts.append(
            np.diff(
                np.searchsorted(starts, bounds - bounds[0] + 3 * np.arange(len(bounds)))
            )
        )
    hashes = np.concatenate(hashes)
    counts = np.concatenate(counts)
    hashes[np.cumsum(counts) - 1] = end_marker
    return hashes, counts


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an integer code for each hash, plus a representative index and a count for each distinct hash."""
    representatives = _find_representatives(hashes)
    counts = np.bincount(representatives)
    unique_indices = np.flatnonzero(counts > 0)
    codes = np.empty_like(counts)
    codes[unique_indices] = np.arange(len(unique_indices))
    return codes.take(representatives), unique_indices, counts.take(unique_indices)


def _find_representatives(hashes: np.ndarray) -> np.ndarray:
    """Map each element to a representative index shared by all elements with the same hash.

    Each bucket stores one of the indices that map to it. Elements colliding with another hash are rehashed and retried.
    """
    bits = len(hashes).bit_length() + 1
    buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
    hash_table = np.empty(2**bits, np.int32)
    hash_table[buckets] = np.arange(len(buckets), dtype=np.int32)
    representatives = hash_table.take(buckets).astype(np.int64)
    collisions = np.flatnonzero(hashes.take(representatives) != hashes)
    if len(collisions):
        representatives[collisions] = collisions.take(
            _find_representatives(combine_hashes(hashes.take(collisions), np.uint64(1)))
        )
    return representatives


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def update_hashes(
        hashes: np.ndarray, starts: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        chunks = uint64_view[starts] & _PREFIX_BYTE_MASKS.take(
            np.minimum(bytes_left, 8)
        )
        return combine_hashes(
            combine_hashes(hashes, chunks), bytes_left.view(np.uint64)
        )

    hashes = update_hashes(lengths.view(np.uint64), starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        bytes_left = lengths[pending] - offset
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, bytes_left
        )
        pending = pending.compress(bytes_left > 8)
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.array(
        [
            xxhash.xxh3_64_intdigest(data[start : start + length])
            for start, length in spans
        ],
        np.uint64,
    )
    return hashes
