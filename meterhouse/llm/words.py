"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches a word delimited by ASCII whitespace, for use with Spark's built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


PRESERVE_CASE = _build_translation_table(string.whitespace.encode(), lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace.encode(), lower_case=True)
UNPUNCTUATED = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    byte_starts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.values)) - self.bounds[self.rows]

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The dictionary-encoded words."""
        return self.values.dictionary_encode()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = [
            xxhash.xxh3_64_intdigest(word, seed)
            for word in self.encoded.dictionary.to_numpy(False)
        ]
        return np.array(vocab_hashes, np.uint64)[self.encoded.indices.to_numpy()]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each span with single spaces."""
        spans = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths),
            self.values.take(concat_ranges(starts, lengths)),
        )
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Normalize texts with one of the translation tables above and split them into words. Nulls yield no words."""
    data, text_starts = text_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != _SPACE
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    values = binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    return WordBatch(values, starts, np.searchsorted(starts, text_starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    mixed = (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` hashes by repeatedly doubling the window width."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def index_in(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
