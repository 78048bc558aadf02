"""What the search for near duplicates knows of a text's set of shingles, and the exact comparison of two sets."""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from meterhouse.llm.corpus import Columns
from meterhouse.llm.words import (
    LOWER_CASE,
    combine_hashes,
    lengths_to_offsets,
    rolling_hashes,
    split_words,
)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, half_keys array<long>, parities binary"

# Sets with more shingles than this have more parity bit collisions, which loosens the bound but keeps it valid.
_MAX_PARITY_BITS = 2**18


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding (Andoni and Indyk, 2006): each pair of `half_keys` forms the key of one hash table.

    By default, 80 minhashes produce 190 tables with 8 minhashes per key. Independent bands would need 1,520.
    """

    half_keys: int = 20
    minhashes_per_half: int = 4

    @property
    def tables(self) -> int:
        return comb(self.half_keys, 2)

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative rate at this Jaccard similarity: the probability of sharing at most one half key."""
        p_match = similarity**self.minhashes_per_half
        return (1 - p_match) ** self.half_keys + self.half_keys * p_match * (
            1 - p_match
        ) ** (self.half_keys - 1)

    @classmethod
    def finding(cls, similarity: float, max_miss_rate: float) -> "Banding":
        """Return the banding with the fewest half keys whose miss rate at `similarity` is at most `max_miss_rate`."""
        if not (0 < similarity <= 1 and max_miss_rate > 0):
            raise ValueError(
                "The similarity must lie above 0 and up to 1, and the chance of a miss above 0."
            )
        banding = cls(half_keys=2)
        while banding.miss_chance(similarity) > max_miss_rate:
            banding = cls(banding.half_keys + 1)
        return banding


def compute_signatures(
    block: pa.RecordBatch, shingle_words: int, banding: Banding
) -> Columns:
    """Compute each text's distinct shingle count, a `digest` of its shingle set, its `half_keys` and its `parities`.

    A parity bit is set if an odd number of shingles hash to it. The Hamming distance between parities is a lower bound
    on the symmetric difference size, which prunes most pairs without reading their texts. Empty sets have no half keys.
    """
    words = split_words(block["text"], LOWER_CASE)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words)
    shingle_sets = [
        (
            _sorted_unique(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else rolling_hashes(hashes[start:end], end - start)
        )
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    sizes = np.array([len(doc_shingles) for doc_shingles in shingle_sets])
    half_keys = _compute_half_keys(
        np.concatenate(shingle_sets), lengths_to_offsets(sizes[sizes > 0])[:-1], banding
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(doc_shingles.tobytes())
            for doc_shingles in shingle_sets
        ],
        "half_keys": pa.LargeListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * banding.half_keys), half_keys.ravel()
        ),
        "parities": [
            _compute_parity_bits(doc_shingles) for doc_shingles in shingle_sets
        ],
    }


class ParitySketch:
    """A set's size and parity bits. XOR-folding halves the width, so sketches of different widths can be compared."""

    __slots__ = ("_folded", "size", "width")

    def __init__(self, size: int, parities: bytes):
        self.size, self.width = size, 8 * len(parities)
        self._folded = {self.width: int.from_bytes(parities, "little")}

    def may_resemble(self, other: "ParitySketch", min_percent: int) -> bool:
        """Return False only if the Jaccard similarity is guaranteed to be below `min_percent` percent."""
        if (
            100 * self.size < min_percent * other.size
            or 100 * other.size < min_percent * self.size
        ):
            return False
        width = min(self.width, other.width)
        hamming_distance = (self._bits(width) ^ other._bits(width)).bit_count()
        return (100 + min_percent) * hamming_distance <= (100 - min_percent) * (
            self.size + other.size
        )

    def _bits(self, width: int) -> int:
        if width not in self._folded:
            wider_bits = self._bits(2 * width)
            self._folded[width] = (wider_bits >> width) ^ (
                wider_bits & ((1 << width) - 1)
            )
        return self._folded[width]


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingles as word tuples, not hashes. A non-blank text shorter than a shingle counts as one."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))))


def are_similar(left: set, right: set, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least `min_percent` percent."""
    intersection_size = len(left & right)
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _compute_half_keys(
    shingles: np.ndarray, set_starts: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of half keys per set. Each minhash permutes the shingle hashes with its own odd multiplier."""
    keys = np.zeros((len(set_starts), banding.half_keys), np.uint64)
    for half in range(banding.half_keys):
        for row in range(banding.minhashes_per_half):
            multiplier = np.uint64(
                xxhash.xxh3_64_intdigest(f"{half}/{row}".encode()) | 1
            )
            keys[:, half] = combine_hashes(
                keys[:, half], np.minimum.reduceat(shingles * multiplier, set_starts)
            )
    return keys.view(np.int64)


def _compute_parity_bits(shingles: np.ndarray) -> bytes:
    width = min(max(1 << (2 * len(shingles)).bit_length(), 64), _MAX_PARITY_BITS)
    counts = np.bincount(
        (shingles & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(counts & 1, bitorder="little").tobytes()
