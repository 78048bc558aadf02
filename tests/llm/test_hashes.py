"""Tests for hashing, hash lookup and factorization, using sets and dictionaries as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm.hashes import HashIndex, factorize_hashes, hash_texts, hash_words
from meterhouse.llm.words import LOWER_CASE, UNPUNCTUATED, split_words
from tests.llm.samples import EDGE_CASE_TEXTS, random_text


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    words += [b"a" + b"\0" * length for length in range(45)]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(words[::-1])).tolist() == hashes[::-1]


@pytest.mark.parametrize(
    "spelling", [LOWER_CASE, UNPUNCTUATED], ids=["lower case", "unpunctuated"]
)
def test_hash_texts_matches_hash_words_on_tokenized_text(spelling):
    texts = pa.array(
        [
            "left out",
            *EDGE_CASE_TEXTS,
            random_text(1, 120_000),
            *EDGE_CASE_TEXTS,
            random_text(2, 60_000),
            None,
        ]
    ).slice(1)
    words = split_words(texts, spelling)
    hashes, lengths = hash_texts(texts, spelling, np.uint64(1))
    assert lengths.tolist() == (words.counts + 1).tolist()
    assert np.array_equal(
        hashes, np.insert(hash_words(words.values), words.bounds[1:], 1)
    )


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_lookup_and_factorization_resolve_slot_collisions(size):
    rng = np.random.default_rng(size)
    pool = np.append(
        np.array([2**64 - 1, 0, 1, 2], np.uint64),
        rng.integers(2**64, size=5000, dtype=np.uint64),
    )
    hashes = rng.choice(pool, size)
    indexed_hashes = pool[1:size:2]
    positions = {key: position for position, key in enumerate(indexed_hashes.tolist())}
    assert HashIndex(indexed_hashes).find(pool).tolist() == [
        positions.get(key, -1) for key in pool.tolist()
    ]
    codes, unique_indices, counts = factorize_hashes(hashes)
    assert (hashes[unique_indices][codes] == hashes).all()
    assert sorted(zip(hashes[unique_indices], counts)) == list(
        zip(*np.unique(hashes, return_counts=True))
    )
