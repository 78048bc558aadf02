"""Load a pretrained tokenizer and encode texts, caching word encodings to minimize tokenizer calls."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterhouse.llm.words import PRESERVE_CASE, lengths_to_offsets, split_words

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Per-worker word cache limits: total size, and number of Arrow chunks before compaction.
_CACHE_MAX_BYTES = 16 * 2**20
_CACHE_MAX_CHUNKS = 64
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer's path under `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def read_tokenizer_json(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON definition. It is sent to the executors, so only the driver needs the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It defaults to one thread, since Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.LargeListArray:
    """Encode many short strings independently and return the token ids of each."""
    strings = strings.cast(pa.large_string()).to_numpy(False).tolist()
    ids = [np.zeros(0, np.uint32)]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(strings), _WORDS_PER_CALL):
        batch = strings[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


class TextEncoder:
    """Caching encoder that produces the same token ids as running the tokenizer on whole texts.

    If the tokenizer drops whitespace, encoding a text is equivalent to encoding its words, so each distinct word is
    encoded once and cached. When the cache exceeds `memo_bytes`, the least frequently used words are evicted and
    re-encoded on their next occurrence. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int = _CACHE_MAX_BYTES):
        self._tokenizer = tokenizer
        self._memo_bytes = memo_bytes
        self._memo = self._entries(pa.array([], pa.large_binary()))
        self._reuses = np.zeros(0, np.uint32)
        probe = " It's  a\tprobe,\n\n 12 .\r\n"
        per_word_ids = (
            encode_strings(tokenizer, pa.array(probe.split())).flatten().to_pylist()
        )
        self._drops_white_space = (
            per_word_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the end of the last."""
        if self._drops_white_space:
            words = split_words(texts, PRESERVE_CASE)
            ids = self._ids_of(words.encoded.dictionary).take(words.encoded.indices)
            bounds = words.bounds
        else:
            ids = encode_strings(self._tokenizer, texts.fill_null(""))
            bounds = np.arange(len(texts) + 1)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[bounds]

    def _ids_of(self, unique_words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word, encoding and caching any cache misses.

        Only matching entries are copied: `filter` works chunk by chunk, whereas `take` would concatenate the chunks.
        """
        positions = pc.index_in(self._memo["word"], unique_words)
        is_hit = positions.is_valid()
        hit_positions = positions.drop_null().to_numpy()
        miss_positions = np.delete(np.arange(len(unique_words)), hit_positions)
        new_entries = self._entries(unique_words.take(miss_positions))
        ids = pa.concat_arrays(
            [*self._memo["ids"].filter(is_hit).chunks, *new_entries["ids"].chunks]
        )
        self._reuses += is_hit.to_numpy()
        self._remember(new_entries)
        return ids.take(np.argsort(np.concatenate([hit_positions, miss_positions])))

    def _entries(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "ids": encode_strings(self._tokenizer, words)})

    def _remember(self, new_entries: pa.Table) -> None:
        """Add entries to the cache, evicting down to half its capacity when it overflows.

        Hit counts are reduced by those of the evicted words, so stale entries eventually age out too.
        """
        self._memo, self._reuses = pa.concat_tables([self._memo, new_entries]), np.pad(
            self._reuses, (0, len(new_entries))
        )
        if self._memo.nbytes > self._memo_bytes:
            while len(self._memo) and self._memo.nbytes > self._memo_bytes // 2:
                self._reuses -= self._reuses.min()
                keep_mask = self._reuses > 0
                self._memo, self._reuses = (
                    self._memo.filter(keep_mask),
                    self._reuses[keep_mask],
                )
        if self._memo["word"].num_chunks > _CACHE_MAX_CHUNKS:
            self._memo = self._memo.combine_chunks()
        # Release memory explicitly: Arrow's allocator retains freed pages, and workers are reused in later stages.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return this worker's encoder, whose word cache persists across tasks."""
    return TextEncoder(load_tokenizer(definition))
