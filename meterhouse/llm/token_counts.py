"""Compute exact token counts without materializing each document's token ids.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. The token count of each distinct
pre-token in the corpus is therefore computed once, joined to the per-document pre-token frequencies, and summed.
"""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.llm.corpus import (
    Columns,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
    flatten_lists,
)
from meterhouse.llm.tokenizing import (
    encode_strings,
    load_tokenizer,
    read_tokenizer_json,
)
from meterhouse.llm.weighted_sums import KeyOccurrences, weighted_sums
from meterhouse.llm.words import binary_array, lengths_to_offsets, text_bytes
from meterhouse.operators.lineage import MAX_BROADCAST_BYTES, stash

# Latin letters with an optional leading space form a single pre-token in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_pre_tokens` for each document.

    No special tokens are added; one that appears literally in the text counts as one token. Null or empty texts have
    zero counts, and long texts are not truncated. Invalid UTF-8 bytes count as the replacement character. Null and
    duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    definition = read_tokenizer_json(tokenizer_path)
    _validate_byte_level_tokenizer(json.loads(definition))
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )

    def find_pre_tokens(block: pa.RecordBatch) -> KeyOccurrences:
        return pre_tokens(block["text"], load_tokenizer(definition_bc.value))

    def count_pre_tokens(block: pa.RecordBatch) -> Columns:
        occurrences = find_pre_tokens(block)
        return {
            "key": occurrences.keys,
            "uses": np.bincount(occurrences.codes, minlength=len(occurrences.keys)),
        }

    def count_subwords(block: pa.RecordBatch) -> Columns:
        n_tokens = pc.list_value_length(
            encode_strings(load_tokenizer(definition_bc.value), block["key"])
        )
        return {"key": block["key"], "uses": block["uses"], "n_tokens": n_tokens}

    vocabulary = (
        map_blocks(docs, count_pre_tokens, "key string, uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )
    subword_counts = stash(
        map_blocks(vocabulary, count_subwords, "key string, uses long, n_tokens int")
    )
    sums = weighted_sums(
        docs,
        find_pre_tokens,
        subword_counts,
        ("n_bytes", "n_pre_tokens"),
        max_broadcast_bytes,
    )
    return sums.select(
        "doc_id",
        *[F.col(name).cast("long") for name in ("n_bytes", "n_tokens", "n_pre_tokens")],
    )


def pre_tokens(texts: pa.Array, tokenizer: Tokenizer) -> KeyOccurrences:
    """Split texts into pre-tokens at guaranteed boundaries, falling back to the tokenizer for the remaining splits."""
    data, text_starts = text_bytes(texts)
    is_boundary = np.append(_find_safe_boundaries(data), True)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = binary_array(data, boundaries).dictionary_encode()
    unique_chunks = chunks.dictionary.cast(pa.large_string())

    is_plain = pc.match_substring_regex(unique_chunks, _PLAIN_WORD_PATTERN).to_numpy(
        False
    )
    split_chunks = _pre_tokenize_chunks(
        unique_chunks.filter(~is_plain).to_pylist(), tokenizer
    )
    fallback_parts = pa.array(
        [part for chunk_parts in split_chunks for part in chunk_parts],
        pa.large_string(),
    )
    parts = pa.concat_arrays(
        [unique_chunks.filter(is_plain), fallback_parts]
    ).dictionary_encode()
    lengths = np.concatenate(
        [
            np.ones(is_plain.sum(), int),
            np.array([len(chunk_parts) for chunk_parts in split_chunks], int),
        ]
    )
    chunk_positions = (
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )
    codes_by_chunk = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), parts.indices
    )

    chunk_idx, codes = flatten_lists(
        codes_by_chunk.take(chunk_positions[chunks.indices.to_numpy()])
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_starts))
    )[chunk_idx]
    measures = {
        "n_bytes": np.diff(text_starts),
        "n_pre_tokens": np.bincount(rows, minlength=len(texts)),
    }
    return KeyOccurrences(parts.dictionary, rows, codes.to_numpy(), measures)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed pre-token starts: a space or newline after non-whitespace, or a period or comma after a letter."""
    padded = b"   " + data.tobytes()

    def match_bytes(values: bytes, lag: int = 0) -> np.ndarray:
        flags = padded.translate(bytes(code in values for code in range(256)))
        return np.frombuffer(flags, bool)[3 - lag : len(padded) - lag]

    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_space = (
        match_bytes(bytes(range(0x21)), 1)
        | match_bytes(b"\xc2", 2)
        | match_bytes(b"\xe1\xe2\xe3", 3)
    )
    return match_bytes(b" \n") & ~may_follow_space | match_bytes(b".,") & match_bytes(
        string.ascii_letters.encode(), 1
    )


def _pre_tokenize_chunks(chunks: list[str], tokenizer: Tokenizer) -> list[list[str]]:
    """Split each chunk into pre-tokens, returned as substrings of the chunk. A special token is a single pre-token."""
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    split_on_special_tokens = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    ).split
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def split(part: str) -> list[str]:
        return (
            [part]
            if part in special_tokens
            else [part[start:end] for _, (start, end) in pre_tokenize(part)]
        )

    return [
        [
            pre_token
            for part in split_on_special_tokens(chunk)
            for pre_token in split(part)
        ]
        for chunk in chunks
    ]


def _validate_byte_level_tokenizer(config: dict) -> None:
    """Raise ValueError if splitting at the boundaries above would change the tokenizer's token counts."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "Counting by pre-token needs a byte-level tokenizer without a normalizer or a prefix space."
        )
    for token in config.get("added_tokens", []):
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
        ):
            raise ValueError(
                f"The added token {token['content']!r} can span pre-tokens."
            )
