"""Brute-force reference implementations used to verify the corpus operators."""

import re
from itertools import combinations

from tests.llm.samples import Texts


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpunctuated_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(tokens: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def remove_repeated_ngrams(texts: Texts, window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(tokens, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
    return deduplicated


def find_benchmark_matches(
    text: str | None, items: list[tuple], window: int = 13
) -> tuple[list[int], list[int]]:
    """Return the positions of matched words and the IDs of the benchmark items that match them."""
    tokens = unpunctuated_words(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in items:
        length = min(len(unpunctuated_words(item_text)), window)
        item_ngrams = set(ngrams(unpunctuated_words(item_text), length))
        for start, ngram in enumerate(ngrams(tokens, length) if length else []):
            if ngram in item_ngrams:
                positions.update(range(start, start + length))
                item_ids.add(item_id)
    return sorted(positions), sorted(item_ids - {None})


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lower(text))
    return set(ngrams(tokens, min(len(tokens), 5))) if tokens else set()


def smallest_reachable(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts: Texts, min_percent: int) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    return smallest_reachable(
        list(shingle_sets),
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
