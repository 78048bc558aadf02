"""License detection using a single word-level suffix automaton built from all templates.

One pass through the automaton gives the longest template match ending at each word of a text. Long matches are
chained in template order, allowing gaps for names, years and edits. A chain that covers enough of a template is
reported as a notice of that license. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.corpus import Columns, select_id_and_text, map_blocks
from meterhouse.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from meterhouse.llm.suffix_automaton import SuffixAutomaton
from meterhouse.llm.words import UNPUNCTUATED, index_in, split_words

# The automaton is broadcast to every task and uses up to 1 KB per template word.
MAX_TEMPLATE_WORDS = 250_000

_SCHEMA = """
    doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>, score double
"""


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches into a license notice.

    Matches must have at least `min_match` words, be at most `max_gap` words apart, and together cover `min_coverage`
    of a template. Templates with fewer than `exact_below` words are too short for fuzzy matching and must match exactly.
    """

    min_match: int = 3
    max_gap: int = 25
    min_coverage: float = 0.5
    exact_below: int = 12


class _MatchChain(NamedTuple):
    start: int
    end: int
    template_end: int
    covered: int


class _NoticeMatch(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, license name `mentions`, `notices` and highest coverage as `score`.

    Text is split on non-alphanumeric ASCII characters and A-Z is lowercased. Positions are zero-based word offsets.
    When notices overlap, the one with the highest product of matched words and coverage is kept, with ties broken by label.

    Null or empty text has no words and scores 0. Long text is not truncated. Rows are scanned independently, so null
    ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(templates, names, chaining)
    )
    return map_blocks(
        select_id_and_text(docs), lambda block: scanner.value.scan(block), _SCHEMA
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        names: Mapping[str, str],
        chaining: ChainingConfig,
    ):
        words = split_words(
            pa.array([*(text for _, text in templates), *names], pa.string()),
            UNPUNCTUATED,
        )
        if len(words.values) > MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"Templates and names need a word each, and may have {MAX_TEMPLATE_WORDS} in all."
            )
        sequences = [
            part.tolist()
            for part in np.split(words.encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._vocabulary = words.encoded.dictionary
        self._chaining = chaining
        self._automaton = SuffixAutomaton(sequences)
        self._names = list(zip(names.values(), sequences[len(templates) :]))
        encoded_templates = [
            (label, tokens) for (label, _), tokens in zip(templates, sequences)
        ]
        self._short = [
            template
            for template in encoded_templates
            if len(template[1]) < chaining.exact_below
        ]
        self._long = {
            i: template
            for i, template in enumerate(encoded_templates)
            if template not in self._short
        }

    def scan(self, block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"], UNPUNCTUATED)
        tokens = index_in(words.values, self._vocabulary)
        in_vocab_idx = np.flatnonzero(tokens >= 0)
        rows = words.rows[in_vocab_idx]
        ends = words.positions[in_vocab_idx] + 1
        states, lengths = self._statistics(
            tokens[in_vocab_idx], (np.diff(in_vocab_idx, prepend=-1) > 1) | (ends == 1)
        )

        def find_exact_matches(
            phrases: list[tuple[str, list[int]]],
        ) -> Iterator[tuple[int, _NoticeMatch]]:
            for label, phrase in phrases:
                for i in self._automaton.endings(phrase, states, lengths):
                    yield rows[i], _NoticeMatch(
                        label,
                        int(ends[i]) - len(phrase),
                        int(ends[i]),
                        1.0,
                        len(phrase),
                    )

        mentions = defaultdict(list)
        candidates = defaultdict(list)
        matches = defaultdict(list)
        for row, mention in find_exact_matches(self._names):
            mentions[row].append((mention.label, mention.start))
        for row, notice in find_exact_matches(self._short):
            candidates[row].append(notice)
        is_maximal = np.diff(lengths, append=0) != 1
        for i in np.flatnonzero(is_maximal & (lengths >= self._chaining.min_match)):
            matches[rows[i]].append((int(ends[i]), int(lengths[i]), states[i]))
        for row, row_matches in matches.items():
            candidates[row] += self._chained(row_matches)

        notices = [_resolve_overlaps(candidates[row]) for row in range(len(block))]
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "mentions": [
                sorted(mentions[row], key=itemgetter(1)) for row in range(len(block))
            ],
            "notices": [
                [notice[:4] for notice in row_notices] for row_notices in notices
            ],
            "score": [
                max((notice.coverage for notice in row_notices), default=0.0)
                for row_notices in notices
            ],
        }

    def _statistics(
        self, tokens: np.ndarray, follows_break: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics, resetting the automaton at each new text and each out-of-vocabulary gap."""
        breaks = np.flatnonzero(follows_break)
        states, lengths = self._automaton.matching_statistics(
            np.insert(tokens.astype(object), breaks, None)
        )
        token_positions = np.arange(len(tokens)) + np.cumsum(follows_break)
        return states[token_positions], lengths[token_positions]

    def _chained(self, matches: list[tuple[int, int, int]]) -> Iterator[_NoticeMatch]:
        matches_by_template = defaultdict(list)
        for end, length, state in matches:
            for template_id, template_end in self._automaton.places(state):
                if template_id in self._long:
                    matches_by_template[template_id].append(
                        _MatchChain(end - length, end, template_end, length)
                    )
        for template_id, template_matches in matches_by_template.items():
            label, tokens = self._long[template_id]
            for chain in _find_best_chains(template_matches, self._chaining.max_gap):
                if chain.covered >= self._chaining.min_coverage * len(tokens):
                    yield _NoticeMatch(
                        label,
                        chain.start,
                        chain.end,
                        chain.covered / len(tokens),
                        chain.covered,
                    )


def _resolve_overlaps(notices: list[_NoticeMatch]) -> list[_NoticeMatch]:
    selected = []
    is_covered = np.zeros(max((notice.end for notice in notices), default=0), bool)
    for notice in sorted(
        notices, key=lambda notice: (-notice.covered * notice.coverage, notice)
    ):
        if is_covered[notice.start : notice.end].mean() < 0.5:
            selected.append(notice)
            is_covered[notice.start : notice.end] = True
    return sorted(selected, key=attrgetter("start"))


def _find_best_chains(
    matches: list[_MatchChain], max_gap: int
) -> Iterator[_MatchChain]:
    """For each match in text order, yield the chain ending at that match with the highest template coverage."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = match
        for previous in takewhile(
            lambda chain: chain.end >= match.start - max_gap, reversed(chains)
        ):
            template_step = match.template_end - previous.template_end
            gain = min(match.covered, match.end - previous.end, template_step)
            if (
                gain > 0
                and template_step - match.covered <= max_gap
                and previous.covered + gain > best.covered
            ):
                best = match._replace(
                    start=previous.start, covered=previous.covered + gain
                )
        chains.append(best)
        yield best
