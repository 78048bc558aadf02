"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the tokens immediately before the one being predicted. Its parent is the same context without
the oldest token, and the root is the empty context. A context is retained if it meets a minimum count and predicts
the next token better than its parent. Each token is scored using the longest retained suffix of its history.

    P(token | root)    = (count + 1/2) / (tokens + (distinct tokens + 1) / 2)
    P(token | context) = (max(count - 1, 0) + distinct successors * P(token | parent)) / successors

The number of contexts is unbounded. Contexts too frequent for a single task form the trunk: its structure is sent to
every task, while its next-token distributions stay in a table keyed by token. Every other context belongs to a branch,
a subtree attached to a trunk node (its anchor). Branches are hash-partitioned into buckets by their shortest context,
then fitted, stored and queried per bucket. The trunk/branch split does not affect results. Tokens and contexts are
identified by 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.corpus import (
    BLOCK_BYTES,
    Columns,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
    flatten_lists,
)
from meterhouse.llm.hashes import HashIndex, factorize_hashes, hash_texts
from meterhouse.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Tables,
    partition_table,
    partition_table_lazily,
    coalesce_tables,
    map_buckets,
)
from meterhouse.llm.weighted_sums import (
    KeyOccurrences,
    weighted_sums,
    build_broadcast_filter,
)
from meterhouse.llm.words import (
    LOWER_CASE,
    combine_hashes,
    index_in,
    lengths_to_offsets,
)
from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import (
    MAX_BROADCAST_BYTES,
    checkpoint_and_release,
    stash,
)

# End-of-text token, also used as the context of a text's first word.
_END_TOKEN = np.uint64(1)
# Padding for histories that have run out of tokens.
_NO_TOKEN = np.uint64(0)
_ROOT_KEY = 0

# Table kinds, in the order a bucket receives them.
_CONTEXTS, _GAINS, _ANCHORS, _INHERITED, _HISTORIES, _SUMS, _TALLIES = range(7)
# Histories are shuffled in this many sequential parts, so only one part is on disk at a time.
_PARTS = 2
# There are far fewer per-document or per-token sums than histories, so they use fewer buckets and larger packed blocks.
_BUCKETS_PER_SUM = 4
# Fitting needs several times the memory of the histories, so each bucket's branches are fitted in batches.
_BATCHES_PER_BUCKET = 8


@dataclass(frozen=True)
class TrunkNodes:
    """Trunk nodes in topological order (root at index 0), with their total and distinct successor counts."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None
    retained: np.ndarray | None = None


@dataclass(frozen=True)
class Branches:
    """Retained contexts outside the trunk, stored as packed blocks (`parcels`) across `n_buckets` buckets.

    `size` is the number of contexts, and `anchors` holds the trunk nodes they attach to. Frequent tokens are encoded
    by their index in `codebook`, and all others by their hash.
    """

    parcels: DataFrame
    max_depth: int
    n_buckets: int
    codebook: Broadcast
    anchors: np.ndarray
    size: int


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. `successors` holds the counts of each `token` by the deepest trunk node it `follows`."""

    nodes: TrunkNodes
    successors: DataFrame
    branches: Branches

    @property
    def n_retained(self) -> int:
        return int(self.nodes.retained.sum()) + self.branches.size

    @property
    def train_tokens(self) -> int:
        return int(self.nodes.totals[0])


class _TokenBatch(NamedTuple):
    """Concatenated token hashes and per-text lengths. With wraparound indexing, an end token precedes every text."""

    hashes: np.ndarray
    lengths: np.ndarray


class _SuccessorCounts(NamedTuple):
    """Counts per (token, node) pair. `above` is the index of the same token's entry at the parent node."""

    tokens: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    above: np.ndarray


class _Codebook:
    """Dictionary-encodes frequent tokens as small integers, most frequent first. Other tokens keep their hash."""

    def __init__(self, frequent_tokens: np.ndarray) -> None:
        self._tokens = np.append(
            [_NO_TOKEN, _END_TOKEN], frequent_tokens[frequent_tokens > _END_TOKEN]
        )
        self._index = HashIndex(self._tokens)

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        indices = self._index.find(tokens)
        codes = indices.astype(np.uint64)
        missing = np.flatnonzero(indices < 0)
        codes[missing] = tokens[missing]
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.where(
            codes < len(self._tokens),
            self._tokens.take(codes.view(np.int64), mode="clip"),
            codes,
        )


class _FloatLookup:
    """Lookup table from a key (the first field) to floats (the remaining fields). Missing keys return zeros."""

    def __init__(self, table: np.ndarray) -> None:
        _, unique_idx, _ = factorize_hashes(table[0])
        self.index = HashIndex(table[0, unique_idx])
        self._fields = np.pad(
            table[1:].view(np.float64).take(unique_idx, axis=1), ((0, 0), (0, 1))
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.at(self.index.find(keys))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._fields.take(indices, axis=1)


class _BranchLevel(NamedTuple):
    """Contexts at one depth below the trunk, with the gains of tokens that follow them more than once."""

    keys: np.ndarray
    parents: np.ndarray
    anchors: np.ndarray
    escapes: np.ndarray
    retained: np.ndarray
    gain_nodes: np.ndarray
    gain_keys: np.ndarray
    gains: np.ndarray


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 0.0,
    min_count: int = 5,
    min_divergence: float = 0.02,
    bucket_bytes: int = BLOCK_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> SuffixTree:
    """Fit a suffix tree on all tokens of every document: its words, with A-Z lowercased, plus one end token.

    Every context of up to `max_depth` tokens is tested if it occurs at least `min_count` times and accounts for at
    least `min_share` of all tokens. It is retained, along with all its suffixes, if its distribution diverges from
    its parent's by at least `min_divergence` nats. Each bucket receives the tokens of about `bucket_bytes` of text;
    neither `bucket_bytes` nor `max_broadcast_bytes` affects the model. Nulls, empty texts and duplicate ids are
    handled as in `score_texts`. A model fitted on empty input assigns every text a log probability of 0.
    """
    docs = deduplicate_by_id(select_id_and_text(docs)).select("text")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = text_bytes // bucket_bytes + 1
    nodes = _find_frequent_contexts(docs, max_depth, 2 / n_buckets)
    successors = stash(
        _count_successors(docs, nodes, n_buckets // _BUCKETS_PER_SUM + 1)
    )

    totals, n_distinct = _sum_by_node(
        successors, nodes, lambda found: found.counts, lambda found: found.counts > 0
    )
    nodes = replace(nodes, totals=totals, kinds=n_distinct)
    (divergences,) = _sum_by_node(
        successors, nodes, lambda found: _divergence_terms(found, nodes)
    )

    min_support = max(min_count, min_share * totals[0], 2)
    branches = _fit_branches(
        docs,
        nodes,
        successors,
        max_depth,
        min_support,
        min_divergence,
        n_buckets,
        max_broadcast_bytes,
    )
    retained = (totals >= min_support) & (divergences >= min_divergence * totals)
    retained[0] = retained[branches.anchors] = True
    for depth in range(max_depth, 1, -1):
        retained[nodes.parents[retained & (nodes.depths == depth)]] = True
    return SuffixTree(replace(nodes, retained=retained), successors, branches)


def score_texts(
    docs: DataFrame, model: SuffixTree, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and log10 probabilities.

    `base_score` scores the whole text with the root alone, and `score` with the full tree; `mean_depth` is the mean
    context length. A null or empty text counts as one end token. Null and duplicate ids are handled by
    `deduplicate_by_id`. Identical texts get the same score, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    nodes = model.nodes
    schema = "key long, uses long, n_known byte, root_gain double, context_gain float"
    gains = map_blocks(
        model.successors,
        lambda block: _compute_gains(_roll_up_counts(block, nodes), nodes),
        schema,
    )
    sums = weighted_sums(
        docs,
        lambda block: _build_trunk_lookups(block, nodes),
        gains,
        ("n_tokens", "escapes", "depths"),
        max_broadcast_bytes,
    )
    sums = sums.join(_score_branches(docs, nodes, model.branches), "doc_id", "left")
    sums = sums.fillna(0, ["branch_score", "branch_depths"])
    unseen_log_prob = float(
        np.log10(0.5 / (nodes.totals[0] + 0.5 * (nodes.kinds[0] + 1)))
    )
    base_score = F.col("n_tokens") * unseen_log_prob + F.col("root_gain")
    return sums.select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        base_score.alias("base_score"),
        (
            base_score
            + F.col("escapes")
            + F.col("context_gain")
            + F.col("branch_score")
        ).alias("score"),
        F.expr("(depths + branch_depths) / n_tokens AS mean_depth"),
    )


def _tokens(block: pa.RecordBatch) -> _TokenBatch:
    return _TokenBatch(*hash_texts(block["text"], LOWER_CASE, _END_TOKEN))


def _depth_one_context_keys(tokens: _TokenBatch) -> np.ndarray:
    """Return the key of each token's depth-1 context."""
    return combine_hashes(np.uint64(_ROOT_KEY), np.roll(tokens.hashes, 1))


def _descend(
    tokens: _TokenBatch, max_depth: int, look_up: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the token positions and context ids that `look_up` matches. An id of -1 ends a path."""
    positions = np.arange(len(tokens.hashes))
    keys = _depth_one_context_keys(tokens)
    for depth in range(1, max_depth + 1):
        context_ids = look_up(keys)
        matched = np.flatnonzero(context_ids >= 0)
        positions = positions[matched]
        keys = keys[matched]
        yield positions, context_ids[matched]
        has_history = tokens.hashes[positions - depth] != _END_TOKEN
        positions = positions[has_history]
        keys = combine_hashes(keys[has_history], tokens.hashes[positions - depth - 1])


def _find_frequent_contexts(
    docs: DataFrame, max_depth: int, min_share: float
) -> TrunkNodes:
    """Find a superset of the contexts that reach `min_share` in one pass, with at most 2 / `min_share` per depth.

    Each block emits the contexts that reach half of `min_share` locally. A context is therefore undercounted by less
    than half of `min_share`, so filtering the aggregated counts at the other half gives no false negatives.
    """

    def count_candidates(block: pa.RecordBatch) -> Columns:
        tokens = _tokens(block)

        def index_frequent_keys(keys: np.ndarray) -> np.ndarray:
            unique_keys, counts = np.unique(keys, return_counts=True)
            return HashIndex(
                unique_keys[counts >= min_share / 2 * len(tokens.hashes)]
            ).find(keys)

        contexts = np.full(len(tokens.hashes), _ROOT_KEY, np.uint64)
        levels = [([0], [_ROOT_KEY], [_ROOT_KEY], [len(contexts)])]
        for depth, (positions, context_ids) in enumerate(
            _descend(tokens, max_depth, index_frequent_keys), 1
        ):
            counts = np.bincount(context_ids)
            unique_idx = np.zeros(len(counts), int)
            unique_idx[context_ids] = positions
            parents = contexts[unique_idx].view(np.int64)
            contexts[positions] = combine_hashes(
                contexts[positions], tokens.hashes[positions - depth]
            )
            levels.append(
                (
                    np.full(len(counts), depth),
                    contexts[unique_idx].view(np.int64),
                    parents,
                    counts,
                )
            )
        return dict(
            zip(("depth", "key", "parent", "n"), map(np.concatenate, zip(*levels)))
        )

    candidates = map_blocks(
        docs, count_candidates, "depth int, key long, parent long, n long"
    )
    candidates = stash(
        candidates.groupBy("depth", "key", "parent").agg(F.sum("n").alias("n"))
    )
    total_tokens = candidates.filter("depth = 0").agg(F.sum("n")).first()[0] or 0
    frequent = candidates.filter(
        (F.col("depth") > 0) & (F.col("n") >= min_share / 2 * total_tokens)
    ).drop("n")
    depths, keys, parents = np.array(
        [(0, _ROOT_KEY, _ROOT_KEY), *sorted(frequent.collect())], np.int64
    ).T.copy()
    return TrunkNodes(keys.view(np.uint64), index_in(parents, keys), depths)


def _find_deepest_nodes(tokens: _TokenBatch, nodes: TrunkNodes) -> np.ndarray:
    """Return the node id of each token's longest context in the trunk."""
    deepest = np.zeros(len(tokens.hashes), np.int64)
    for positions, node_ids in _descend(
        tokens, nodes.depths.max(), HashIndex(nodes.keys).find
    ):
        deepest[positions] = node_ids
    return deepest


def _count_successors(docs: DataFrame, nodes: TrunkNodes, n_buckets: int) -> DataFrame:
    """Return one row per token with its counts by node. Even a very frequent token has at most one entry per node."""

    def count_block(block: pa.RecordBatch) -> Columns:
        tokens = _tokens(block)
        deepest = _find_deepest_nodes(tokens, nodes)
        _, unique_idx, counts = factorize_hashes(
            combine_hashes(nodes.keys[deepest], tokens.hashes)
        )
        table = _table(tokens.hashes[unique_idx], deepest[unique_idx], counts)
        return partition_table(_TALLIES, table, _bucket_ids(table[0], n_buckets))

    def aggregate_counts(_: int, tables: Tables) -> Iterator[Columns]:
        partial_counts = []
        for _, table in tables:
            partial_counts.append(table)
            if (
                sum(partial.shape[1] for partial in partial_counts)
                > 2 * partial_counts[0].shape[1]
            ):
                partial_counts = [_merge_counts(partial_counts, nodes)]
        merged = _merge_counts(partial_counts, nodes).view(np.int64)
        tokens, node_ids, counts = merged.take(np.argsort(merged[0]), axis=1)
        tokens, lengths = np.unique(tokens, return_counts=True)
        node_counts = pa.StructArray.from_arrays(
            [node_ids.astype(np.int32), counts], ["node", "n"]
        )
        yield {
            "token": tokens,
            "follows": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), node_counts
            ),
        }

    schema = "token long, follows array<struct<node: int, n: long>>"
    return map_buckets(
        map_blocks(docs, count_block, PACKED_BLOCK_SCHEMA), aggregate_counts, schema
    )


def _merge_counts(tallies: list[np.ndarray], nodes: TrunkNodes) -> np.ndarray:
    """Merge (token, node, count) tables, summing the counts for each (token, node) pair."""
    tokens, node_ids, counts = np.hstack(tallies)
    group_ids, unique_idx, _ = factorize_hashes(
        combine_hashes(nodes.keys[node_ids.view(np.int64)], tokens)
    )
    return _table(
        tokens[unique_idx],
        node_ids[unique_idx],
        np.bincount(group_ids, counts).astype(np.int64),
    )


def _roll_up_counts(block: pa.RecordBatch, nodes: TrunkNodes) -> _SuccessorCounts:
    """Roll up each token's counts from its deepest contexts to all their suffixes."""
    rows, node_counts = flatten_lists(block["follows"])
    node_ids = node_counts.field("node").to_numpy()
    counts = node_counts.field("n").to_numpy()
    pairs, weights = [], []
    while len(rows):
        pairs.append(rows << 32 | node_ids)
        weights.append(counts)
        rows = rows[node_ids > 0]
        counts = counts[node_ids > 0]
        node_ids = nodes.parents[node_ids[node_ids > 0]]
    pairs, pair_ids = np.unique(np.concatenate(pairs), return_inverse=True)
    rows, node_ids = pairs >> 32, pairs & 0xFFFFFFFF
    tokens = block["token"].to_numpy().view(np.uint64)[rows]
    parent_pair_ids = np.searchsorted(pairs, rows << 32 | nodes.parents[node_ids])
    return _SuccessorCounts(
        tokens,
        node_ids,
        np.bincount(pair_ids, np.concatenate(weights)),
        parent_pair_ids,
    )


def _sum_by_node(
    successors: DataFrame,
    nodes: TrunkNodes,
    *terms: Callable[[_SuccessorCounts], np.ndarray]
) -> np.ndarray:
    """Sum each term over each node's successors, returning an array of shape (terms, nodes)."""

    def compute_partial_sums(block: pa.RecordBatch) -> Columns:
        rolled_up = _roll_up_counts(block, nodes)
        sums = np.array(
            [
                np.bincount(rolled_up.nodes, term(rolled_up), len(nodes.keys))
                for term in terms
            ]
        )
        return {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}

    cells = (
        map_blocks(successors, compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros((len(terms), len(nodes.keys)))
    result.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return result


def _smoothing_terms(
    counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a token's discounted probability in a context and the backoff weight for its parent probability."""
    return np.maximum(counts - 1, 0) / np.maximum(totals, 1), np.maximum(
        kinds, 1
    ) / np.maximum(totals, 1)


def _smoothed_probabilities(
    found: _SuccessorCounts, nodes: TrunkNodes, left_out: int = 0
) -> np.ndarray:
    """Return each entry's smoothed probability, with `left_out` of its occurrences held out."""
    counts = found.counts - left_out
    totals = nodes.totals[found.nodes] - left_out
    n_distinct = nodes.kinds[found.nodes] - (counts == 0)
    result = (counts + 0.5) / (totals + 0.5 * (n_distinct + 1))
    discounted, escape = _smoothing_terms(counts, totals, n_distinct)
    depths = nodes.depths[found.nodes]
    for depth in range(1, depths.max() + 1):
        level = np.flatnonzero(depths == depth)
        result[level] = discounted[level] + escape[level] * result[found.above[level]]
    return result


def _divergence_terms(found: _SuccessorCounts, nodes: TrunkNodes) -> np.ndarray:
    """Return the terms of the Kullback-Leibler divergence from the parent, scaled by the node's successor count.

    Uses leave-one-out estimates. Otherwise a context would appear to diverge simply because it has seen only part
    of a large vocabulary.
    """
    probabilities = _smoothed_probabilities(found, nodes, left_out=1)
    return found.counts * np.log(probabilities / probabilities[found.above])


def _compute_gains(found: _SuccessorCounts, nodes: TrunkNodes) -> Columns:
    """Compute the log10 probability each token gains from having been observed in a retained context.

    A token's score is the unseen-token score plus its gain at each node from the root to its longest retained context.
    """
    probabilities = _smoothed_probabilities(found, nodes)
    is_root = found.nodes == 0
    backoff_probs = (
        probabilities[found.above]
        * nodes.kinds[found.nodes]
        / nodes.totals[found.nodes]
    )
    columns = {
        "key": combine_hashes(nodes.keys[found.nodes], found.tokens).view(np.int64),
        "uses": found.counts.astype(np.int64),
        "n_known": is_root.astype(np.int8),
        "root_gain": np.where(is_root, np.log10(2 * found.counts + 1), 0),
        "context_gain": np.where(
            is_root, 0, np.log10(probabilities / backoff_probs)
        ).astype(np.float32),
    }
    has_gain = is_root | nodes.retained[found.nodes] & (found.counts > 1)
    return {name: values[has_gain] for name, values in columns.items()}


def _build_trunk_lookups(block: pa.RecordBatch, nodes: TrunkNodes) -> KeyOccurrences:
    """Build a lookup key for each token and retained trunk node on its path, and sum the escape log probabilities."""
    tokens = _tokens(block)
    retained = np.flatnonzero(nodes.retained)
    escapes = np.log10(np.maximum(nodes.kinds, 1) / np.maximum(nodes.totals, 1))
    measures = {
        "n_tokens": tokens.lengths,
        "escapes": np.zeros(len(block)),
        "depths": np.zeros(len(block)),
    }
    rows = [np.repeat(np.arange(len(block)), tokens.lengths)]
    keys = [combine_hashes(np.uint64(_ROOT_KEY), tokens.hashes)]
    for positions, retained_idx in _descend(
        tokens, nodes.depths[retained].max(), HashIndex(nodes.keys[retained]).find
    ):
        node_ids = retained.take(retained_idx)
        rows.append(rows[0][positions])
        keys.append(combine_hashes(nodes.keys[node_ids], tokens.hashes[positions]))
        measures["escapes"] += np.bincount(rows[-1], escapes[node_ids], len(block))
        measures["depths"] += np.bincount(rows[-1], minlength=len(block))
    rows = np.concatenate(rows)
    keys = np.concatenate(keys)
    codes, unique_idx, _ = factorize_hashes(keys)
    return KeyOccurrences(
        pa.array(keys[unique_idx].view(np.int64)), rows, codes, measures
    )


def _table(*fields: np.ndarray) -> np.ndarray:
    """Stack 64-bit fields into a uint64 table for packing into blocks."""
    return np.stack([field.view(np.uint64) for field in fields])


def _bucket_ids(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign buckets by the low 32 bits of each key, since the high bits select its hash slot within the bucket."""
    return (keys.view(np.int64) & 0xFFFFFFFF) * n_buckets >> 32


def _route_to_branches(
    tokens: _TokenBatch, nodes: TrunkNodes, max_depth: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the positions, anchors and branch buckets of tokens whose history extends beyond the trunk."""
    anchors = _find_deepest_nodes(tokens, nodes)
    keys = _depth_one_context_keys(tokens)
    has_history = np.full(len(keys), max_depth > 0)
    non_root = np.flatnonzero(anchors > 0)
    node_ids = anchors[non_root]
    depths = nodes.depths[node_ids]
    has_history[non_root] = (depths < max_depth) & (
        tokens.hashes[non_root - depths] != _END_TOKEN
    )
    keys[non_root] = combine_hashes(
        nodes.keys[node_ids], tokens.hashes.take(non_root - depths - 1, mode="wrap")
    )
    return (
        np.flatnonzero(has_history),
        anchors[has_history],
        _bucket_ids(keys[has_history], n_buckets),
    )


def _build_histories(
    codes: np.ndarray,
    positions: np.ndarray,
    anchors: np.ndarray,
    nodes: TrunkNodes,
    max_depth: int,
) -> Iterator[np.ndarray]:
    """Yield the history fields for each position: its anchor, its token and the tokens before the anchor's context."""
    yield anchors
    yield codes.take(positions)
    depths = nodes.depths.take(anchors)
    starts = positions - depths
    has_history = np.ones(len(positions), bool)
    for step in range(1, max_depth + 1):
        prev_tokens = codes.take(starts - step, mode="wrap") * has_history
        yield prev_tokens
        has_history &= (prev_tokens != _END_TOKEN) & (depths < max_depth - step)


def _inherited_probabilities(found: _SuccessorCounts, nodes: TrunkNodes) -> Columns:
    """Return the full and leave-one-out probability of each (trunk node, token) pair, for branches to back off to."""
    return {
        "key": combine_hashes(nodes.keys[found.nodes], found.tokens).view(np.int64),
        "uses": found.counts.astype(np.int64),
        "root_token": np.where(found.nodes == 0, found.tokens, _NO_TOKEN).view(
            np.int64
        ),
        "whole": _smoothed_probabilities(found, nodes),
        "left_out": _smoothed_probabilities(found, nodes, left_out=1),
    }


def _fit_branches(
    docs: DataFrame,
    nodes: TrunkNodes,
    successors: DataFrame,
    max_depth: int,
    min_count: float,
    min_divergence: float,
    n_buckets: int,
    max_broadcast_bytes: int,
) -> Branches:
    """Fit each branch on all its occurrences. Trunk probabilities are broadcast for hot keys and joined otherwise."""

    def to_probability_table(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _table(*[rows[name].to_numpy() for name in ("key", "whole", "left_out")])

    schema = "key long, uses long, root_token long, whole double, left_out double"
    trunk_probs = map_blocks(
        successors,
        lambda block: _inherited_probabilities(_roll_up_counts(block, nodes), nodes),
        schema,
    )
    is_hot_key = build_broadcast_filter(trunk_probs, max_broadcast_bytes)
    hot_key_probs = (
        trunk_probs.filter(is_hot_key).toArrow().sort_by([("uses", "descending")])
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    codebook = broadcast(
        _Codebook(hot_key_probs["root_token"].to_numpy().view(np.uint64))
    )
    hot_key_lookup = broadcast(_FloatLookup(to_probability_table(hot_key_probs)))

    def find_missing_keys(block: pa.RecordBatch) -> Columns:
        tokens = _tokens(block)
        positions, anchors, buckets = _route_to_branches(
            tokens, nodes, max_depth, n_buckets
        )
        keys = combine_hashes(nodes.keys[anchors], tokens.hashes[positions])
        missing = np.flatnonzero(hot_key_lookup.value.index.find(keys) < 0)
        return {"key": keys[missing].view(np.int64), "bucket": buckets[missing]}

    def partition_probabilities(block: pa.RecordBatch) -> Columns:
        return partition_table(
            _INHERITED, to_probability_table(block), block["bucket"].to_numpy()
        )

    rare_key_probs = trunk_probs.filter(~is_hot_key).drop("uses", "root_token")
    joined = (
        map_blocks(docs, find_missing_keys, "key long, bucket int")
        .join(rare_key_probs, "key")
        .sortWithinPartitions("bucket")
    )
    prob_blocks = checkpoint_and_release(
        map_blocks(joined, partition_probabilities, PACKED_BLOCK_SCHEMA)
    )

    def fit_bucket(bucket: int, tables: Tables) -> Iterator[Columns]:
        prob_tables = [np.empty((3, 0), np.uint64)]
        batches = defaultdict(list)
        for kind, table in tables:
            if kind == _INHERITED:
                prob_tables.append(table)
                continue
            batch_ids = _bucket_ids(
                combine_hashes(table[2], table[0]), _BATCHES_PER_BUCKET
            )
            for batch_id in range(_BATCHES_PER_BUCKET):
                batches[batch_id].append(table.compress(batch_ids == batch_id, axis=1))
        lookups = (hot_key_lookup.value, _FloatLookup(np.hstack(prob_tables)))
        tables_by_kind = defaultdict(list)
        while batches:
            levels = _grow_branches(
                np.hstack(batches.popitem()[1]),
                lookups,
                nodes,
                codebook.value,
                min_count,
                min_divergence,
            )
            for kind, table in _prune_branches(list(levels)):
                tables_by_kind[kind].append(table)
        return (
            partition_table(kind, np.hstack(chunks), bucket)
            for kind, chunks in tables_by_kind.items()
        )

    def fit_part(part: int) -> DataFrame:
        def partition_histories(block: pa.RecordBatch) -> Columns:
            tokens = _tokens(block)
            codes = codebook.value.encode(tokens.hashes)
            routes = _route_to_branches(tokens, nodes, max_depth, n_buckets)
            in_part = np.flatnonzero(
                (np.arange(n_buckets) % _PARTS == part).take(routes[2])
            )
            positions, anchors, buckets = (field.take(in_part) for field in routes)

            def build_entries(indices: np.ndarray) -> np.ndarray:
                return _table(
                    *_build_histories(
                        codes, positions[indices], anchors[indices], nodes, max_depth
                    )
                )

            return partition_table_lazily(_HISTORIES, build_entries, buckets)

        input_blocks = map_blocks(docs, partition_histories, PACKED_BLOCK_SCHEMA).union(
            prob_blocks.filter(F.col("bucket") % _PARTS == part)
        )
        return checkpoint_and_release(
            map_buckets(input_blocks, fit_bucket, PACKED_BLOCK_SCHEMA)
        )

    def read_anchors(_: int, tables: Tables) -> Iterator[Columns]:
        return (dict(zip(("anchor", "n"), table.view(np.int64))) for _, table in tables)

    branch_blocks = union_all(map(fit_part, range(min(_PARTS, n_buckets))))
    sizes = map_buckets(
        branch_blocks.filter(F.col("kind") == _ANCHORS),
        read_anchors,
        "anchor long, n long",
    )
    anchors, counts = (
        column.to_numpy()
        for column in sizes.groupBy("anchor").sum("n").toArrow().columns
    )
    return Branches(
        branch_blocks, max_depth, n_buckets, codebook, anchors, int(counts.sum())
    )


def _grow_branches(
    histories: np.ndarray,
    trunk_lookups: tuple[_FloatLookup, ...],
    nodes: TrunkNodes,
    codebook: _Codebook,
    min_count: float,
    min_divergence: float,
) -> Iterator[_BranchLevel]:
    """Count and test complete branches level by level. If a context is below `min_count`, so are all its children."""
    anchors = histories[0].view(np.int64)
    tokens = histories[1]
    positions = np.arange(len(tokens))
    keys = nodes.keys[anchors]
    parents = anchors
    parent_pair_ids, unique_idx, _ = factorize_hashes(combine_hashes(keys, tokens))
    pair_keys = combine_hashes(keys[unique_idx], codebook.decode(tokens[unique_idx]))
    probs, held_out_probs = sum(lookup.of(pair_keys) for lookup in trunk_lookups)
    for prev_tokens in histories[2:]:
        prev_tokens = prev_tokens[positions]
        keys = combine_hashes(keys, prev_tokens)
        context_ids, unique_idx, totals = factorize_hashes(keys)
        is_candidate = (totals >= min_count) & (prev_tokens[unique_idx] != _NO_TOKEN)
        unique_idx = unique_idx[is_candidate]
        totals = totals[is_candidate]
        active = np.flatnonzero(is_candidate[context_ids])
        contexts = keys[unique_idx], parents[unique_idx], anchors[positions[unique_idx]]
        positions = positions[active]
        keys = keys[active]
        context_ids = (np.cumsum(is_candidate) - 1)[context_ids[active]]

        pair_keys = combine_hashes(keys, tokens[positions])
        pair_ids, unique_idx, counts = factorize_hashes(pair_keys)
        pair_contexts = context_ids[unique_idx]
        parent_pair_ids = parent_pair_ids[active[unique_idx]]
        n_distinct = np.bincount(pair_contexts)
        discounted, escape = _smoothing_terms(
            counts - 1,
            totals[pair_contexts] - 1,
            n_distinct[pair_contexts] - (counts == 1),
        )
        parent_probs = held_out_probs[parent_pair_ids]
        held_out_probs = discounted + escape * parent_probs
        is_divergent = (
            np.bincount(pair_contexts, counts * np.log(held_out_probs / parent_probs))
            >= min_divergence * totals
        )

        discounted, escape = _smoothing_terms(
            counts, totals[pair_contexts], n_distinct[pair_contexts]
        )
        backoff_probs = escape * probs[parent_pair_ids]
        probs = discounted + backoff_probs
        repeated = np.flatnonzero(counts > 1)
        gains = (
            pair_contexts[repeated],
            pair_keys[unique_idx[repeated]],
            np.log10(probs[repeated] / backoff_probs[repeated]),
        )
        yield _BranchLevel(
            *contexts, np.log10(n_distinct / totals), is_divergent, *gains
        )
        parents, parent_pair_ids = context_ids, pair_ids


def _prune_branches(levels: list[_BranchLevel]) -> Tables:
    """Yield the model tables, keeping only contexts that passed the divergence test and their suffixes."""
    for children, level in zip(levels[::-1], levels[-2::-1]):
        level.retained[children.parents[children.retained]] = True
    for level in levels:
        gain_mask = level.retained[level.gain_nodes]
        yield _CONTEXTS, _table(
            level.keys[level.retained], level.escapes[level.retained]
        )
        yield _GAINS, _table(level.gain_keys[gain_mask], level.gains[gain_mask])
        yield _ANCHORS, _table(
            *np.unique(level.anchors[level.retained], return_counts=True)
        )


def _score_branches(
    docs: DataFrame, nodes: TrunkNodes, branches: Branches
) -> DataFrame:
    """Return the branches' contribution to score and context depth for each `doc_id` that matches a retained branch."""
    max_depth = branches.max_depth
    n_buckets = branches.n_buckets
    codebook = branches.codebook

    def partition_histories(block: pa.RecordBatch) -> Columns:
        tokens = _tokens(block)
        positions, anchors, buckets = _route_to_branches(
            tokens, nodes, max_depth, n_buckets
        )
        codes = codebook.value.encode(tokens.hashes)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), tokens.lengths)

        def build_entries(indices: np.ndarray) -> np.ndarray:
            entry_positions = positions[indices]
            return _table(
                doc_ids[entry_positions],
                *_build_histories(
                    codes, entry_positions, anchors[indices], nodes, max_depth
                )
            )

        return partition_table_lazily(_HISTORIES, build_entries, buckets)

    def compute_partial_scores(tables: Tables) -> Iterator[np.ndarray]:
        model = dict.fromkeys(
            (_CONTEXTS, _GAINS), _FloatLookup(np.empty((2, 0), np.uint64))
        )
        for kind, chunks in groupby(tables, itemgetter(0)):
            if kind != _HISTORIES:
                model[kind] = _FloatLookup(np.hstack([table for _, table in chunks]))
                continue
            for _, table in chunks:
                terms = _score_histories(
                    table[1:], model[_CONTEXTS], model[_GAINS], nodes
                )
                run_starts = np.flatnonzero(
                    np.append(True, table[0, 1:] != table[0, :-1])
                )
                sums = _table(
                    table[0, run_starts],
                    *[np.add.reduceat(term, run_starts) for term in terms]
                )
                yield sums.compress(sums[2] > 0, axis=1)

    def score_bucket(_: int, tables: Tables) -> Iterator[Columns]:
        for sums in coalesce_tables(compute_partial_scores(tables)):
            yield partition_table(
                _SUMS,
                sums,
                _bucket_ids(
                    combine_hashes(sums[0], _END_TOKEN),
                    n_buckets // _BUCKETS_PER_SUM + 1,
                ),
            )

    def aggregate_scores(_: int, tables: Tables) -> Iterator[Columns]:
        return (
            _sum_by_doc_id(ids, scores.view(np.float64), depths)
            for _, (ids, scores, depths) in tables
        )

    def score_part(part: int) -> DataFrame:
        history_blocks = map_blocks(
            docs.filter(F.pmod(F.xxhash64("doc_id"), _PARTS) == part),
            partition_histories,
            PACKED_BLOCK_SCHEMA,
        )
        score_blocks = map_buckets(
            history_blocks.union(branches.parcels.filter(F.col("kind") != _ANCHORS)),
            score_bucket,
            PACKED_BLOCK_SCHEMA,
        )
        schema = "doc_id long, branch_score double, branch_depths long"
        return checkpoint_and_release(
            map_buckets(score_blocks, aggregate_scores, schema)
        )

    sums = [F.sum(name).alias(name) for name in ("branch_score", "branch_depths")]
    return union_all(map(score_part, range(_PARTS))).groupBy("doc_id").agg(*sums)


def _score_histories(
    histories: np.ndarray,
    contexts: _FloatLookup,
    gains: _FloatLookup,
    nodes: TrunkNodes,
) -> tuple[np.ndarray, np.ndarray]:
    """For each history, sum the escapes and gains of the retained contexts below its anchor and count the contexts."""
    keys = nodes.keys[histories[0].view(np.int64)]
    tokens = histories[1]
    positions = np.arange(len(tokens))
    scores = np.zeros(len(tokens))
    depths = np.zeros(len(tokens), np.int64)
    for prev_tokens in histories[2:]:
        keys = combine_hashes(keys, prev_tokens[positions])
        context_ids = contexts.index.find(keys)
        matched = np.flatnonzero(context_ids >= 0)
        positions = positions[matched]
        keys = keys[matched]
        scores[positions] += (
            contexts.at(context_ids[matched])[0]
            + gains.of(combine_hashes(keys, tokens[positions]))[0]
        )
        depths[positions] += 1
    return scores, depths


def _sum_by_doc_id(
    doc_ids: np.ndarray, scores: np.ndarray, depths: np.ndarray
) -> Columns:
    group_ids, unique_idx, _ = factorize_hashes(combine_hashes(doc_ids, _END_TOKEN))
    return {
        "doc_id": doc_ids[unique_idx].view(np.int64),
        "branch_score": np.bincount(group_ids, scores),
        "branch_depths": np.bincount(group_ids, depths).astype(np.int64),
    }
