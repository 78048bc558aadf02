"""Bin packing for one bounded shard: best-fit decreasing, then swap-based local search (after Fleszar and Hindi, 2002).

Every swap moves tokens into a bin that is at least as full as the source, increasing the sum of squared bin loads.
That sum is a bounded integer, so the search terminates. Full bins leave the search and emptied bins are removed.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

Bin = list[int]
SwapGroup = tuple[int, ...]


class _SizeIndex:
    """Index of items by size, with a bitset for fast lookup of the next smaller or larger size."""

    def __init__(self) -> None:
        self._things: dict[int, dict[Hashable, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, item: Hashable) -> None:
        self._things[size][item] = None
        self._sizes |= 1 << size

    def remove(self, size: int, item: Hashable) -> None:
        del self._things[size][item]
        if not self._things[size]:
            self._sizes ^= 1 << size

    def latest(self, size: int) -> Hashable:
        """Return the most recently added item of the given size."""
        return next(reversed(self._things[size]))

    def largest_up_to(self, limit: int) -> int:
        """Return the largest size <= `limit`, or -1 if there is none."""
        return (self._sizes & ((2 << limit) - 1)).bit_length() - 1

    def smallest_from(self, limit: int) -> int | None:
        """Return the smallest size >= `limit`, or None if there is none."""
        upper_bits = self._sizes >> limit
        return (
            limit + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each piece, largest first, to the tightest-fitting bin. Return the bins as lists of piece indices."""
    bins: list[Bin] = []
    bins_by_free_space = _SizeIndex()
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free_space = bins_by_free_space.smallest_from(sizes[piece])
        if free_space is None:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        else:
            bin_idx = bins_by_free_space.latest(free_space)
            bins_by_free_space.remove(free_space, bin_idx)
        bins[bin_idx].append(piece)
        bins_by_free_space.add(free_space - sizes[piece], bin_idx)
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Move or swap up to two pieces per side until no bin can gain from an emptier one. Return bins fullest first."""
    full_bins, partial_bins, changed = [], [list(pieces) for pieces in bins], True
    while changed:
        full_bins += [
            pieces for pieces in partial_bins if _total_size(pieces, sizes) == capacity
        ]
        partial_bins = [
            pieces
            for pieces in partial_bins
            if 0 < _total_size(pieces, sizes) < capacity
        ]
        partial_bins.sort(key=lambda pieces: -_total_size(pieces, sizes))
        changed = _run_swap_pass(partial_bins, sizes, capacity)
    return full_bins + partial_bins


def _run_swap_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Apply the best swaps between each bin, fullest first, and later bins. Return whether any swap was made."""
    candidates, changed = _SizeIndex(), False

    def add_candidates(bin_idx: int) -> None:
        for group in _list_swap_groups(bins[bin_idx], sizes):
            candidates.add(_total_size(group, sizes), (bin_idx, group))

    def remove_candidates(bin_idx: int) -> None:
        for group in _list_swap_groups(bins[bin_idx], sizes):
            candidates.remove(_total_size(group, sizes), (bin_idx, group))

    for source_idx in reversed(range(len(bins))):
        add_candidates(source_idx)
    for target_idx in range(len(bins)):
        remove_candidates(target_idx)
        while swap := _find_best_swap(bins[target_idx], sizes, capacity, candidates):
            gain, incoming_size, outgoing = swap
            source_idx, incoming = candidates.latest(incoming_size)
            if _total_size(bins[source_idx], sizes) - gain >= _total_size(
                bins[target_idx], sizes
            ):
                # Earlier swaps left the target bin emptier than the source. It will sort later in the next pass.
                break
            remove_candidates(source_idx)
            bins[source_idx] = [
                *(piece for piece in bins[source_idx] if piece not in incoming),
                *outgoing,
            ]
            bins[target_idx] = [
                *(piece for piece in bins[target_idx] if piece not in outgoing),
                *incoming,
            ]
            add_candidates(source_idx)
            changed = True
    return changed


def _find_best_swap(
    target_bin: Bin, sizes: Sequence[int], capacity: int, candidates: _SizeIndex
) -> tuple[int, int, SwapGroup] | None:
    """Return (gain, incoming size, outgoing pieces) for the best swap, or None if no swap increases the bin's load."""
    best_swap = None
    free_space = capacity - _total_size(target_bin, sizes)
    for outgoing in [*_list_swap_groups(target_bin, sizes), ()] if free_space else []:
        incoming_size = candidates.largest_up_to(
            _total_size(outgoing, sizes) + free_space
        )
        gain = incoming_size - _total_size(outgoing, sizes)
        if gain > (best_swap[0] if best_swap else 0):
            best_swap = (gain, incoming_size, outgoing)
        if gain == free_space:
            break
    return best_swap


def _list_swap_groups(pieces: Bin, sizes: Sequence[int]) -> list[SwapGroup]:
    """List a bin's pairs and single pieces. Uses at most two pieces per size, as more would add equivalent groups."""
    pieces_by_size: dict[int, Bin] = defaultdict(list)
    for piece in pieces:
        pieces_by_size[sizes[piece]].append(piece)
    representatives = [
        piece
        for same_size_pieces in pieces_by_size.values()
        for piece in same_size_pieces[:2]
    ]
    return [*combinations(representatives, 2), *combinations(representatives, 1)]


def _total_size(pieces: Iterable[int], sizes: Sequence[int]) -> int:
    return sum(map(sizes.__getitem__, pieces))
