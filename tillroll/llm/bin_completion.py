"""Bin packing by bin completion (Korf, 2002 and 2003), on a histogram of item lengths.

``counts[length]`` is the number of items of that length, and the bin capacity is the last index.
A plan lists bin patterns, each with the number of bins that use it, so the cost depends on the
capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

MAX_STEPS = 4000

# Number of search levels between attempts to complete the partial plan with best fit decreasing.
BEST_FIT_INTERVAL = 16


def bins_of(plan: PackingPlan) -> int:
    return sum(n_bins for _, n_bins in plan)


def complete_bins(counts: np.ndarray, max_steps: int = MAX_STEPS) -> PackingPlan:
    """Return the best packing plan found by branch and bound within ``max_steps``.

    The plan is never worse than best fit decreasing, and is optimal if the search ends early.
    Each node of the depth-first search completes bins containing the largest remaining item. A
    branch is pruned when its wasted-space lower bound shows that it cannot beat the incumbent.
    """
    incumbent = best_fit_decreasing(counts)
    lower_bound = bin_count_lower_bound(counts)
    stack = [(counts, [], _iter_branches(counts))]
    for _ in range(max_steps):
        if not stack or bins_of(incumbent) == lower_bound:
            break
        remaining, partial_plan, branches = stack[-1]
        pattern, n_bins = next(branches, (None, 0))
        if pattern is None:
            stack.pop()
        if not n_bins:
            continue
        remaining = remaining - n_bins * np.bincount(pattern, minlength=len(remaining))
        partial_plan = [*partial_plan, (pattern, n_bins)]
        if bins_of(partial_plan) + bin_count_lower_bound(remaining) >= bins_of(
            incumbent
        ):
            continue
        if len(partial_plan) % BEST_FIT_INTERVAL == 0 or not remaining.any():
            incumbent = min(
                incumbent, partial_plan + best_fit_decreasing(remaining), key=bins_of
            )
        if remaining.any():
            stack.append((remaining, partial_plan, _iter_branches(remaining)))
    return incumbent


def best_fit_decreasing(counts: np.ndarray) -> PackingPlan:
    """Pack items with best fit decreasing, batching equal-length items and identical bins."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, BinPattern, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_bins, (length,))
            has_fit = index < len(open_bins)
            room, pattern, n_bins = (
                open_bins.pop(index) if has_fit else (capacity, (), remaining)
            )
            per_bin = min(room // length, remaining)
            bins_used = min(n_bins, remaining // per_bin)
            insort(
                open_bins,
                (room - per_bin * length, pattern + (length,) * per_bin, bins_used),
            )
            if has_fit and bins_used < n_bins:
                insort(open_bins, (room, pattern, n_bins - bins_used))
            remaining -= bins_used * per_bin
    return [(pattern, n_bins) for _, pattern, n_bins in open_bins]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return the wasted-space lower bound on the number of bins (Martello and Toth, 1990).

    Each item larger than half the capacity needs its own bin. For any size threshold, residual
    capacities up to that size are wasted to the extent that items up to that size cannot fill them.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    surplus = (lengths * (counts[::-1] - counts))[: (capacity + 1) // 2]
    return -(-int(lengths @ counts + np.cumsum(surplus).max()) // capacity)


def _iter_branches(counts: np.ndarray) -> Iterator[tuple[BinPattern, int]]:
    """Yield ``(pattern, bin count)`` for patterns containing the largest item, fullest first.

    Each pattern is tried with the maximum bin count and then with one bin, which keeps the search
    complete. A dominated pattern is yielded with zero bins, so checking it still costs a step.
    """
    lengths = np.flatnonzero(counts)
    available = Counter(dict(zip(lengths.tolist(), counts[lengths].tolist())))
    largest = max(available)
    available[largest] -= 1
    room = len(counts) - 1 - largest
    candidates = Counter(
        {length: n for length, n in available.items() if n and length <= room}
    )
    for completion in iter_completions(candidates, room):
        pattern = (largest, *completion)
        if is_dominated(completion, candidates, room):
            yield pattern, 0
            continue
        max_bins = min(
            int(counts[length]) // n for length, n in Counter(pattern).items()
        )
        yield pattern, max_bins
        if max_bins > 1:
            yield pattern, 1


def iter_completions(available: Counter, room: int) -> Iterator[BinPattern]:
    """Yield all item combinations that fit in ``room``, fullest first, then by largest items."""
    lengths = sorted(available)
    # Bit s of subset_sums[i] is set if items of the first i lengths can sum to s.
    subset_sums, mask = [1], (2 << room) - 1
    for length in lengths:
        reachable = subset_sums[-1]
        for _ in range(min(available[length], room // length)):
            reachable |= reachable << length & mask
        subset_sums.append(reachable)

    def iter_subsets_with_sum(total: int, n_lengths: int) -> Iterator[BinPattern]:
        if total == 0:
            yield ()
        for i in reversed(range(bisect_right(lengths, total, hi=n_lengths))):
            length = lengths[i]
            for n in range(min(available[length], total // length), 0, -1):
                if subset_sums[i] >> total - n * length & 1:
                    for rest in iter_subsets_with_sum(total - n * length, i):
                        yield (length,) * n + rest

    for total in range(room, -1, -1):
        if subset_sums[-1] >> total & 1:
            yield from iter_subsets_with_sum(total, len(lengths))


def is_dominated(completion: BinPattern, available: Counter, room: int) -> bool:
    """Return whether an excluded item could be added or replace smaller ones without more waste."""
    slack = room - sum(completion)
    used = Counter(completion)
    excluded_mask = sum(
        1 << length for length, n in available.items() if n > used[length]
    )
    single_item_sums, multi_item_sums = 0, 0
    for length in completion:
        multi_item_sums |= (multi_item_sums | single_item_sums) << length
        single_item_sums |= 1 << length
    subset_sums = 1 | single_item_sums | multi_item_sums
    return bool(multi_item_sums & excluded_mask) or any(
        subset_sums << gain & excluded_mask for gain in range(1, slack + 1)
    )
