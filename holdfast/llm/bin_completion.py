"""Bin packing with the bin completion branch-and-bound algorithm.

Based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Each branch packs the largest
remaining item with one undominated completion of its bin. Best-fit decreasing gives the initial
solution, and a branch is pruned once it wastes too much capacity to reduce the bin count.
"""

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def pack(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``lengths``, each from 1 to ``capacity``, into the fewest bins found in ``max_steps``.

    The result is never worse than best-fit decreasing, and is optimal if the step limit is not hit.
    """
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect.bisect_left(open_bins, (length, 0))
        if best_fit_idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(length)
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_idx))
    return list(map(tuple, bins))


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space next to large items."""
    large_items = [length for length in lengths if 2 * length > capacity]
    small_items = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(capacity - length for length in large_items):
        while small_items and small_items[-1] <= free_space:
            carry += small_items.pop()
        waste = waste + max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(lengths) + waste) // capacity)


class _StepLimitExceeded(Exception):
    pass


class _BinCompletionSearch:
    """Depth-first search over bin completions.

    ``stock`` counts unpacked items by length, and ``sizes`` holds their sorted distinct lengths.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.total = sum(lengths)
        self.stock = Counter(lengths)
        self.sizes = sorted(set(lengths))
        self.best = best_fit_decreasing(lengths, capacity)
        self.bound = bin_count_lower_bound(lengths, capacity)
        self.bins: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        stack, max_depth = [self._branches()], 0
        try:
            while stack and len(self.best) > self.bound:
                if not next(stack[-1], False):
                    stack.pop()
                    if len(self.bins) > max_depth:
                        max_depth = len(self.bins)
                        self._finish_by_best_fit()
                elif self.sizes:
                    stack.append(self._branches())
                else:
                    self._finish_by_best_fit()
        except _StepLimitExceeded:
            self._finish_by_best_fit()
        return self.best

    def _finish_by_best_fit(self) -> None:
        solution = self.bins + best_fit_decreasing(self.stock.elements(), self.capacity)
        self.best = min(self.best, solution, key=len)

    def _branches(self) -> Iterator[bool]:
        """Pack each candidate for the next bin in turn, undoing it when the search backtracks."""
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        self._take([largest])
        try:
            for completion in self._fillings(free_space):
                self._take(completion)
                self.bins.append((largest, *completion))
                self.waste += free_space - sum(completion)
                yield True
                self.waste -= free_space - sum(completion)
                self.bins.pop()
                self._put_back(completion)
        finally:
            self._put_back([largest])

    def _fillings(self, free_space: int) -> Iterator[Bin]:
        """Yield undominated completions, ordered by largest total and then by fewest items."""
        for total in self._reachable(free_space):
            for count in range(total // self.sizes[0] + 1 if total else 1):
                for completion in self._sets(total, count, len(self.sizes)):
                    if free_space - total > self._waste_to_spare():
                        return
                    if not self._is_dominated(completion, free_space - total):
                        yield completion

    def _waste_to_spare(self) -> int:
        """Return the remaining waste budget for improving on the best solution by one bin."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _reachable(self, free_space: int) -> Iterator[int]:
        """Yield subset sums up to ``free_space``, descending. Bit n of ``sums`` marks sum n."""
        sums, target_bit = 1, 1 << free_space
        if not free_space:
            yield 0
        for size in self.sizes[: bisect.bisect_right(self.sizes, free_space)]:
            for _ in range(min(self.stock[size], free_space // size)):
                self._step()
                prev_sums = sums
                sums = (sums | sums << size) & (2 * target_bit - 1)
                if prev_sums < target_bit <= sums:
                    yield free_space
        sums &= target_bit - 1
        while sums:
            yield (total := sums.bit_length() - 1)
            sums ^= 1 << total

    def _sets(self, total: int, count: int, end: int) -> Iterator[Bin]:
        """Yield multisets of ``count`` items from ``sizes[:end]`` that sum to ``total``.

        The most balanced come first, to reserve small items for gaps where nothing else fits.
        """
        self._step()
        if not total or not count:
            if total == count:
                yield ()
            return
        start = bisect.bisect_left(self.sizes, total / count)
        end = min(
            end, bisect.bisect_right(self.sizes, total - (count - 1) * self.sizes[0])
        )
        for idx in range(start, end):
            size = self.sizes[idx]
            for copies in range(min(self.stock[size], count, total // size), 0, -1):
                for rest in self._sets(total - copies * size, count - copies, idx):
                    yield (size,) * copies + rest

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether another item of equal or greater size fits in place of some subset."""
        subset_sums = {0}
        for size in completion:
            subset_sums |= {subtotal + size for subtotal in subset_sums}
        non_item_sums = {
            subtotal for subtotal in subset_sums if subtotal not in completion
        }
        for subtotal in subset_sums:
            self._step()
            start = bisect.bisect_left(
                self.sizes, subtotal if subtotal in non_item_sums else subtotal + 1
            )
            replacements = self.sizes[
                start : bisect.bisect_right(self.sizes, subtotal + slack)
            ]
            if any(self.stock[size] > completion.count(size) for size in replacements):
                return True
        return False

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self.stock[size] -= 1
            if not self.stock[size]:
                del self.sizes[bisect.bisect_left(self.sizes, size)]

    def _put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self.stock[size]:
                bisect.insort(self.sizes, size)
            self.stock[size] += 1

    def _step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise _StepLimitExceeded
