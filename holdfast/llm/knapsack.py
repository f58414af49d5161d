"""Choose how many documents of each length to select so that their total length matches a budget."""

import numpy as np

# Minimum budget reserved for the exact search, as a total length and in median-length documents.
EXACT_BUDGET = 1 << 16
EXACT_DOCUMENTS = 16


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to ``counts``.

    Selecting short or long documents first would skew the mix. Most of a large budget is therefore
    allocated proportionally across lengths, and a bounded knapsack matches the remainder as closely
    as possible.
    """
    reserved_budget = max(EXACT_BUDGET, EXACT_DOCUMENTS * int(np.median(lengths)))
    fraction = max(0, budget - reserved_budget) / int(lengths @ counts)
    selected, carry = np.zeros_like(counts), 0.0
    for i in np.argsort(-lengths):
        carry += fraction * lengths[i] * counts[i]
        selected[i] = min(counts[i], carry // lengths[i])
        carry -= selected[i] * lengths[i]
    return selected + closest_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, seed: int
) -> np.ndarray:
    """Return per-length counts, up to ``counts``, whose total length is closest to ``target``.

    Ties go to the lower total. Binary splitting groups the documents of each length into bundles of
    1, 2, 4, ..., which can represent any count. The DP table records the bundle that first reached
    each sum, which is enough to backtrack the solution.
    """
    max_sum = target + min(target, int(lengths.max()))
    bundles = []
    for i in np.argsort(lengths).tolist():
        remaining = min(int(counts[i]), max_sum // int(lengths[i]))
        bundle_size = 1
        while remaining:
            bundles.append((i, min(bundle_size, remaining)))
            remaining = remaining - bundles[-1][1]
            bundle_size = 2 * bundle_size

    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for bundle_idx in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[target]:
            break
        i, num_docs = bundles[bundle_idx]
        weight = num_docs * lengths[i]
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, num_docs = bundles[backpointers[total]]
        selected[i] += num_docs
        total -= num_docs * lengths[i]
    return selected
