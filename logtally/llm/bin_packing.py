"""Best-fit decreasing bin packing within a partition, and lower bounds on the optimal bin count."""

from collections import defaultdict

import numpy as np

_MAX_DUAL_FEASIBLE_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, packing largest first into the fullest bin that fits."""
    assignments = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free, so the best fit is the lowest set bit >= size.
    free_space_mask, num_bins = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return assignments


def bin_count_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the bins needed to pack `histogram[s]` items of each size s.

    The capacity is the histogram's last index. A dual feasible function maps sizes so that any
    feasible bin stays feasible, so the total mapped size over the mapped capacity is a lower bound.
    This takes the tightest bound from the two families in Fekete and Schepers, "New classes of fast
    lower bounds for bin packing problems" (2001).
    """
    capacity = len(histogram) - 1
    sizes = np.arange(capacity + 1)

    # Items below the threshold map to 0, and those above capacity - threshold map to a full bin.
    thresholds = np.arange(capacity // 2 + 1)
    cumulative_volume = np.concatenate([[0], np.cumsum(histogram * sizes)])
    cumulative_count = np.concatenate([[0], np.cumsum(histogram)])
    large_cutoffs = capacity - thresholds + 1
    full_bins = cumulative_count[-1] - cumulative_count[large_cutoffs]
    volume = cumulative_volume[large_cutoffs] - cumulative_volume[thresholds]
    threshold_bounds = full_bins + -(-volume // capacity)

    # Round sizes down with a step function of k + 1 steps, where each full step counts as 1 / k.
    steps = np.arange(1, _MAX_DUAL_FEASIBLE_STEPS + 1)
    full_steps, remainder = np.divmod(np.outer(steps + 1, sizes), capacity)
    mapped_sizes = full_steps * (steps[:, None] + (remainder > 0))
    step_bounds = -(-(mapped_sizes @ histogram) // (steps * (steps + 1)))
    return int(max(threshold_bounds.max(), step_bounds.max()))
