"""Two-stage suffix sorting, based on Itoh and Tanaka (1999) and Ko and Aluru (2003).

Only S-type suffixes, those smaller than their successor, are sorted by comparing bytes. A single scan over
the first-byte buckets then induces the order of the remaining (L-type) suffixes.
"""

import numpy as np

from smeltery.llm.arrays import changed, uint64_windows, concat_ranges


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    run_starts = np.flatnonzero(changed(data))
    run_lengths = np.diff(run_starts, append=len(data))
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_run, run_lengths))

    bucket_sizes = np.bincount(data, minlength=256)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(np.cumsum(bucket_sizes) - s_counts, s_counts)] = (
        _sort_directly(data, s_suffixes, depth)
    )

    preceding_repeats = np.zeros(len(data), np.int32)
    preceding_repeats[run_starts + run_lengths - 1] = run_lengths - 1
    _induce_sort(data, suffix_array, bucket_sizes, preceding_repeats)
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and the previous one, capped at ``depth``."""
    windows = uint64_windows(data, depth)
    prefixes = windows[suffix_array]
    diff_bits = prefixes[1:] ^ prefixes[:-1]
    lcp = np.zeros(len(suffix_array), np.int32)
    lcp[1:] = _count_trailing_zero_bytes(diff_bits)
    tied_idx = np.flatnonzero(diff_bits == 0) + 1
    for offset in range(8, depth, 8):
        diff_bits = (
            windows[suffix_array[tied_idx] + offset]
            ^ windows[suffix_array[tied_idx - 1] + offset]
        )
        lcp[tied_idx] += _count_trailing_zero_bytes(diff_bits)
        tied_idx = tied_idx[diff_bits == 0]
    lcp[1:] = np.minimum(
        lcp[1:], len(data) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return np.minimum(lcp, depth)


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort by the first eight bytes, then break ties with 64-bit keys that pack a group id and the next bytes."""
    windows = uint64_windows(data, depth, ">")
    positions = np.arange(len(suffixes))
    keys = windows[suffixes].astype(np.uint64)
    offset = 8
    order = np.argsort(keys)
    pending = suffixes
    result = np.empty_like(suffixes)
    while True:
        pending = pending[order]
        is_group_start = changed(keys[order])
        result[positions] = pending
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if offset >= depth or not len(tied_idx):
            return result
        positions = positions[tied_idx]
        pending = pending[tied_idx]
        group_ids = np.cumsum(is_group_start[tied_idx], dtype=np.uint64)
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = group_ids << 8 * step | windows[pending + offset] >> 8 * (8 - step)
        order = np.argsort(keys, kind="stable")
        offset = offset + step


def _induce_sort(
    data: np.ndarray,
    suffix_array: np.ndarray,
    bucket_sizes: np.ndarray,
    preceding_repeats: np.ndarray,
) -> None:
    """Fill the front of each bucket with its L-type suffixes, in the order of their successors."""
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    next_free = bucket_starts.copy()
    suffix_array[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1
    for byte in np.flatnonzero(bucket_sizes):
        # Lower buckets have induced the last suffix of each L-type run. The rest of the run goes in this bucket too.
        run_tails = suffix_array[bucket_starts[byte] : next_free[byte]]
        steps = concat_ranges(1, preceding_repeats[run_tails])
        run_suffixes = np.repeat(run_tails, preceding_repeats[run_tails]) - steps
        suffix_array[next_free[byte] : next_free[byte] + len(run_suffixes)] = (
            run_suffixes[np.argsort(steps, kind="stable")]
        )

        predecessors = (
            suffix_array[bucket_starts[byte] : bucket_starts[byte] + bucket_sizes[byte]]
            - 1
        )
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        induced_counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[concat_ranges(next_free, induced_counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        next_free += induced_counts


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each value."""
    return np.bitwise_count(~values & (values - 1)) >> 3
