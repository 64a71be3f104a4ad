"""BagMinHash signatures for multisets, based on Ertl (2018).

Weights are discretised into integer levels. Each element has one Poisson process per level, and each point
is assigned to a random signature component. A bag includes the levels up to the element's weight, and each
component stores the bag's earliest point. The probability that two bags collide in a component therefore
equals their weighted Jaccard similarity.

Instead of iterating over every level, a range of levels is treated as a single higher-rate process and is
bisected only while its first point falls within the time horizon, so a weight of a million costs little more
than a weight of a thousand. Random values are hashes of the element and range, so they are consistent across bags.
"""

from collections.abc import Iterator

import numpy as np

from smeltery.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

# Parallel arrays holding each point's element index, arrival time and identifying random seed.
_Points = tuple[np.ndarray, np.ndarray, np.ndarray]


def signatures(
    elements: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature matrix with one row of ``num_hashes`` components per bag.

    The input arrays hold each element's hash, positive integer weight and bag index.
    """
    total_weights = np.bincount(bag_ids, weights)
    min_times = np.full(len(total_weights) * num_hashes, np.inf)
    components = np.zeros(len(total_weights) * num_hashes, np.uint64)
    # Most bags fill every component within this time horizon. The rest are retried with a longer one.
    horizons = num_hashes * (np.log(num_hashes) + 2.5) / total_weights[bag_ids]
    while len(elements):
        for elem_idx, times, seeds in _generate_points(elements, weights, horizons):
            slots = bag_ids[elem_idx] * num_hashes + (
                (seeds & 0xFFFFFF) * num_hashes >> 24
            ).view(np.int64)
            np.minimum.at(min_times, slots, times)
            min_idx = np.flatnonzero(min_times[slots] == times)
            components[slots[min_idx]] = seeds[min_idx]
        needs_retry = np.isinf(min_times).reshape(-1, num_hashes).any(axis=1)[bag_ids]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        bag_ids = bag_ids[needs_retry]
        horizons = horizons[needs_retry] * 1.5
    return components.reshape(-1, num_hashes)


def _generate_points(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[_Points]:
    """Generate all points within the time horizons, starting from level ranges (0, 1], (1, 2], (2, 4], etc."""
    num_ranges = np.frexp(weights - 1)[1] + 1
    elem_idx = np.repeat(np.arange(len(elements)), num_ranges)
    high = 1 << concat_ranges(0, num_ranges)
    low = high >> 1
    times = np.zeros(len(high))
    resample = np.ones(len(high), bool)
    leaf_points = []
    while len(elem_idx):
        seeds = mix64(
            elements[elem_idx] + (low << 32 | high).view(np.uint64) * GOLDEN_GAMMA
        )
        times += resample * _sample_exponential(seeds) / (high - low)
        active = (times <= horizons[elem_idx]) & (low < weights[elem_idx])
        leaves = np.flatnonzero(active & (high - low == 1))
        split = np.flatnonzero(active & (high - low > 1))
        leaf_points.append((elem_idx[leaves], times[leaves], seeds[leaves]))

        # A random bit picks the half that inherits the first point. The other half samples a later arrival.
        mid = (low[split] + high[split]) >> 1
        bit = seeds[split] & 1 == 1
        elem_idx = np.tile(elem_idx[split], 2)
        times = np.tile(times[split], 2)
        resample = np.append(bit, ~bit)
        low = np.append(low[split], mid)
        high = np.append(mid, high[split])
    return _extend_points(*map(np.concatenate, zip(*leaf_points)), horizons)


def _extend_points(
    elem_idx: np.ndarray, times: np.ndarray, seeds: np.ndarray, horizons: np.ndarray
) -> Iterator[_Points]:
    """Yield the first point of each single-level process, then subsequent points in growing batches."""
    yield elem_idx, times, seeds
    num_drawn = 1
    while len(elem_idx):
        count = (num_drawn + 1) // 2
        next_seeds = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        next_times = _sample_exponential(next_seeds)
        next_times[0] += times
        np.cumsum(next_times, axis=0, out=next_times)
        in_horizon = next_times <= horizons[elem_idx]
        selected = np.flatnonzero(in_horizon)
        active = np.flatnonzero(in_horizon[-1])
        yield np.tile(elem_idx, count)[selected], next_times.ravel()[
            selected
        ], next_seeds.ravel()[selected]
        elem_idx = elem_idx[active]
        times = next_times[-1][active]
        seeds = seeds[active]
        num_drawn = num_drawn + count


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    """Sample Exp(1) from each seed's upper 40 bits. The lower bits are reserved for splits and component indices."""
    return -np.log(((seeds >> 24).view(np.int64) + 0.5) * 2.0**-40)
