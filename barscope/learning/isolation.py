"""Fit and score a single isolation forest inside a Spark task.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): random splits isolate anomalies in
few steps. All trees are processed together, level by level, so the cost is a few vectorised
operations per level rather than a Python call per node.

Points are matrices with one row per feature and one column per bar. Split thresholds are drawn
uniformly between a node's minimum and maximum, so the model is invariant to feature shift and
scale: fitting on raw values is equivalent to fitting on standardised features.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

LEAF = -1
MIN_STD = 1e-9
POINTS_PER_PASS = 1024

# Sample masks for short series, keyed by seed and shape, each with the RNG state after sampling.
_SAMPLE_CACHE: dict[tuple[int, ...], tuple[np.ndarray, dict]] = {}
SAMPLE_CACHE_SIZE = 512


class Forest(NamedTuple):
    """The nodes of all trees in level order, with siblings stored next to each other.

    Split nodes store a feature index and a threshold; leaves store ``LEAF`` and a sample count.
    """

    trees: int
    sample_size: int
    node_features: np.ndarray
    node_values: np.ndarray


def fit(points: np.ndarray, trees: int, sample_size: int, seed: int) -> Forest:
    """Fit a forest that is deterministic for given points and seed, regardless of point order.

    Each sampled point is encoded as an integer sort key holding its node and its rank on that
    node's feature. Sorting the keys makes each node a contiguous, ascending segment, which the
    split threshold then divides in two.
    """
    points = _zero_constant_features(points[:, np.lexsort(points)])
    num_features, count = points.shape
    sample_size = min(sample_size, count)

    # Ranks are offset per feature, so a rank identifies both the point and its value.
    rank_bits = points.size.bit_length()
    key_type = np.int32 if sample_size << rank_bits < 2**31 else np.int64
    order = np.argsort(points, axis=1, kind="stable")
    point_by_rank = order.ravel()
    value_by_rank = np.take_along_axis(points, order, axis=1).ravel()
    ranks = (
        np.argsort(order, axis=1) + count * np.arange(num_features)[:, None]
    ).astype(key_type)

    rng = np.random.default_rng(seed)
    sample_ids = _draw_samples(rng, count, trees, sample_size)
    bounds = np.arange(trees + 1) * sample_size
    is_new = np.ones(trees, bool)
    features, values = [], []

    for _ in range(_max_depth(sample_size)):
        first, last = bounds[:-1], bounds[1:] - 1
        sizes = bounds[1:] - first
        # A draw's integer part selects the feature; its fractional part sets the threshold.
        draws = _stratified_uniform(rng, len(sizes)) * num_features
        feature = draws.astype(np.int64)
        fractions = draws - feature
        flat_indices = (feature * count).repeat(sizes)
        flat_indices += sample_ids
        keys = ranks.ravel()[flat_indices]
        keys |= (first % sample_size << rank_bits).astype(key_type).repeat(sizes)
        keys.reshape(trees, sample_size).sort()
        sorted_ranks = np.bitwise_and(keys, (1 << rank_bits) - 1, out=flat_indices)

        low = value_by_rank[sorted_ranks[first]]
        high = value_by_rank[sorted_ranks[last]]
        constant_nodes = np.flatnonzero((low == high) & is_new & (sizes > 1))
        if len(constant_nodes):
            starts = first[constant_nodes]
            lengths = sizes[constant_nodes]
            offsets = lengths.cumsum() - lengths
            positions = (starts - offsets).repeat(lengths) + np.arange(lengths.sum())
            feature[constant_nodes] = _choose_split_features(
                rng, points.take(sample_ids[positions], 1), offsets
            )
            new_ranks = ranks[
                feature[constant_nodes].repeat(lengths), sample_ids[positions]
            ]
            node_prefixes = (starts << rank_bits).repeat(lengths)
            sorted_ranks[positions] = np.sort(node_prefixes | new_ranks) - node_prefixes
            low[constant_nodes], high[constant_nodes] = (
                value_by_rank[sorted_ranks[starts]],
                value_by_rank[sorted_ranks[last[constant_nodes]]],
            )

        is_split = is_new & (low < high)
        thresholds = _split_thresholds(low, high, fractions)
        new_nodes = np.flatnonzero(is_new)
        features.append(np.where(is_split, feature, LEAF)[new_nodes])
        values.append(np.where(is_split, thresholds, sizes)[new_nodes])

        goes_left = value_by_rank[sorted_ranks] <= thresholds.repeat(sizes)
        split_offsets = np.flatnonzero(goes_left[:-1] > goes_left[1:]) + 1
        bounds = np.sort(np.concatenate([bounds, split_offsets]))
        is_new = is_split.repeat(1 + is_split)
        sample_ids = point_by_rank[sorted_ranks]
    values.append(np.diff(bounds)[is_new])
    features.append(np.full(len(values[-1]), LEAF))

    node_arrays = np.concatenate(features).astype(np.int8), np.concatenate(
        values
    ).astype(np.float64)
    return Forest(trees, sample_size, *node_arrays)


def score(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return each point's anomaly score in (0, 1]; higher is more anomalous."""
    count = points.shape[1]
    if forest.sample_size < 2 or count == 0:
        return np.full(count, 0.5)
    levels, leaf_path_lengths = _build_level_layout(forest)
    batches = np.array_split(points, math.ceil(count / POINTS_PER_PASS), axis=1)
    paths = (_traverse_trees(forest, levels, batch) for batch in batches)
    return np.concatenate(
        [
            _anomaly_scores(leaf_path_lengths, batch, forest.sample_size)
            for batch in paths
        ]
    )


def fit_and_score(
    points: np.ndarray, trees: int, sample_size: int, seed: int
) -> tuple[Forest, np.ndarray]:
    """Equivalent to ``fit`` then ``score`` on the same points, in a single pass for small inputs.

    On the fast path, each node stores its sample as one bitset per feature, ordered by that
    feature. The first and last set bits give the minimum and maximum, and a split is a bitmask, so
    only the initial sort is needed. An extra bitset routes all points to their leaves.
    """
    num_features, count = points.shape
    sample_size = min(sample_size, count)
    if count > POINTS_PER_PASS or sample_size < 2:
        forest = fit(points, trees, sample_size, seed)
        return forest, score(forest, points)

    canonical_order = np.lexsort(points)
    rng = np.random.default_rng(seed)
    rank_index = _RankedBitsets(_zero_constant_features(points[:, canonical_order]))
    depth = _max_depth(sample_size)
    bitsets = rank_index.sets_of(
        _sample_membership_mask(rng, seed, count, trees, sample_size)
    )
    # A slot is a node's index among the current level's nodes and all earlier leaves.
    rows = slots = addresses = np.arange(trees)
    sizes = np.full(trees, sample_size)
    slot_count = trees
    avg_path_lengths = _average_path_length(np.arange(sample_size + 1))
    leaf_path_lengths = np.zeros(trees << depth, np.float32)
    paths = np.zeros((trees, count), np.min_scalar_type(2**depth - 1))
    features, values = [], []

    for level in range(depth + 1):
        features.append(np.full(len(sizes), LEAF, np.int8))
        values.append(sizes.astype(np.float64))
        leaf_path_lengths[addresses << (depth - level)] = (
            level + avg_path_lengths
        ).take(sizes)
        if level == depth:
            break
        nodes = np.flatnonzero(sizes > 1)
        draws = (
            _stratified_uniform(rng, slot_count).take(slots.take(nodes)) * num_features
        )
        feature = draws.astype(np.int64)
        fractions = draws - feature
        bitsets = bitsets.take(rows.take(nodes), axis=0)
        low, high = rank_index.extremes(bitsets, np.arange(len(nodes)), feature)
        constant_nodes = np.flatnonzero(low == high)
        if len(constant_nodes):
            lows, highs = rank_index.extremes(
                bitsets, constant_nodes, np.arange(num_features)[:, None]
            )
            feature[constant_nodes] = _choose_varying_feature(rng, lows < highs)
            selected = feature[constant_nodes], np.arange(len(constant_nodes))
            low[constant_nodes], high[constant_nodes] = lows[selected], highs[selected]
            if not (is_splittable := low < high).all():
                filtered = (
                    array[is_splittable]
                    for array in (nodes, bitsets, feature, fractions, low, high)
                )
                nodes, bitsets, feature, fractions, low, high = filtered

        thresholds = _split_thresholds(low, high, fractions)
        features[-1][nodes], values[-1][nodes] = feature, thresholds
        children = rank_index.divide(bitsets, feature, thresholds)
        addresses = addresses.take(nodes)
        _append_path_bits(
            paths, children[1, :, -1], *_tree_split_offsets(addresses >> level)
        )

        left_sizes = np.einsum(
            "ij->i", np.bitwise_count(children[0, :, 0]), dtype=np.int64
        )
        bitsets, splits = children.reshape(-1, *bitsets.shape[1:]), np.arange(
            len(nodes)
        )
        slots = slots.take(nodes) + splits
        slot_count = slot_count + len(nodes)
        rows = _interleave(splits, splits + len(nodes))
        slots = _interleave(slots, slots + 1)
        sizes = _interleave(left_sizes, sizes.take(nodes) - left_sizes)
        addresses = _interleave(2 * addresses, 2 * addresses + 1)

    scores = np.empty(count)
    scores[canonical_order] = _anomaly_scores(leaf_path_lengths, paths, sample_size)
    return (
        Forest(trees, sample_size, np.concatenate(features), np.concatenate(values)),
        scores,
    )


class _RankedBitsets:
    """Bitsets for small point sets: one row per feature in rank order, plus one in input order."""

    def __init__(self, points: np.ndarray) -> None:
        num_features, count = points.shape
        self._order = np.vstack([np.argsort(points, axis=1), np.arange(count)])
        self._values = np.take_along_axis(points, self._order[:-1], axis=1)
        self._words = math.ceil(count / 64)

        bit_indices = (
            np.argsort(self._order, axis=1).T.take(self._order[:-1], axis=0).ravel()
        )
        one_hot = np.zeros((num_features, count, num_features + 1, self._words), "<u8")
        word_indices = np.arange(len(bit_indices)) * self._words + (bit_indices >> 6)
        one_hot.ravel()[word_indices] = 1 << (bit_indices & 63).astype(np.uint64)
        prefix_masks = np.bitwise_or.accumulate(one_hot, axis=1, out=one_hot)
        self._up_to_rank = prefix_masks.reshape(-1, *one_hot.shape[2:])

        # Merge all feature values so one binary search finds a threshold's rank on any feature.
        merged_order = np.argsort(self._values, axis=None)
        feature = np.arange(num_features)[:, None]
        self._all_values = self._values.take(merged_order)
        self._rank_at = (merged_order // count == feature).cumsum(axis=1) + (
            feature * count - 1
        )

    def sets_of(self, sample_mask: np.ndarray) -> np.ndarray:
        """Build each tree's root bitsets: its sample in each feature's order, then all points."""
        count, trees = sample_mask.shape
        bits = np.zeros((len(self._order), self._words * 64, trees), np.uint8)
        bits[:-1, :count], bits[-1, :count] = (
            sample_mask.take(self._order[:-1], axis=0),
            1,
        )
        packed = sum(bits[:, bit::8] << bit for bit in range(8))
        return np.ascontiguousarray(packed.transpose(2, 0, 1)).view("<u8")

    def extremes(
        self, bitsets: np.ndarray, nodes: np.ndarray, feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum of ``feature`` in each given node's sample."""
        rows = nodes * len(self._order) + feature
        words = bitsets.reshape(-1, self._words)
        is_nonzero = words.take(rows, axis=0) != 0
        first = is_nonzero.argmax(axis=-1)
        last = self._words - 1 - is_nonzero[..., ::-1].argmax(axis=-1)
        first_word, last_word = (
            words.take(rows * self._words + index) for index in (first, last)
        )
        low = 64 * first + np.bitwise_count(~first_word & (first_word - 1))
        # Clear the bit below the highest set bit so the float cast cannot round up to a power of 2.
        high = (
            64 * last
            + np.frexp((last_word & ~(last_word >> 1)).astype(np.float64))[1]
            - 1
        )
        start = feature * self._values.shape[1]
        return self._values.take(start + low), self._values.take(start + high)

    def divide(
        self, bitsets: np.ndarray, feature: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Split the bitsets into left (<= threshold) and right (> threshold) children."""
        positions = self._all_values.searchsorted(thresholds, "right") - 1
        ranks = self._rank_at.take(feature * len(self._all_values) + positions)
        children = np.empty((2, *bitsets.shape), bitsets.dtype)
        self._up_to_rank.take(ranks, axis=0, out=children[0], mode="clip")
        children[0] &= bitsets
        np.bitwise_xor(bitsets, children[0], out=children[1])
        return children


def _zero_constant_features(points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(points.std(axis=1, keepdims=True) < MIN_STD, 0.0, points)


def _split_thresholds(
    low: np.ndarray, high: np.ndarray, fractions: np.ndarray
) -> np.ndarray:
    thresholds = low * (1 - fractions) + high * fractions
    # Guard against rounding errors that would leave either child empty.
    return np.where((low <= thresholds) & (thresholds < high), thresholds, low)


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(left), left.dtype)
    result[::2], result[1::2] = left, right
    return result


def _max_depth(sample_size: int) -> int:
    return math.ceil(math.log2(sample_size))


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of further splits to isolate a point in a node of each size."""
    clamped = np.maximum(sizes, 3)
    estimate = 2 * (np.log(clamped - 1) + np.euler_gamma) - 2 * (clamped - 1) / clamped
    return np.where(sizes > 2, estimate, sizes == 2)


def _draw_samples(
    rng: np.random.Generator, count: int, trees: int, size: int
) -> np.ndarray:
    """Sample ``size`` points per tree without replacement, reshuffling when too few remain."""
    trees_per_permutation = count // size
    permutations = rng.permuted(
        np.tile(np.arange(count), (math.ceil(trees / trees_per_permutation), 1)), axis=1
    )
    return permutations[:, : trees_per_permutation * size].ravel()[: trees * size]


def _sample_membership_mask(
    rng: np.random.Generator, seed: int, count: int, trees: int, size: int
) -> np.ndarray:
    """Return the point-by-tree sample mask, cached by seed and shape. Requires a fresh ``rng``."""
    cache_key = seed, count, trees, size
    if not (cache_entry := _SAMPLE_CACHE.get(cache_key)):
        sample_ids = _draw_samples(rng, count, trees, size)
        sample_mask = np.zeros((count, trees), bool)
        sample_mask.ravel()[sample_ids * trees + np.arange(trees).repeat(size)] = True
        if len(_SAMPLE_CACHE) >= SAMPLE_CACHE_SIZE:
            _SAMPLE_CACHE.clear()
        cache_entry = _SAMPLE_CACHE[cache_key] = (
            np.packbits(sample_mask),
            rng.bit_generator.state,
        )
    packed, rng.bit_generator.state = cache_entry
    return np.unpackbits(packed, count=count * trees).reshape(count, trees)


def _stratified_uniform(rng: np.random.Generator, count: int) -> np.ndarray:
    """Draw one uniform value from each of ``count`` equal strata of [0, 1), in random order.

    Each tree stays fully random, but the forest as a whole cannot undersample a feature by chance.
    """
    return (rng.permutation(count) + rng.random(count)) / count


def _choose_split_features(
    rng: np.random.Generator, points: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Pick a random non-constant feature per segment of points, or any if all are constant."""
    low, high = (
        ufunc.reduceat(points, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    return _choose_varying_feature(rng, low < high)


def _choose_varying_feature(
    rng: np.random.Generator, is_varying: np.ndarray
) -> np.ndarray:
    return np.argmax(is_varying + rng.random(is_varying.shape), axis=0)


class _Level(NamedTuple):
    """The split nodes at one level and the trees they belong to.

    ``places`` indexes the previous level's children, ordered with all left children first.
    """

    places: np.ndarray
    nodes: np.ndarray
    trees: np.ndarray
    first_of_tree: np.ndarray


def _build_level_layout(forest: Forest) -> tuple[list[_Level], np.ndarray]:
    """Return the split nodes of each level and the path lengths indexed by leaf address.

    An address is the tree index followed by one bit per level, set for a right branch.
    """
    depth = _max_depth(forest.sample_size)
    avg_path_lengths = _average_path_length(np.arange(forest.sample_size + 1))
    addresses = np.arange(forest.trees)
    offset = 0
    levels = []
    leaf_path_lengths = np.zeros(forest.trees << depth, np.float32)
    for level in range(depth + 1):
        is_leaf = forest.node_features[offset : offset + len(addresses)] == LEAF
        leaves = np.flatnonzero(is_leaf)
        splits = np.flatnonzero(~is_leaf)
        leaf_sizes = forest.node_values[offset + leaves].astype(np.intp)
        leaf_path_lengths[addresses[leaves] << (depth - level)] = (
            level + avg_path_lengths.take(leaf_sizes)
        )
        positions = (
            (splits >> 1) + (splits & 1) * (len(addresses) // 2) if level else splits
        )
        levels.append(
            _Level(
                positions,
                offset + splits,
                *_tree_split_offsets(addresses[splits] >> level),
            )
        )
        offset += len(addresses)
        addresses = 2 * addresses[splits]
        addresses = _interleave(addresses, addresses + 1)
    return levels[:depth], leaf_path_lengths


def _tree_split_offsets(split_tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of trees that have splits and the offset of each tree's first split."""
    split_counts = np.bincount(split_tree_ids)
    trees = np.flatnonzero(split_counts)
    return trees, (split_counts.cumsum() - split_counts)[trees]


def _traverse_trees(
    forest: Forest, levels: list[_Level], points: np.ndarray
) -> np.ndarray:
    """Return each point's path in each tree, using bitsets to route 64 points per operation."""
    count = points.shape[1]
    prefix_masks, left_mask_indices = _left_child_bitsets(forest, points)
    bitsets = np.tile(prefix_masks[-1], (forest.trees, 1))
    paths = np.zeros((forest.trees, count), np.min_scalar_type(2 ** len(levels) - 1))
    for level in levels:
        bitsets = bitsets.take(level.places, axis=0)
        children = np.empty((2, *bitsets.shape), bitsets.dtype)
        np.bitwise_and(
            bitsets,
            prefix_masks.take(left_mask_indices[level.nodes], axis=0),
            out=children[0],
        )
        right_bitsets = np.bitwise_xor(bitsets, children[0], out=children[1])
        _append_path_bits(paths, right_bitsets, level.trees, level.first_of_tree)
        bitsets = children.reshape(-1, prefix_masks.shape[1])
    return paths


def _append_path_bits(
    paths: np.ndarray,
    right_bitsets: np.ndarray,
    trees: np.ndarray,
    tree_offsets: np.ndarray,
) -> None:
    """Append one level's bit to ``paths`` in place, set for points that took a right branch."""
    right_mask = np.bitwise_or.reduceat(right_bitsets, tree_offsets).view(np.uint8)
    paths += paths
    paths[trees] |= np.unpackbits(
        right_mask, axis=1, count=paths.shape[1], bitorder="little"
    )


def _anomaly_scores(
    leaf_path_lengths: np.ndarray, paths: np.ndarray, sample_size: int
) -> np.ndarray:
    addresses = (np.arange(len(paths)) << _max_depth(sample_size))[:, None] + paths
    mean_lengths = leaf_path_lengths.take(addresses).mean(axis=0, dtype=np.float64)
    return np.exp2(-mean_lengths / _average_path_length(np.array(sample_size)))


def _left_child_bitsets(
    forest: Forest, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the k smallest points per feature, and each split's left-child mask index."""
    num_features, count = points.shape
    one_hot = np.zeros((num_features, count + 1, math.ceil(count / 64)), "<u8")
    left_mask_indices = np.zeros(len(forest.node_features), np.intp)
    for feature, values in enumerate(points):
        order = np.argsort(values)
        one_hot[feature, np.arange(1, count + 1), order // 64] = 1 << (
            order % 64
        ).astype(np.uint64)
        splits = np.flatnonzero(forest.node_features == feature)
        left_counts = np.searchsorted(
            values[order], forest.node_values[splits], "right"
        )
        left_mask_indices[splits] = feature * (count + 1) + left_counts
    prefix_masks = np.bitwise_or.accumulate(one_hot, axis=1)
    return prefix_masks.reshape(-1, one_hot.shape[2]), left_mask_indices
