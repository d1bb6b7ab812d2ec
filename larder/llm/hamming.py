"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes and prunes a pair as soon as the distance between their
prefixes exceeds the threshold. Spark handles the upper levels: each fingerprint is replicated to
the node pairs it belongs to, and oversized pairs are split at a deeper level. Each task then
traverses one pair of bounded size down to the leaves, so data skew cannot overload a task.

Near the root every node exists and nothing can be pruned, so the threshold is staged. Fingerprints
within distance k differ in at most a bits of the upper half or at most k - 1 - a of the lower half.
The join therefore runs on two tries, one starting with each half, using the tighter threshold for
the first 32 levels (after Mihov and Schulz, "Fast Approximate Search in Large Dictionaries", 2004).
For k = 2, a fingerprint is then replicated to d + 2 pairs at depth d instead of about d * d / 2.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from larder.operators.joins import semi_join, anti_join
from larder.operators.tally import union_all
from larder.sources.scratch import materialize

FINGERPRINT_BITS = 64
HALF_BITS = FINGERPRINT_BITS // 2

# Maximum number of fingerprints a task receives for one node pair.
PAIR_CAPACITY = 4096

# Number of trie levels to descend when splitting an oversized pair.
_STRIDE = 8

_NODE_PAIR_KEY = ["swapped", "flips", "lower_path"]


def find_hamming_edges(
    fingerprints: DataFrame, max_bits: int, capacity: int = PAIR_CAPACITY
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same components as all pairs within ``max_bits``.

    The input must have distinct, non-null ``fingerprint`` values and should be cheap to read twice.
    Each task reduces its matches to star graphs, so it never emits more edges than its input rows.
    """
    if max_bits < 0 or capacity < 2:
        raise ValueError(
            "The budget cannot be negative, and a pair must hold two fingerprints"
        )
    upper_threshold = (max_bits - 1) // 2
    half_thresholds = (upper_threshold, max_bits - 1 - upper_threshold)

    def build_edges(group: pa.Table) -> pa.Table:
        [pair] = group.slice(0, 1).to_pylist()
        values = np.sort(group["value"].to_numpy().view(np.uint64))
        thresholds = [half_thresholds[pair["swapped"]]] * HALF_BITS + [
            max_bits
        ] * HALF_BITS
        distance = (pair["flips"] % 2**FINGERPRINT_BITS).bit_count()
        roots = _find_component_roots(
            len(values), *find_close_pairs(values, pair["depth"], distance, thresholds)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        originals = (
            values << HALF_BITS | values >> HALF_BITS if pair["swapped"] else values
        ).view(np.int64)
        return pa.table(
            {"one": originals[non_roots], "other": originals[roots[non_roots]]}
        )

    partitioned_df = _partition_by_node_pair(
        fingerprints, half_thresholds, max_bits, capacity
    )
    return partitioned_df.groupBy("depth", *_NODE_PAIR_KEY).applyInArrow(
        build_edges, "one long, other long"
    )


def find_close_pairs(
    values: np.ndarray, depth: int, prefix_distance: int, thresholds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of the sorted ``values`` that match under one pair of trie nodes.

    ``thresholds`` gives the maximum cumulative Hamming distance per level. A node is a range of
    ``values``. If ``prefix_distance`` is 0, all values are in one node, which is self-joined.
    """
    size = len(values)
    first_node_size = np.count_nonzero(
        (values ^ values[0]) >> (FINGERPRINT_BITS - depth) == 0
    )
    left = np.array([[0], [first_node_size]])
    right = np.array([[first_node_size], [size]]) if prefix_distance else left
    left, right, distances = _prune_pairs(
        left, right, np.array([prefix_distance]), prefix_distance
    )

    for level in range(depth, FINGERPRINT_BITS):
        if not len(distances):
            break
        zeros_before = np.append(
            0, np.cumsum(values >> (FINGERPRINT_BITS - 1 - level) & 1 == 0)
        )
        (left_0, left_1), (right_0, right_1) = (
            _get_child_nodes(n, zeros_before) for n in (left, right)
        )
        left, right, distances = _prune_pairs(
            np.hstack([left_0, left_1, left_0, left_1]),
            np.hstack([right_0, right_1, right_1, right_0]),
            np.concatenate([distances, distances, distances + 1, distances + 1]),
            thresholds[level],
        )
    return left[0], right[0]


def _prune_pairs(
    left: np.ndarray, right: np.ndarray, distances: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the node pairs within ``threshold`` where some left value precedes a right value.

    This also drops symmetric duplicates and single values paired with themselves.
    """
    non_empty = (left[0] < left[1]) & (right[0] < right[1])
    valid_indices = np.flatnonzero(
        non_empty & (left[0] + 1 < right[1]) & (distances <= threshold)
    )
    return left[:, valid_indices], right[:, valid_indices], distances[valid_indices]


def _get_child_nodes(
    nodes: np.ndarray, zeros_before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = nodes
    splits = starts + zeros_before[ends] - zeros_before[starts]
    return np.stack([starts, splits]), np.stack([splits, ends])


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _partition_by_node_pair(
    fingerprints: DataFrame,
    half_thresholds: Sequence[int],
    max_bits: int,
    capacity: int,
) -> DataFrame:
    """Replicate each ``value`` to its node pairs, with at most ``capacity`` rows per pair.

    A pair is keyed by its trie, ``depth``, the XOR of its prefixes (``flips``) and the lower prefix.
    """
    value = col("fingerprint")
    halves_swapped = shiftleft(value, HALF_BITS).bitwiseOR(
        shiftrightunsigned(value, HALF_BITS)
    )
    members_df = union_all(
        fingerprints.select(
            lit(swapped).alias("swapped"),
            lit(0).cast("long").alias("flips"),
            (halves_swapped if swapped else value).alias("value"),
        )
        for swapped in (False, True)
    )
    # For uniformly distributed fingerprints, the initial depth leaves every pair at most half full.
    depth = 0
    next_depth = max((4 * fingerprints.count() // capacity).bit_length(), 1)
    completed_dfs = []
    while True:
        members_df = _descend(
            members_df, range(depth, next_depth), half_thresholds, max_bits
        )
        oversized_df = materialize(
            members_df.groupBy(*_NODE_PAIR_KEY).count().filter(col("count") > capacity),
            "overfull",
        )
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, members_df])
        completed_dfs.append(anti_join(members_df, oversized_df, _NODE_PAIR_KEY))
        members_df = materialize(
            semi_join(members_df, oversized_df, _NODE_PAIR_KEY), "members"
        )
        depth = next_depth
        next_depth = min(next_depth + _STRIDE, FINGERPRINT_BITS)


def _descend(
    members_df: DataFrame, levels: range, half_thresholds: Sequence[int], max_bits: int
) -> DataFrame:
    """Descend through ``levels``, exploding each row into the node pairs within the threshold."""
    bits = [1 << (FINGERPRINT_BITS - 1 - level) for level in levels]

    def build_flip_masks(half_threshold: int) -> Column:
        max_flips = half_threshold if levels.stop <= HALF_BITS else max_bits
        masks = [
            sum(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ]
        return array(*(lit(_to_signed_int64(mask)) for mask in masks)).cast(
            "array<long>"
        )

    def select_by_trie(original: Column | int, swapped: Column | int) -> Column:
        return when(col("swapped"), swapped).otherwise(original)

    flips = col("flips")
    prefix = col("value").bitwiseAND(-1 << (FINGERPRINT_BITS - levels.stop))
    return (
        members_df.withColumn(
            "new_flips",
            explode(select_by_trie(*map(build_flip_masks, half_thresholds))),
        )
        .select("swapped", flips.bitwiseOR(col("new_flips")).alias("flips"), "value")
        .filter(bit_count(flips) <= max_bits)
        .filter(
            bit_count(shiftrightunsigned(flips, HALF_BITS))
            <= select_by_trie(*half_thresholds)
        )
        .withColumn("lower_path", least(prefix, prefix.bitwiseXOR(flips)))
        .withColumn("depth", lit(levels.stop))
    )


def _to_signed_int64(value: int) -> int:
    return value - 2**FINGERPRINT_BITS if value >> (FINGERPRINT_BITS - 1) else value
