"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over many small buckets.

Suffixes are not moved. Each has a *rank*, the suffix array index at which its group starts.
Sorting refines the groups until only suffixes that are equal up to the depth limit share a rank.
Groups are split by their leading bytes, then by multikey quicksort to a shallow depth. The
remaining groups, which have long common prefixes, are sorted with blind tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketloom.llm.batches import find_run_starts

LEADING_BYTES = 4
KEY_BYTES = 8
SHALLOW_KEYS = 2

# Suffix pairs compared per step, sized to fit in one core's cache.
PAIRS_PER_STEP = 512


def rank_suffixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's zero-based minimum rank, by bucket and then its first ``depth`` bytes.

    Args:
        data: The text.
        starts: Start offset of each suffix. Each suffix must have at least ``depth`` bytes.
        buckets: Bucket of each suffix. Buckets must be contiguous, and their order is preserved.
        depth: Prefix length to compare. Suffixes with equal prefixes get the same rank.
    """
    keys_by_offset = np.ndarray(len(data), ">u8", data + bytes(KEY_BYTES), strides=1)
    n_leading = min(LEADING_BYTES, depth - 1)
    n_keys = min(SHALLOW_KEYS, (depth - 1 - n_leading) // KEY_BYTES)
    shallow_depth = n_leading + n_keys * KEY_BYTES

    first_bytes = (keys_by_offset[starts] >> 8 * (KEY_BYTES - n_leading)).astype(
        np.int64
    )
    ranks = _min_ranks(_group_start_indices(buckets) << 8 * n_leading | first_bytes)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    tied = _multikey_quicksort(keys_by_offset[n_leading:], starts, ranks, tied, n_keys)
    tails = sliding_window_view(
        np.frombuffer(data, np.uint8, offset=shallow_depth), depth - shallow_depth
    )
    _sort_in_blind_tries(tails, starts, ranks, tied)
    return ranks


def _multikey_quicksort(
    keys_by_offset: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    indices: np.ndarray,
    n_keys: int,
) -> np.ndarray:
    """Refine the ranks at ``indices`` by the next ``n_keys`` keys and return the remaining ties.

    Each pass does a three-way partition of every group around a pivot, and the equal partition
    advances to its next key. A key is eight bytes, read as one big-endian integer.
    """
    # The pivot is the last element of each group, so shuffle to guard against sorted input.
    indices = np.random.default_rng(0).permutation(indices)
    depths = np.zeros(len(indices), np.int64)
    pivot_by_group = np.empty(len(starts), np.int64)
    tied = []
    while True:
        tied.append(indices[depths == n_keys])
        indices = indices[depths < n_keys]
        depths = depths[depths < n_keys]
        if not len(indices):
            return np.concatenate(tied)
        groups = ranks[indices]
        keys = keys_by_offset[starts[indices] + KEY_BYTES * depths]
        pivot_by_group[groups] = np.arange(len(indices))
        pivots = pivot_by_group[groups]
        is_equal = keys == keys[pivots]
        is_greater = keys > keys[pivots]
        partitions = 3 * pivots + is_equal + 2 * is_greater
        sizes = np.bincount(partitions)
        ranks[indices] += (is_equal | is_greater) * sizes[
            3 * pivots
        ] + is_greater * sizes[3 * pivots + 1]
        is_tied = sizes[partitions] > 1
        indices = indices[is_tied]
        depths = (depths + is_equal)[is_tied]


def _sort_in_blind_tries(
    tails: np.ndarray, starts: np.ndarray, ranks: np.ndarray, indices: np.ndarray
) -> None:
    """Sort each group of tied suffixes with a blind trie, adding one path to every trie per pass.

    A blind trie stores no edge labels, only the offsets where suffixes diverge and the bytes there.
    One comparison with a leaf therefore shows where a suffix branches off the path to that leaf,
    however long their common prefix. Branches are ranked in order and expanded in the next pass.
    """
    leaf_by_trie = np.empty(len(starts), np.int64)
    length = tails.shape[1]
    while len(indices):
        trie_ids = ranks[indices]
        suffix_starts = starts[indices]
        leaf_by_trie[trie_ids] = suffix_starts
        leaves = leaf_by_trie[trie_ids]
        offsets = _first_differences(tails, suffix_starts, leaves)
        suffix_byte = tails[suffix_starts, offsets]
        leaf_byte = tails[leaves, offsets]
        # Branches less than the leaf sort by ascending offset, greater ones by descending offset.
        branch_position = np.select(
            [suffix_byte < leaf_byte, suffix_byte > leaf_byte],
            [offsets, 2 * length - offsets],
            length,
        )
        branch_keys = (
            trie_ids * (2 * length + 1) + branch_position
        ) * 256 + suffix_byte

        order = np.argsort(branch_keys)
        indices = indices[order]
        group_starts = _group_start_indices(branch_keys[order])
        ranks[indices] += group_starts - _group_start_indices(trie_ids[order])
        indices = indices[
            (np.bincount(group_starts)[group_starts] > 1)
            & (branch_position[order] != length)
        ]


def _first_differences(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch in each pair of tails, or zero if they are equal."""
    offsets = np.zeros(len(left), np.int64)
    pairs = np.flatnonzero(left != right)
    for start in range(0, len(pairs), PAIRS_PER_STEP):
        chunk = pairs[start : start + PAIRS_PER_STEP]
        offsets[chunk] = (tails[left[chunk]] != tails[right[chunk]]).argmax(axis=1)
    return offsets


def _min_ranks(values: np.ndarray) -> np.ndarray:
    """Return the number of strictly smaller values for each value."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = _group_start_indices(values[order])
    return ranks


def _group_start_indices(groups: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    run_starts = find_run_starts(groups)
    return np.repeat(run_starts, np.diff(run_starts, append=len(groups)))
