"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes that differ early. Suffixes still tied at the shallow depth are duplicates or
near-duplicates, on which quicksort is slow, so a blind trie sorts them with one full comparison each.
"""

import numpy as np

from sluicebox.llm.arrays import enumerate_ragged

SHALLOW_BYTES = 64


def suffix_array(
    suffixes: np.ndarray, bucket_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each bucket. The matrix width must be a multiple of 8.

    Returns the sort order and the longest common prefix (LCP) length, in bytes, of each sorted row and the previous.
    """
    keys = (
        np.ascontiguousarray(suffixes[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64)
    )
    order, ties = _multikey_quicksort(keys, bucket_offsets)
    width = suffixes.shape[1]
    flat_bytes = suffixes.tobytes()
    for start, size in ties:
        rows = order[start : start + size]
        tails = [
            flat_bytes[row * width + SHALLOW_BYTES : (row + 1) * width]
            for row in rows.tolist()
        ]
        rows[:] = rows[_blind_trie_order(tails)]

    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order), width + 1), bool)
    mismatches[1:, :-1] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(
    keys: np.ndarray, bucket_offsets: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the row sort order, and the start and size of each group that ties on all keys.

    Each pass three-way partitions all unsorted groups at once. Only rows equal to the pivot advance to the next key.
    """
    rng = np.random.default_rng(0)
    order, ties = np.arange(len(keys)), []
    start = bucket_offsets[:-1]
    size = np.diff(bucket_offsets)
    depth = np.zeros(len(bucket_offsets) - 1, np.int64)
    while True:
        keys_exhausted = (size > 1) & (depth == keys.shape[1])
        ties += zip(start[keys_exhausted].tolist(), size[keys_exhausted].tolist())
        is_unsorted = (size > 1) & ~keys_exhausted
        if not is_unsorted.any():
            return order, ties
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]

        group, offset = enumerate_ragged(size)
        positions = start[group] + offset
        values = keys[order[positions], depth[group]]
        pivots = keys[order[start + rng.integers(size)], depth][group]
        partition_ids = 3 * group + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(start)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        size = partition_sizes.ravel()
        depth = (depth[:, None] + (0, 1, 0)).ravel()


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the sort order of equal-length strings.

    A leaf is a list of indices of identical strings; an internal node is (depth, children keyed by byte).
    """
    sentinel = {0: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = sentinel[0]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        best_match = strings[node[0]]
        if best_match == string:
            node.append(index)
            continue

        lcp = (
            len(string)
            - ((int.from_bytes(string) ^ int.from_bytes(best_match)).bit_length() + 7)
            // 8
        )
        siblings, edge = sentinel, 0
        while isinstance(node := siblings[edge], tuple) and node[0] < lcp:
            siblings, edge = node[1], string[node[0]]
        if isinstance(node, tuple) and node[0] == lcp:
            node[1][string[lcp]] = [index]
        else:
            siblings[edge] = (lcp, {best_match[lcp]: node, string[lcp]: [index]})

    order, stack = [], [sentinel[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order
