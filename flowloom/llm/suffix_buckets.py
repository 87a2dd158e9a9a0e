"""Suffix array bucket-pointer refinement (Schürmann and Stoye, 2007), and q-gram minimizers for partitioning."""

import numpy as np

from flowloom.llm.hashing import RollingHash

_PACKED_BYTES = 8


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes (at least 8).

    Two suffixes of at least that length have the same pointer if and only if their first ``depth`` bytes match.
    Suffixes are initially bucketed by their first 8-gram. Each bucket with multiple suffixes is then sorted by
    the pointers of the suffixes at a later offset. Those pointers were refined in the previous pass, so each
    pass doubles the sorted depth without rereading the data.
    """
    size = len(data)
    padded = np.frombuffer(data + bytes(_PACKED_BYTES), np.uint8)
    keys = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
    pointers = np.zeros(size + depth, np.int64)
    suffixes = np.arange(size)
    ranks = np.arange(1, size + 1)
    sorted_depth = _PACKED_BYTES
    while True:
        order = np.argsort(
            keys, kind="stable" if sorted_depth > _PACKED_BYTES else "quicksort"
        )
        suffixes, keys = suffixes[order], keys[order]
        is_bucket_start = np.append(True, keys[1:] != keys[:-1])
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        if sorted_depth == depth or not len(suffixes):
            return pointers[:size] - 1
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        sorted_depth += offset


def find_minimizers(
    data: bytes, gram_bytes: int, grams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each q-gram and the position of the leftmost minimum hash in each sliding window.

    A minimizer depends only on the bytes in its window, so equal substrings select the same q-gram.
    """
    gram_hashes = RollingHash(np.frombuffer(data, np.uint8)).of_length(gram_bytes)
    packed_keys = np.full(
        -(-len(gram_hashes) // grams_per_window) * grams_per_window,
        np.iinfo(np.uint64).max,
    )
    packed_keys[: len(gram_hashes)] = gram_hashes >> np.uint64(32) << np.uint64(
        32
    ) | np.arange(len(gram_hashes), dtype=np.uint64)
    # A window is a suffix of one block plus a prefix of the next, so two cumulative minima cover every window.
    blocks = packed_keys.reshape(-1, grams_per_window)
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()[
        grams_per_window - 1 : len(gram_hashes)
    ]
    return gram_hashes, np.minimum(suffix_min[: len(prefix_min)], prefix_min).astype(
        np.uint32
    )
