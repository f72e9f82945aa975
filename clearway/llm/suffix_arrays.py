"""Build byte-level suffix arrays per shard and merge them across shards."""

from bisect import bisect_right
from collections import deque
from collections.abc import Sequence

import numpy as np

from clearway.llm.arrays import run_starts

WORD_BYTES = 8
# Number of consecutive positions scanned by each lane of the vectorized Kasai algorithm.
LANE_LENGTH = 512
# Number of windows copied out of the text at a time during a merge.
MERGE_CHUNK = 8192


def words_at(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 64-bit word at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in byte order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by their eight-byte prefix. Each pass sorts only the groups that
    still have ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    A group's rank is its first index in the array.
    """
    size = len(data)
    suffixes = np.arange(size, dtype=np.int32)
    unsorted_idx = suffixes.copy()
    keys = words_at(data, ">u8")[:size].astype(np.uint64)
    # Positions past the end rank lowest, so the shorter of two tied suffixes sorts first.
    ranks = np.arange(size - 1, -WORD_BYTES - 1, -1, dtype=np.int32)
    depth = WORD_BYTES
    while len(unsorted_idx):
        order = np.argsort(keys)
        refined = suffixes[unsorted_idx][order]
        is_group_start = run_starts(keys[order])
        group_ranks = np.maximum.accumulate(np.where(is_group_start, unsorted_idx, 0))
        suffixes[unsorted_idx], ranks[refined] = refined, group_ranks
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted_idx = unsorted_idx[is_tied]
        keys = (group_ranks[is_tied].astype(np.int64) << 32) + ranks[
            refined[is_tied] + depth
        ]
        depth *= 2
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in the array.

    Lengths are capped at ``limit`` bytes. Uses the algorithm of Kasai et al. (2001): in text order,
    each LCP is at least the previous one minus one, so comparison resumes from there. The scan is
    vectorized across many segments (lanes) of the text.
    """
    size = len(data)
    words = words_at(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lcp = np.zeros(size, np.int32)
    position = np.arange(0, size, LANE_LENGTH)
    lane_end = np.minimum(position + LANE_LENGTH, size)
    matched = np.zeros(len(position), np.int64)
    while len(position):
        predecessor = predecessors[position]
        max_lcp = np.minimum(limit, size - np.maximum(position, predecessor))
        matched = np.minimum(matched, max_lcp)
        diff_bits = words[position + matched] ^ words[predecessor + matched]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        matched = np.minimum(matched + equal_bytes, max_lcp)
        lcp[position] = matched
        is_done = (equal_bytes < WORD_BYTES) | (matched == max_lcp)
        position = position + is_done
        matched = np.maximum(matched - is_done, 0)
        is_active = position < lane_end
        position = position[is_active]
        matched = matched[is_active]
        lane_end = lane_end[is_active]
    return lcp[suffixes]


def merge_suffixes(
    data: np.ndarray, runs: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted suffix runs pairwise. Within a run, ``width``-byte prefixes must be unique.

    Returns the merged, deduplicated run and the suffixes whose window appears in multiple runs.
    """
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    prefixes = words_at(data, ">u8")
    queue = deque(runs)
    duplicates = [np.empty(0, np.int64)]
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        insert_idx, is_duplicate = _search_by_prefix(windows, prefixes, left, right)
        duplicates += [left[insert_idx[is_duplicate]], right[is_duplicate]]
        queue.append(np.insert(left, insert_idx[~is_duplicate], right[~is_duplicate]))
    return queue[0], np.concatenate(duplicates)


def _search_by_prefix(
    windows: np.ndarray, prefixes: np.ndarray, run: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search on eight-byte prefixes first, copying full windows only to resolve ties."""
    unused_bits = 8 * max(0, WORD_BYTES - windows.itemsize)
    run_prefixes = prefixes[run] >> unused_bits
    query_prefixes = prefixes[queries] >> unused_bits
    insert_idx, ends = (
        np.searchsorted(run_prefixes, query_prefixes, side)
        for side in ("left", "right")
    )
    tied = np.flatnonzero(insert_idx < ends)
    groups = tied[run_starts(insert_idx[tied])]
    sizes = ends[groups] - insert_idx[groups]
    candidates = np.repeat(ends[groups] - np.cumsum(sizes), sizes) + np.arange(
        sizes.sum()
    )
    is_found = np.zeros(len(queries), bool)
    local_idx, is_found[tied] = _binary_search(windows, run[candidates], queries[tied])
    insert_idx[tied] = np.minimum(
        np.append(candidates, len(run))[local_idx], ends[tied]
    )
    return insert_idx, is_found


def _binary_search(
    windows: np.ndarray, run: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query suffix's insertion index in ``run`` and whether its window was found.

    Both ``run`` and ``queries`` must be sorted by window.
    """
    insert_idx = np.full(len(queries), len(run))
    is_found = np.zeros(len(queries), bool)
    n_processed = 0
    for run_offset in range(0, len(run), MERGE_CHUNK):
        haystack = windows[run[run_offset : run_offset + MERGE_CHUNK]]
        end = bisect_right(queries, haystack[-1], n_processed, key=windows.__getitem__)
        for start in range(n_processed, end, MERGE_CHUNK):
            chunk = slice(start, min(start + MERGE_CHUNK, end))
            needles = windows[queries[chunk]]
            local_idx = np.searchsorted(haystack, needles)
            insert_idx[chunk], is_found[chunk] = (
                run_offset + local_idx,
                haystack[local_idx] == needles,
            )
        n_processed = end
    return insert_idx, is_found
