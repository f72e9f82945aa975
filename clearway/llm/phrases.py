"""Extract phrases (word n-grams) from passages and find byte-identical duplicates."""

import numpy as np

from clearway.llm.arrays import to_binary_array, run_starts
from clearway.llm.passages import Passages, Windows

WHITE_SPACE = " \t\n\v\f\r"
IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def extract_phrases(passages: Passages, n_words: int) -> Windows:
    """Return all phrases in order, each from the start of its first word to the end of its last."""
    begins, ends = _word_bounds(passages)
    ends = ends[n_words - 1 :]
    begins = begins[: len(ends)]
    in_bounds = (
        ends <= passages.bounds[np.searchsorted(passages.bounds, begins, "right")]
    )
    return begins[in_bounds], (ends - begins)[in_bounds]


def merge_phrases(
    passages: Passages, positions: np.ndarray, n_words: int
) -> tuple[Windows, Windows]:
    """Return each phrase's first occurrence, and all occurrences of duplicated phrases.

    ``positions`` holds the start positions of the phrases to compare, in ascending order.
    """
    begins, ends = _word_bounds(passages)
    first_words = np.searchsorted(begins, positions)
    widths = ends[first_words + n_words - 1] - positions
    ranks = (
        _rank_phrases(passages.data, begins, ends, n_words)[first_words]
        if len(positions)
        else positions
    )
    unique = np.unique_all(ranks)
    first_indices = np.sort(unique.indices)
    is_repeated = unique.counts[unique.inverse_indices] > 1
    return (positions[first_indices], widths[first_indices]), (
        positions[is_repeated],
        widths[is_repeated],
    )


def _word_bounds(passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end position of each word. Words never cross passage boundaries."""
    in_word = IS_WORD_BYTE[passages.data]
    is_boundary = np.append(run_starts(in_word), True)
    is_boundary[passages.bounds] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def _rank_phrases(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return an integer key for the phrase starting at each word, shared only by identical phrases.

    As in prefix doubling, a longer phrase's key is built from the ranks of shorter phrases, but
    here as many ranks as fit are packed into one integer. The shorter phrases overlap by one word
    so that all whitespace is compared too.
    """
    tokens = to_binary_array(
        data, np.column_stack([begins, ends]).ravel()
    ).dictionary_encode()
    tokens = tokens.indices.to_numpy().astype(np.int64)
    words, separators = tokens[::2], tokens[1::2]
    keys = _dense_rank(words[:-1] << 32 | separators) << 32 | words[1:]
    prefix_len = 2
    while prefix_len < n_words:
        keys = ranks = _dense_rank(keys)
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranked_len = prefix_len
        for _ in range(63 // rank_bits - 1):
            prefix_len = min(prefix_len + ranked_len - 1, n_words)
            next_ranks = ranks[prefix_len - ranked_len :]
            keys = keys[: len(next_ranks)] << rank_bits | next_ranks
    return keys


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]
