"""Compute word shingle sets for a text column, as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clearway.llm.arrays import GOLDEN_GAMMA, mix64, run_starts


def shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct shingles of ``shingle_words`` words.

    ASCII letters are lowercased first. A text with fewer words yields a single shingle, and a
    text with no words yields none.
    """
    hashes, bounds = _word_hashes(texts)
    shingle_hashes = _window_hashes(hashes, shingle_words)
    sets = []
    for start, end in pairwise(bounds.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(_window_hashes(hashes[start:end], max(1, end - start)))
    return sets


def _word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    words = tokens.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    non_empty_idx = np.flatnonzero(pc.binary_length(tokens.values).to_numpy())
    bounds = np.searchsorted(non_empty_idx, tokens.offsets.to_numpy())
    return hashes[words.indices.to_numpy()[non_empty_idx]], bounds


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
