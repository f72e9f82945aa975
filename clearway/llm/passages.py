"""Text passages concatenated into one buffer, with operations on fixed-width byte windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clearway.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix64
from clearway.llm.suffix_arrays import WORD_BYTES, words_at

# Anchor length in bytes. A hash of the first eight bytes selects about 1 in 32 positions as anchors.
ANCHOR_BYTES = 32
ANCHOR_BITS = 5

# A shared width, or one width per window. Variable-width windows must be sorted by position.
Widths = int | np.ndarray
Windows = tuple[np.ndarray, Widths]


@dataclass(frozen=True)
class Passages:
    """A batch of passages. Passage i is ``data[bounds[i]:bounds[i + 1]]`` and starts at offset
    ``starts[i]`` of the text identified by ``digests[i]``. All positions index into ``data``.
    """

    digests: pa.Array
    starts: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Passages":
        """Build a batch from a table with ``digest``, ``start`` and ``content`` columns."""
        digests = table["digest"].combine_chunks()
        return cls(digests, table["start"].to_numpy(), *flatten_bytes(table["content"]))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor positions and fingerprints. Identical strings have identical anchors."""
        words = words_at(self.data)
        positions = np.flatnonzero(
            words[:-1] * GOLDEN_GAMMA < np.uint64(1 << (64 - ANCHOR_BITS))
        )
        positions = positions[self.fits(ANCHOR_BYTES)[positions]]
        fingerprints = np.zeros(len(positions), np.uint64)
        for offset in range(0, ANCHOR_BYTES, WORD_BYTES):
            fingerprints = mix64(fingerprints + words[positions + offset])
        return positions, fingerprints

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a ``width``-byte window fits within its passage."""
        lengths = np.diff(self.bounds)
        window_counts = np.maximum(lengths - width + 1, 0)
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        return np.repeat(np.tile([True, False], len(lengths)), run_lengths)

    def between(self, anchors: np.ndarray, width: int) -> pa.Table:
        """Return excerpts covering exactly the windows that contain none of the given anchors."""
        begins = np.sort(np.concatenate([self.bounds[:-1], anchors + 1]))
        ends = np.sort(np.concatenate([self.bounds[1:], anchors + ANCHOR_BYTES - 1]))
        fits_window = ends - begins >= width
        return self._excerpts(begins[fits_window], ends[fits_window])

    def around(self, windows: np.ndarray, width: Widths) -> tuple[pa.Table, np.ndarray]:
        """Return the excerpts the windows cover, and the window positions remapped onto them."""
        begins, ends = _covered_ranges(windows, width)
        shifts = np.cumsum(ends - begins) - ends
        remapped = windows + shifts[np.searchsorted(begins, windows, "right") - 1]
        return self._excerpts(begins, ends), remapped

    def spans(self, windows: np.ndarray, width: Widths) -> pa.Table:
        """Return the source text spans the windows cover, as ``digest``, ``start`` and ``end``."""
        begins, ends = _covered_ranges(windows, width)
        digests, starts = self._in_texts(begins)
        return pa.table(
            {"digest": digests, "start": starts, "end": starts + ends - begins}
        )

    def _excerpts(self, begins: np.ndarray, ends: np.ndarray) -> pa.Table:
        digests, starts = self._in_texts(begins)
        view = memoryview(self.data)
        ranges = zip(begins.tolist(), ends.tolist())
        content = pa.array(
            [bytes(view[begin:end]) for begin, end in ranges], pa.binary()
        )
        return pa.table({"digest": digests, "start": starts, "content": content})

    def _in_texts(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        indices = np.searchsorted(self.bounds, positions, "right") - 1
        return (
            self.digests.take(indices),
            self.starts[indices] + positions - self.bounds[indices],
        )


def _covered_ranges(
    windows: np.ndarray, width: Widths
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows into ranges. Windows from different passages never overlap."""
    windows = np.sort(windows).astype(np.int64)
    ends = windows + width
    is_range_start = windows >= np.append(0, ends)[:-1]
    return windows[is_range_start], ends[np.roll(is_range_start, -1)]
