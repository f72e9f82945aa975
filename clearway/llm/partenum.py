"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Two similar sets differ in a bounded number of features. The feature domain is hashed into so many
*groups* that one of them must hold at most ``misses`` of these differences. Each group is hashed
into ``parts`` parts, and every choice of all but ``misses`` parts gives a signature: the set's
features in those parts. One choice avoids the differences, so the two sets share its signature.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from clearway.llm.arrays import GOLDEN_GAMMA, mix64

# Size bands end at this size and at each doubling of it.
MIN_BAND_SIZE = 32
# Groups beyond the fewest that would do, which let a set pass over its commonest signatures.
EXTRA_GROUPS_PERCENT = 25
# The crowding of a signature without features, which unrelated sets share: above any count's.
EMPTY_CROWDING = 64


@dataclass(frozen=True)
class Signatures:
    """The signatures of one set in one band, group after group."""

    values: np.ndarray
    is_empty: np.ndarray
    max_distance: int


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme under which sets of ``min_percent`` similarity or more always meet."""

    min_percent: int = 75
    parts: int = 3
    misses: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 <= self.misses < self.parts):
            raise ValueError("Need 0 < min_percent <= 100 and 0 <= misses < parts")

    def are_similar(self, n_common, size_a, size_b):
        """The exact test, on numbers, arrays or columns."""
        return 100 * n_common >= self.min_percent * (size_a + size_b - n_common)

    def signatures(self, features: np.ndarray) -> list[Signatures]:
        """Sign a set for each band that the smaller set of a similar pair with it can lie in."""
        if not len(features):
            return []
        least_partner = -(-len(features) * self.min_percent // 100)
        bands = range(_band_index(least_partner), _band_index(len(features)) + 1)
        return [self._sign(features, band) for band in bands]

    def rarest_sufficient(self, signed: Signatures, crowding: np.ndarray) -> np.ndarray:
        """The places of a set's rarest signatures, up to the first that no partner can miss too.

        One difference may spoil some signatures of a group; spoiling all takes ``misses + 1``.
        Every set ranks signatures alike, so the first that two partners share is kept by both.
        """
        order = np.lexsort((signed.values, crowding))
        turn = np.empty_like(order)
        turn[order] = np.arange(len(order))
        turns_by_group = turn.reshape(-1, len(self._choices))
        differences = np.zeros(len(order), np.int64)
        differences[turns_by_group.min(axis=1)] = 1
        differences[turns_by_group.max(axis=1)] += self.misses
        return order[
            : np.searchsorted(differences.cumsum(), signed.max_distance, "right") + 1
        ]

    @cached_property
    def _choices(self) -> np.ndarray:
        """A row of zeros and ones for each choice of parts."""
        chosen = combinations(range(self.parts), self.parts - self.misses)
        return np.array(
            [np.isin(range(self.parts), parts) for parts in chosen], np.uint64
        )

    def _max_distance(self, smaller_size: int) -> int:
        """The most features in which a set can differ from a similar one that is no smaller."""
        return smaller_size * (100 - self.min_percent) // self.min_percent

    def _sign(self, features: np.ndarray, band: int) -> Signatures:
        band_size = MIN_BAND_SIZE << band
        fewest_groups = self._max_distance(band_size) // (self.misses + 1) + 1
        n_groups = fewest_groups * (100 + EXTRA_GROUPS_PERCENT) // 100 + 1
        # Features are uniform hashes, so their sum stands for a subset, and is zero for none.
        part_sums = np.zeros(n_groups * self.parts, np.uint64)
        np.add.at(
            part_sums,
            ((features >> 32) * len(part_sums) >> 32).view(np.int64),
            features,
        )
        sums = (part_sums.reshape(n_groups, self.parts) @ self._choices.T).ravel()
        labels = (
            np.arange(band << 40, (band << 40) + len(sums), dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        max_distance = self._max_distance(min(len(features), band_size))
        return Signatures(mix64(sums + labels), sums == 0, max_distance)


def _band_index(size: int) -> int:
    return ((size - 1) // MIN_BAND_SIZE).bit_length()
