"""MinHash permutations and LSH banding parameters for a target recall."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from farehouse.llm.words import GOLDEN_RATIO_64, mix


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` min-hashes match in any of the ``bands``."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def with_rows(cls, rows: int, similarity: float, recall: float) -> Banding:
        """Return the banding with the fewest bands that achieves ``recall`` at the given Jaccard similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity must lie in (0, 1] and the recall in (0, 1)"
            )
        return cls(
            (
                1
                if similarity == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            ),
            rows,
        )

    @classmethod
    def choose(cls, similarity: float, recall: float, max_hashes: int) -> Banding:
        """Maximise rows per band to minimise false positives, while achieving ``recall`` within ``max_hashes``."""
        best = cls.with_rows(1, similarity, recall)
        if best.bands > max_hashes:
            raise ValueError(
                f"a recall of {recall} at similarity {similarity} needs {best.bands} hashes"
            )
        while (
            math.prod(candidate := cls.with_rows(best.rows + 1, similarity, recall))
            <= max_hashes
        ):
            best = candidate
        return best


def short_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each hash, used as input to the permutations."""
    return (hashes >> 32).astype(np.uint32)


def permutation_multipliers(banding: Banding) -> np.ndarray:
    """Return an odd multiplier per band and row. Multiplying by an odd number permutes the 32-bit integers."""
    seeds = np.arange(1, math.prod(banding) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    return (short_hashes(mix(seeds)) | 1).reshape(banding)


def band_keys(hashes: np.ndarray, offsets: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute a 64-bit key per band for each set delimited by ``offsets``. Sets must be non-empty."""
    values = short_hashes(hashes)
    keys = np.empty((len(offsets) - 1, banding.bands), np.uint64)
    permuted = np.empty_like(values)
    for band, multipliers in enumerate(permutation_multipliers(banding)):
        key = np.full(len(keys), band, np.uint64)
        for multiplier in multipliers:
            key = mix(
                key * GOLDEN_RATIO_64
                + np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), offsets[:-1]
                )
            )
        keys[:, band] = key
    return keys
