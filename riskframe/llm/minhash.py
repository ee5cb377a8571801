"""MinHash LSH banding: the probability that two sets share a band key rises steeply with their Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.ragged import Ragged, mix64, odd_multipliers

RECALL = 0.999
MAX_HASHES = 128


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a signature has ``bands`` keys, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = RECALL, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the banding with the fewest false positives that achieves ``recall`` for pairs at the threshold."""
        bandings = [
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        ]
        feasible = [
            banding
            for banding in bandings
            if banding.collision_rate(threshold) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
            )
        below_threshold = np.linspace(0, threshold, 100, endpoint=False)
        return min(
            feasible, key=lambda banding: banding.collision_rate(below_threshold).sum()
        )

    def collision_rate(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that two sets with the given similarity share at least one band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: pa.Array) -> pa.Array:
        """Compute the band keys for each set. Each set must be a non-empty list of 64-bit hashes."""
        members = Ragged.of_lists(sets)
        hashes = members.values.view(np.uint64)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(members), 1))
        for hash_idx, multiplier in enumerate(odd_multipliers(self.bands * self.rows)):
            band = hash_idx // self.rows
            keys[:, band] = mix64(
                keys[:, band]
                + np.minimum.reduceat(hashes * multiplier, members.bounds[:-1])
            )
        return Ragged(
            keys.ravel().view(np.int64), np.arange(len(members) + 1) * self.bands
        ).to_lists()
