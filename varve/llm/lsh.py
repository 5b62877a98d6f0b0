"""Multi-probe p-stable locality-sensitive hashing (LSH) for unit vectors (Datar et al., 2004; Lv et al., 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into slots. A bucket key
combines the slots of several hashes. A neighbour outside the query's bucket is most likely in an adjacent slot
where the query is close to a boundary, so perturbed buckets can be ranked by success probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from varve.llm.batches import concat_ranges

# Slot width as a multiple of the typical neighbour distance.
SLOT_WIDTH = 2.5
VECTORS_PER_STEP = 1024
QUERIES_PER_STEP = 64

_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _GRID])
_STEPS = np.array([-1, 0, 1])


@dataclass(frozen=True)
class LshParams:
    """LSH configuration: number of `tables`, `hashes` per table, `probes` per query and expected neighbour `radius`.

    With `hashes=0` there is a single bucket and the search is exhaustive.
    """

    tables: int
    hashes: int
    probes: int
    radius: float
    seed: int = 42

    def _functions(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate projections, offsets and the coefficients that hash a table and its slots to a 64-bit bucket key."""
        rng = np.random.default_rng(self.seed)
        projections = rng.standard_normal((dimension, self.tables * self.hashes)) / (
            SLOT_WIDTH * self.radius
        )
        coeffs = rng.integers(-(2**63), 2**63, (self.tables, self.hashes + 1))
        return projections, rng.random(self.tables * self.hashes), coeffs

    def _locate(
        self, vectors: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-table bucket keys, fractional slot positions and hash coefficients for each batch of vectors."""
        projections, offsets, coeffs = self._functions(vectors.shape[1])
        for start in range(0, len(vectors), batch_size):
            projected = vectors[start : start + batch_size] @ projections + offsets
            slots, fractions = np.divmod(
                projected.reshape(len(projected), self.tables, self.hashes), 1
            )
            yield coeffs[:, 0] + (slots.astype(np.int64) * coeffs[:, 1:]).sum(
                axis=2
            ), fractions, coeffs[:, 1:]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return np.concatenate(
            [buckets for buckets, _, _ in self._locate(vectors, VECTORS_PER_STEP)]
        )

    def probe_sequences(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the buckets to probe across all tables for each query, in descending order of success probability.

        The hashes are independent, so a beam search that adds one hash at a time finds each table's best
        perturbations. Each table contributes up to twice the average number of probes per table.
        """
        beam_width = math.ceil(2 * self.probes / self.tables)
        for base_buckets, fractions, coeffs in self._locate(queries, QUERIES_PER_STEP):
            boundaries = (np.arange(-1, 3) - fractions[..., None]) * SLOT_WIDTH
            slot_probs = np.diff(np.interp(boundaries, _GRID, _NORMAL_CDF))
            buckets = base_buckets[..., None]
            probs = np.ones((*base_buckets.shape, 1))
            for hash_idx in range(self.hashes):
                perturbations = coeffs[:, hash_idx, None] * _STEPS
                buckets = (buckets[..., None] + perturbations[:, None, :]).reshape(
                    *base_buckets.shape, -1
                )
                probs = (
                    probs[..., None] * slot_probs[:, :, hash_idx, None, :]
                ).reshape(buckets.shape)
                if buckets.shape[2] > beam_width:
                    top_idx = np.argpartition(-probs, beam_width, axis=2)[
                        ..., :beam_width
                    ]
                    buckets = np.take_along_axis(buckets, top_idx, 2)
                    probs = np.take_along_axis(probs, top_idx, 2)
            order = np.argsort(-probs.reshape(len(base_buckets), -1), axis=1)[
                :, : self.probes
            ]
            yield from np.take_along_axis(
                buckets.reshape(len(base_buckets), -1), order, 1
            )

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index `vectors` and yield the sorted, distinct row indices in each query's probed buckets."""
        buckets = self.buckets(vectors).ravel()
        order = np.argsort(buckets)
        buckets = buckets[order]
        rows = order // self.tables
        for sequence in self.probe_sequences(queries):
            starts = np.searchsorted(buckets, sequence)
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[
                rows[
                    concat_ranges(
                        starts, np.searchsorted(buckets, sequence, "right") - starts
                    )
                ]
            ] = True
            yield np.flatnonzero(is_candidate)


EXHAUSTIVE = LshParams(tables=1, hashes=0, probes=1, radius=1.0)
