"""Locality-sensitive hashing for Euclidean distance, based on Datar, Immorlica, Indyk and Mirrokni (2004).

Each vector is projected onto a Gaussian direction, randomly shifted and quantised into cells. The closer two vectors
are, the more likely they are to share a cell. Each hash table combines several projections into one bucket key, and
using multiple tables increases the probability that nearby vectors collide.
"""

import math
from dataclasses import dataclass, field
from typing import Self

import numpy as np

CELL_WIDTH_IN_RADII = 6.0
# Expected number of unrelated vectors that collide with a given vector in one table.
FALSE_POSITIVES_PER_BUCKET = 0.02


def collision_chance(distance: float, width: float) -> float:
    """Return the probability that a single projection maps two vectors at this distance to the same cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class StableHashing:
    width: float
    projections: int
    tables: int
    seed: int = 42
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def for_unit_vectors(cls, n_vectors: int, min_cosine: float, recall: float) -> Self:
        """Choose enough projections to separate `n_vectors` unrelated vectors, and enough tables to reach `recall`.

        The recall target applies to pairs exactly at `min_cosine`, for any `n_vectors`. Closer pairs have higher recall.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        width = CELL_WIDTH_IN_RADII * radius
        p_far = collision_chance(math.sqrt(2), width)
        p_near = collision_chance(radius, width)
        projections = math.ceil(
            math.log(FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_far)
        )
        return cls(
            width,
            projections,
            math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections))),
        )

    def _draw(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            self._drawn[dimensions] = (
                rng.standard_normal((dimensions, self.tables * self.projections))
                / self.width,
                rng.random(self.tables * self.projections),
                rng.integers(-(2**63), 2**63, (self.tables, self.projections)),
                rng.integers(-(2**63), 2**63, self.tables),
            )
        return self._drawn[dimensions]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return a bucket key per vector and table. Keys are not shared across tables or vector dimensionalities."""
        directions, shifts, multipliers, table_salts = self._draw(vectors.shape[1])
        cells = (
            np.floor(vectors @ directions + shifts)
            .astype(np.int64)
            .reshape(-1, self.tables, self.projections)
        )
        return np.einsum("vtp,tp->vt", cells, multipliers) + table_salts
