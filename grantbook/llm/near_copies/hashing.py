"""Euclidean p-stable locality-sensitive hashing (Datar et al., 2004), with the number of hashes tuned to the data.

Each hash projects a unit vector onto a Gaussian direction, adds a random shift and rounds down to a multiple of the
bucket width, so nearby vectors usually collide. Several hashes form a bucket key, and multiple tables raise recall.

A *sketch* is a few additional projections, quantised to one byte each. It is shuffled to the buckets instead of the
full vector, and filters out nearly all false collisions before the exact cosine similarity is computed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Allowed collisions with dissimilar vectors, per vector and across all tables.
_COLLISION_BUDGET = 256
_MOST_TABLES, _MOST_HASHES = 1024, 96
_SKETCH_SIZES = (16, 24, 32, 48, 64, 96, 128)
# Allowed false positives per vector after the sketch filter.
_FALSE_CANDIDATE_BUDGET = 0.1
# Fraction of the false-negative budget allocated to the sketches. The rest goes to the tables.
_SKETCH_SHARE = 0.05
# Projections of a unit vector are standard normal, so one byte at this step size covers nearly all values.
_SKETCH_STEP = 1 / 32

# Collision probability of a single hash, by the ratio of its width to the distance between two vectors.
_WIDTH_DISTANCE_RATIOS = np.geomspace(1e-3, 1e9, 4096)
_COLLISION_PROBABILITIES = np.array(
    [
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) / ratio * math.expm1(-(ratio**2) / 2)
        for ratio in _WIDTH_DISTANCE_RATIOS
    ]
)


@dataclass(frozen=True)
class LshTables:
    """A set of ``n_tables`` LSH tables, each using ``n_hashes`` projections with the given bucket ``width``.

    Sketches are ``sketch_bytes`` long, and those of linked vectors are at most ``sketch_distance`` apart.
    """

    width: float
    n_hashes: int
    n_tables: int
    sketch_bytes: int
    sketch_distance: float
    seed: int

    @classmethod
    def plan(
        cls,
        min_cosine: float,
        recall: float,
        n_vectors: int,
        seed: int,
        distances: Sequence[float] = (),
    ) -> LshTables:
        """Choose the fewest tables that reach ``recall`` at the threshold and keep false collisions linear.

        ``distances`` are sampled from random pairs of the ``n_vectors``; if there are none, vectors are assumed to
        be orthogonal. They affect only cost, never recall. Pairs within twice the threshold distance do not count
        as false collisions, since no hash could separate them.
        """
        radius = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        far_distances = np.extract(np.greater(distances, 2 * radius), distances)
        counts, edges = np.histogram(
            far_distances if len(far_distances) else [math.sqrt(2)], 200, (0, 2.001)
        )
        bin_centres = (edges[:-1] + edges[1:]) / 2
        bin_weights = counts / counts.sum()

        n_hashes = np.arange(1, _MOST_HASHES + 1)
        for n_tables in range(1, _MOST_TABLES + 1):
            table_recall = 1 - ((1 - recall) * (1 - _SKETCH_SHARE)) ** (1 / n_tables)
            widths = radius * np.interp(
                table_recall ** (1 / n_hashes),
                _COLLISION_PROBABILITIES,
                _WIDTH_DISTANCE_RATIOS,
            )
            collision_probs = (
                np.interp(
                    widths[:, None] / bin_centres,
                    _WIDTH_DISTANCE_RATIOS,
                    _COLLISION_PROBABILITIES,
                )
                ** n_hashes[:, None]
            )
            expected_collisions = n_tables * n_vectors * bin_weights * collision_probs
            best = expected_collisions.sum(axis=1).argmin()
            if expected_collisions[best].sum() <= _COLLISION_BUDGET:
                break

        for sketch_bytes in _SKETCH_SIZES:
            # Quantisation changes each difference by less than one step.
            scale = math.sqrt(
                _chi_square_quantile(sketch_bytes, 1 - (1 - recall) * _SKETCH_SHARE)
            )
            limit = radius / _SKETCH_STEP * scale + math.sqrt(sketch_bytes)
            pass_probs = [
                _chi_square_cdf(sketch_bytes, (limit * _SKETCH_STEP / distance) ** 2)
                for distance in bin_centres
            ]
            if expected_collisions[best] @ pass_probs <= _FALSE_CANDIDATE_BUDGET:
                break
        return cls(
            float(widths[best]),
            int(n_hashes[best]),
            n_tables,
            sketch_bytes,
            limit,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket key of each unit vector in each table."""
        keys = np.empty((len(unit_vectors), self.n_tables), dtype=np.int64)
        rng = np.random.default_rng([self.seed, 0])
        for table in range(self.n_tables):
            shifts = rng.random(self.n_hashes)
            multipliers = rng.integers(2**63, size=self.n_hashes)
            projected = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], self.n_hashes)
            )
            keys[:, table] = (
                np.floor(projected / self.width + shifts).astype(np.int64) @ multipliers
            )
        return keys

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (unit_vectors.shape[1], self.sketch_bytes)
        )
        return (
            np.floor(unit_vectors @ directions / _SKETCH_STEP)
            .clip(-128, 127)
            .astype(np.int8)
        )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of ``cbrt(X / dof)`` for a chi-square variable ``X``."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _chi_square_quantile(dof: int, probability: float) -> float:
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(dof: int, value: float) -> float:
    return _wilson_hilferty_normal(dof).cdf(math.cbrt(value / dof))
