"""Detect clusters of near-duplicate vectors that are too large for pairwise comparison.

A *dense cluster* is the set of vectors within half the threshold angle of a center. Any two members are then
within the full angle of each other, so one exact cosine per member verifies all pairs. Centers are estimated
from a sample; they affect only how much work is saved, not which vectors are linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from wedgework.llm.rows import bounded_sample
from wedgework.llm.vectors import Vectors, rescale_vectors

_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_TOLERANCE = 1e-9


class DenseClusters:
    """Dense clusters detected in a sample of ``sample_size`` vectors at cosine similarity ``threshold``."""

    def __init__(self, vectors: Vectors, threshold: float, sample_size: int, seed: int):
        self._min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
        self.centers: list[np.ndarray] = []
        if not vectors.size:
            return
        sample = _l2_normalize(
            rescale_vectors(
                bounded_sample(vectors, "id", sample_size, seed).toArrow()["vector"]
            )
        )
        adjacency = sample @ sample.T >= threshold
        unassigned = np.ones(len(sample), bool)
        for neighbors in adjacency[np.argsort(-adjacency.sum(axis=1), kind="stable")]:
            if (members := neighbors & unassigned).sum() >= _MIN_SAMPLED_MEMBERS:
                self.centers.append(_l2_normalize(sample[members].sum(axis=0)))
                unassigned &= ~members

    def of(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's cluster index, or null if it belongs to no cluster."""
        if not self.centers:
            return pa.nulls(len(vectors), pa.int32())
        cosines = _l2_normalize(rescale_vectors(vectors)) @ np.transpose(self.centers)
        return pa.array(
            cosines.argmax(axis=1),
            pa.int32(),
            mask=cosines.max(axis=1) < self._min_cosine,
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
