"""Binary quantisation of unit vectors for unbiased inner product estimation (RaBitQ; Gao and Long, 2024).

A vector's code holds the sign bits of its components after a random rotation. Its correction factor
is the inner product of the vector and the unit vector reconstructed from the code. The inner product
of that reconstruction with a query vector, divided by the factor, estimates the true inner product
with a known error distribution. The query vector is stored as a sketch, quantised to one byte per
component with stochastic rounding, which keeps the estimate unbiased.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from scorebook.llm.arrays import mix64

_MIN_CODE_BITS = 128


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser whose random rotation matrix has one row per input dimension and at least as many columns."""

    rotation: np.ndarray

    @classmethod
    def draw(cls, dim: int, rng: np.random.Generator) -> Self:
        """Create a quantiser with a uniformly sampled random rotation."""
        bits = max(_MIN_CODE_BITS, 64 * math.ceil(dim / 64))
        q, r = np.linalg.qr(rng.standard_normal((bits, dim)))
        return cls((q * np.sign(np.diag(r))).T.astype(np.float32))

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.rotation.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed codes and correction factors of unit vectors."""
        rotated = unit_vectors @ self.rotation
        return np.packbits(rotated > 0, axis=1), (
            np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        ).astype(np.float32)

    def estimators(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Decode each code into a bias-corrected vector whose inner product with a query estimates the true one."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return signs @ self.rotation.T / (math.sqrt(self.bits) * factors[:, None])

    def margins(
        self,
        factors: np.ndarray,
        max_step: float,
        min_cosine: float,
        failure_rate: float,
    ) -> np.ndarray:
        """Return each code's underestimation bound, which is exceeded with probability at most ``failure_rate``.

        Valid for pairs with true cosine similarity of at least ``min_cosine`` and sketches with a
        quantisation step of at most ``max_step``.
        """
        variance = (1 - min_cosine**2) * np.maximum(1 - factors**2, 0) / (
            self.bits - 1
        ) + max_step**2 / 4
        return np.sqrt(-2 * math.log(failure_rate) * variance) / factors


def sketch(
    unit_vectors: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Quantise unit vectors to int8 with stochastic rounding, and return them with their step sizes.

    Each vector's seed is the only source of randomness, so sketches are deterministic across task retries.
    """
    steps = (np.abs(unit_vectors).max(axis=1) / 126).astype(np.float32)
    noise = (
        mix64(
            mix64(seeds.astype(np.uint64))[:, None]
            + np.arange(1, unit_vectors.shape[1] + 1, dtype=np.uint64)
        )
        / 2.0**64
    )
    return np.floor(unit_vectors / steps[:, None] + noise).astype(np.int8), steps
