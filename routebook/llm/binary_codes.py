"""Binary quantization of randomly rotated unit vectors for unbiased inner product estimation.

Each vector is rotated and stored as sign bits plus a correction factor: the inner product of the rotated
vector with its normalized signs. Dividing the signs by that factor and inverting the rotation yields the
original vector plus an orthogonal error with a uniformly random direction and a norm determined by the
factor (Gao and Long 2024, "RaBitQ"). Each vector is encoded twice, under independent rotations,
so that the errors of a left and a right code cancel in expectation in their inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

LEFT, RIGHT = 0, 1

_MIN_CODE_BITS = 128


@dataclass(frozen=True)
class VectorEstimates:
    """Unbiased estimates of unit vectors, each with its per-coordinate error variance."""

    vectors: np.ndarray
    variances: np.ndarray

    def inner_products(self, other: VectorEstimates) -> np.ndarray:
        """Return unbiased inner product estimates. ``other`` must be decoded from the opposite side's codes."""
        return self.vectors @ other.vectors.T

    def standard_errors(self, other: VectorEstimates, cosine: float) -> np.ndarray:
        """Return the standard errors of ``inner_products`` at similarity ``cosine`` (smaller for closer pairs)."""
        first_order_variance = (1 - cosine**2) * np.add.outer(
            self.variances, other.variances
        )
        return np.sqrt(
            first_order_variance
            + np.outer(self.variances, other.variances * self.vectors.shape[1])
        )


class Quantizer:
    """Encoder and decoder for binary codes with one bit per dimension and a minimum of 128 bits."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions = dimensions
        self.bits = max(_MIN_CODE_BITS, -(-dimensions // 64) * 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((2, self.bits, dimensions))
        )
        # Correct the signs of the QR decomposition so that the rotations are uniformly distributed.
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes: both codes' sign bits, then their two correction factors."""
        rotated = (
            unit_vectors.astype(np.float32)
            @ self._rotations.reshape(-1, self.dimensions).T
        )
        factors = np.abs(rotated).reshape(-1, 2, self.bits).sum(axis=2) / self.bits**0.5
        return np.hstack(
            [np.packbits(rotated > 0, axis=1), factors.astype("<f4").view(np.uint8)]
        )

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the sign bits of both codes. Each bit differs between two vectors with probability angle / pi."""
        return np.unpackbits(codes, axis=1, count=2 * self.bits)

    def decode(self, codes: np.ndarray, side: int) -> VectorEstimates:
        """Reconstruct vector estimates from the ``LEFT`` or ``RIGHT`` codes."""
        signs = (
            self.signs(codes).reshape(-1, 2, self.bits)[:, side].astype(np.float32) * 2
            - 1
        )
        factors = np.ascontiguousarray(codes[:, -8:]).view("<f4")[:, side]
        vectors = signs @ self._rotations[side] / (factors[:, None] * self.bits**0.5)
        return VectorEstimates(
            vectors, np.maximum(1 / factors**2 - 1, 0) / (self.bits - 1)
        )
