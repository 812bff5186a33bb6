"""Eigenvectors of symmetric matrices: solved in single precision, then refined in double by matrix products.

Each refinement step roughly doubles the number of right digits (Ogita and Aishima's iteration). Eigenvalues
that are too close for it to tell their vectors apart are solved once more among themselves.
"""

from __future__ import annotations

import numpy as np

MOST_STEPS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    scaled = matrix / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    values, smallest = np.diag(scaled).copy(), np.inf
    for _ in range(MOST_STEPS):
        residue = np.eye(size) - vectors.T @ vectors
        turned = vectors.T @ scaled @ vectors
        values = np.diag(turned) / (1 - np.diag(residue))
        unclear = 2 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(scaled) * np.linalg.norm(residue))
        gaps = values[None, :] - values[:, None]
        clear = np.abs(gaps) > unclear
        correction = np.where(clear, (turned + values[None, :] * residue) / np.where(clear, gaps, 1), residue / 2)
        vectors = vectors + vectors @ correction
        change = np.abs(correction).max(initial=0)
        if (clear | np.eye(size, dtype=bool)).all() and (change < 1e-15 or change >= smallest / 2):
            break
        smallest = change
        for cluster in close_values(values, unclear):
            vectors[:, cluster] = solved_among_themselves(scaled, vectors[:, cluster], values[cluster].mean())
    for _ in range(2):
        vectors = vectors + vectors @ (np.eye(size) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    falling = np.argsort(-values, kind="stable")
    return values[falling] * scale, vectors[:, falling]


def close_values(values: np.ndarray, distance: float) -> list[np.ndarray]:
    """Places of values in groups of two and more, in which each is within `distance` of the next."""
    rising = np.argsort(values, kind="stable")
    groups = np.split(rising, np.flatnonzero(np.diff(values[rising]) > distance) + 1)
    return [group for group in groups if len(group) > 1]


def solved_among_themselves(matrix: np.ndarray, vectors: np.ndarray, middle: float) -> np.ndarray:
    """The given vectors turned within their own space so that they are eigenvectors there.

    Subtracting the middle of their eigenvalues first leaves only the small differences to be solved, with all digits.
    """
    vectors = np.linalg.qr(vectors)[0]
    small = vectors.T @ (matrix @ vectors - middle * vectors)
    return vectors @ np.linalg.eigh((small + small.T) / 2)[1]
