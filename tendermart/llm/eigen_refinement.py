"""Compute eigenvectors of a symmetric matrix in single precision and refine them to double.

Based on Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018) and
its second part on clustered eigenvalues (2019). Each iteration takes a few matrix products, and
convergence is quadratic. Eigenvalues closer together than the current error cannot be separated, so
each such cluster is solved recursively after a shift that lets single precision resolve it.
"""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 20
# Once a correction is this small, the remaining error is below double precision.
_CONVERGENCE_TOLERANCE = 1e-9
# Refinement is trusted only for eigenvalue gaps larger than this multiple of the error.
_CLUSTER_GAP_FACTOR = 8


def compute_float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return float32-accurate eigenvectors as columns, ordered by descending eigenvalue."""
    return (
        np.linalg.eigh(matrix.astype(np.float32))
        .eigenvectors[:, ::-1]
        .astype(np.float64)
    )


def _estimate_eigenvalues(
    matrix: np.ndarray, eigvecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return eigenvalue estimates, the projected matrix and the orthonormality residual."""
    ortho_residual = np.eye(len(matrix)) - eigvecs.T @ eigvecs
    projected = eigvecs.T @ matrix @ eigvecs
    # Symmetrise: a small eigenvalue gap would amplify rounding asymmetry and break orthogonality.
    projected = (projected + projected.T) / 2
    return np.diag(projected) / (1 - np.diag(ortho_residual)), projected, ortho_residual


def cluster_eigenvalues(matrix: np.ndarray, eigvecs: np.ndarray) -> np.ndarray:
    """Return a cluster id per eigenvector, grouping eigenvalues that cannot be separated yet."""
    eigvals, projected, ortho_residual = _estimate_eigenvalues(matrix, eigvecs)
    ortho_error = max(np.linalg.norm(ortho_residual), np.finfo(np.float32).eps)
    error = 2 * (
        np.linalg.norm(projected - np.diag(eigvals))
        + np.abs(eigvals).max() * ortho_error
    )
    return np.cumsum(
        -np.diff(eigvals, prepend=eigvals[0]) > _CLUSTER_GAP_FACTOR * error
    )


def compute_correction(
    matrix: np.ndarray, eigvecs: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return the correction E for the update ``eigvecs + eigvecs @ E``.

    Within a cluster, the correction only improves orthonormality.
    """
    eigvals, projected, ortho_residual = _estimate_eigenvalues(matrix, eigvecs)
    cross_cluster = clusters != clusters[:, None]
    return np.divide(
        projected + eigvals * ortho_residual,
        eigvals - eigvals[:, None],
        out=ortho_residual / 2,
        where=cross_cluster,
    )


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    matrix = (matrix + matrix.T) / (2 * scale)
    eigvecs = compute_float32_eigenvectors(matrix)
    clusters = cluster_eigenvalues(matrix, eigvecs)
    for _ in range(_MAX_STEPS):
        correction = compute_correction(matrix, eigvecs, clusters)
        eigvecs += eigvecs @ correction
        if np.abs(correction).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"the eigenvectors have not settled after {_MAX_STEPS} steps"
        )
    eigvals, *_ = _estimate_eigenvalues(matrix, eigvecs)
    for cluster_id in np.flatnonzero(np.bincount(clusters) > 1):
        in_cluster = clusters == cluster_id
        basis = eigvecs[:, in_cluster]
        shift = eigvals[in_cluster].mean()
        offsets, rotation = compute_refined_eigenpairs(
            basis.T @ (matrix @ basis - shift * basis)
        )
        eigvals[in_cluster], eigvecs[:, in_cluster] = shift + offsets, basis @ rotation
    return eigvals * scale, eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(size)]
    )
