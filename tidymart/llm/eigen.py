"""Eigenvectors of a symmetric matrix inside an interval, by contour integration.

The integral of ``(z - A)^-1`` along a circle around an interval projects onto the eigenvectors
whose eigenvalues lie inside. A few complex solves along the circle approximate it, a small
Rayleigh-Ritz problem extracts the vectors from the projected space, and repeating both steps
brings them to full precision. How many there must be is known beforehand: the inertia of
``A - shift`` counts the eigenvalues above a shift, so none can be missed unnoticed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
SPARE = 8
ROUNDS = 60
PRECISION = 1e-14


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive part of the inertia.

    Eliminates with one or two rows at a time, always the largest pivot, so it is stable for
    indefinite matrices too.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        apart = np.abs(rest - np.diag(np.diag(rest)))
        one, two = int(diagonal.argmax()), np.unravel_index(int(apart.argmax()), rest.shape)
        if diagonal[one] == 0 and apart[two] == 0:
            break
        if diagonal[one] >= 0.64 * apart[two]:
            pivot = [one]
            above += int(rest[one, one] > 0)
        else:  # such a pair of rows has one eigenvalue on either side
            pivot = list(two)
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
        rest = (rest + rest.T) / 2
    return above


def _project(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """The contour integral around [low, high] applied to ``vectors``, by Gauss-Legendre quadrature."""
    radius, middle = (high - low) / 2, (high + low) / 2
    found = np.zeros_like(vectors)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES)):
        turn = radius * np.exp(0.5j * np.pi * (node + 1))
        shifted = (middle + turn) * np.eye(len(matrix)) - matrix
        found += weight / 2 * (turn * np.linalg.solve(shifted, vectors.astype(complex))).real
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between ``low`` and ``high``, falling, and their unit vectors as columns."""
    expected = count_above(matrix, low) - count_above(matrix, high)
    size = len(matrix)
    if not expected:
        return np.empty(0), np.empty((size, 0))
    scale = np.abs(matrix).sum(1).max()
    vectors = np.random.default_rng(0).normal(size=(size, min(size, expected + SPARE)))
    inside, last = np.zeros(0, bool), np.inf
    for _ in range(ROUNDS):
        basis, _ = np.linalg.qr(_project(matrix, low, high, vectors))
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0) / scale
        if inside.sum() == expected and (error < PRECISION or error < 1e-11 and error >= last / 2):
            break
        last = error
    else:
        raise ArithmeticError(f"found {inside.sum()} of {expected} eigenvalues between {low} and {high}")
    order = np.argsort(-values[inside])
    return values[inside][order], vectors[:, inside][:, order]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semi-definite matrix and their vectors.

    Fewer where the matrix has fewer that are not zero. Each vector's largest entry is positive.
    """
    top = float(np.trace(matrix))
    zero = top * len(matrix) * 1e-14
    count = min(count, count_above(matrix, zero)) if top > 0 else 0
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))

    def bracket(rank: int) -> tuple[float, float]:
        """Bounds of the eigenvalue number ``rank``, a few thousandths apart."""
        low, high = zero, top * 1.001
        while high - low > 1e-3 * high:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
        return low, high

    low, high = bracket(count)[0], bracket(1)[1]
    values, vectors = eigenpairs(matrix, max(zero, low - 1e-3 * high), high * 1.001)
    values, vectors = values[:count], vectors[:, :count]
    largest = vectors[np.abs(vectors).argmax(0), np.arange(count)]
    return values, vectors * np.sign(largest)
