"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

Inertia counts say how many eigenvalues lie above any number, so the upper end of the spectrum is
first cut into intervals that hold a few each.  For each interval, the integral of the resolvent
along a circle around it projects random vectors onto its eigenvectors: each quadrature point
solves one complex shifted system.  Rayleigh-Ritz extraction within that projected space gives the
eigenpairs, and the interval is done once as many have converged as the inertia counts.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues in an interval, unless more of them lie too close together to be told apart.
FEW = 8
QUADRATURE_POINTS = 8
ROUNDS = 40


class NotConverged(ArithmeticError):
    """An interval gave fewer eigenpairs than its inertia counts."""


class Inertia:
    """Counts eigenvalues by the signs of the pivots of the shifted matrix, in tridiagonal form."""

    def __init__(self, matrix: np.ndarray):
        a = np.array(matrix, dtype=float)
        n = len(a)
        for k in range(n - 2):
            v = a[k + 1:, k].copy()
            length = np.copysign(np.linalg.norm(v), v[0])
            v[0] += length
            if not (size := np.linalg.norm(v)):
                continue
            v /= size
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1, k] = -length
        self.main, self.side = np.diag(a).copy(), np.diag(a, -1) ** 2
        self.least = np.finfo(float).tiny ** 0.5

    def above(self, shift: float) -> int:
        """Number of eigenvalues greater than ``shift``."""
        pivot, found = self.main[0] - shift, 0
        for i in range(len(self.main)):
            if i:
                pivot = self.main[i] - shift - self.side[i - 1] / pivot
            if abs(pivot) < self.least:
                pivot = -self.least
            found += pivot > 0
        return found


def _projected(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """The vectors projected onto the eigenvectors between ``low`` and ``high``, nearly."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for x, weight in zip(*np.polynomial.legendre.leggauss(QUADRATURE_POINTS)):
        turn = radius * np.exp(0.5j * np.pi * (1 + x))  # the lower half of the circle adds the conjugate
        shifted = (centre + turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (turn * np.linalg.solve(shifted, vectors.astype(complex))).real
    return total


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors as columns."""
    n, scale = len(matrix), max(np.abs(matrix).sum(axis=1).max(), np.finfo(float).tiny)
    vectors = np.random.default_rng(0).standard_normal((n, min(n, 2 * count + 2 * FEW)))
    best = np.inf
    for _ in range(ROUNDS):
        basis = np.linalg.qr(_projected(matrix, low, high, vectors))[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turns
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0) / scale
        inside = np.flatnonzero((values > low) & (values <= high))
        inside = np.sort(inside[np.argsort(error[inside])[:count]])[::-1]
        worst = error[inside].max() if len(inside) == count else np.inf
        if worst < 1e-12 and worst >= best / 4:  # as good as it gets
            return values[inside], vectors[:, inside]
        best = min(best, worst)
    raise NotConverged(f"{len(inside)} of {count} eigenvalues between {low} and {high}, error {best}")


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as columns."""
    n = len(matrix)
    most = min(most, n)
    reach = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01 + np.finfo(float).tiny ** 0.25
    inertia = Inertia(matrix) if n else None
    values, vectors, found = [np.zeros(0)], [np.zeros((n, 0))], 0
    high, pending = reach, [-reach]  # lower ends of the intervals still to do, the next one last
    while found < most:
        low = pending[-1]
        count = inertia.above(low) - found
        if count > FEW and high - low > 1e-7 * reach:
            pending.append((low + high) / 2)
            continue
        pending.pop()
        if count:
            e, v = eigenpairs_between(matrix, low, high, count)
            values.append(e)
            vectors.append(v)
            found += count
        high = low
    return np.concatenate(values)[:most], np.hstack(vectors)[:, :most]
