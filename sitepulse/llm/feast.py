"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

The integral of the resolvent ``(zI - A)^-1`` around an interval of the real
line projects onto the eigenvectors whose eigenvalues lie in it.  A few points
on a circle approximate the integral; each costs one complex linear system.
Within the projected space a small Rayleigh-Ritz problem gives the pairs, and
the steps repeat until they are exact to rounding.

How many eigenvalues lie above a point follows from the signs of the pivots of
``A - xI`` (Sylvester's law of inertia).  These counts cut the spectrum into
intervals with few eigenvalues each and show that none was missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues in one interval, unless they lie closer together than rounding can tell.
AT_ONCE = 8
NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)
EXACT = 1e-13
MAX_TURNS = 40


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same inertia at every shift (Householder)."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if not size:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Inertia:
    """Counts of the eigenvalues of a symmetric matrix above given points."""

    def __init__(self, a: np.ndarray):
        self.diagonal, off = tridiagonal(a)
        self.squares = np.concatenate([[0.0], off ** 2])
        reach = np.concatenate([[0.0], np.abs(off), [0.0]])
        self.low = float((self.diagonal - reach[:-1] - reach[1:]).min())
        self.high = float((self.diagonal + reach[:-1] + reach[1:]).max())
        self.tiny = np.finfo(float).tiny / np.finfo(float).eps
        self.rounding = max(abs(self.low), abs(self.high)) * np.finfo(float).eps * len(a)

    def above(self, x: float) -> int:
        count, pivot = 0, 1.0
        for d, square in zip(self.diagonal.tolist(), self.squares.tolist()):
            pivot = d - x - square / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count

    def gap(self, low: float, high: float) -> float:
        """A point near the middle of an interval with no eigenvalue close by, if there is one."""
        for width in (1e-3 * (high - low), 4 * self.rounding):
            for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
                point = low + share * (high - low)
                if self.above(point - width) == self.above(point + width):
                    return point
        return (low + high) / 2

    def intervals(self, wanted: int) -> list[tuple[float, float, int]]:
        """Intervals, from the top, with at least the ``wanted`` largest eigenvalues: low end, high end, how many."""
        margin = self.rounding + self.tiny
        todo, out, found = [(self.low - margin, self.high + margin, 0, len(self.diagonal))], [], 0
        while todo and found < wanted:
            low, high, over, n = todo.pop()  # ``over`` eigenvalues lie above the interval and ``n`` in it
            if n <= AT_ONCE or high - low <= 4 * margin:
                if n:
                    out.append((low, high, n))
                found += n
                continue
            middle = self.gap(low, high)
            upper = self.above(middle) - over
            todo += [(low, middle, over + upper, n - upper), (middle, high, over, upper)]
        return out


def in_interval(a: np.ndarray, low: float, high: float, n: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenpairs of ``a`` between ``low`` and ``high``."""
    size = len(a)
    center, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi / 2 * (1 - NODES)  # the upper half of the circle; the lower half is its mirror image
    turns = np.exp(1j * angles)
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * n + 8)))
    for _ in range(MAX_TURNS):
        projected = sum(w / 2 * np.real(radius * t * np.linalg.solve((center + radius * t) * np.eye(size) - a, basis))
                        for w, t in zip(WEIGHTS, turns))
        # Directions that the projection has removed are dropped, so that their rounding errors do not come back.
        left, strength, _ = np.linalg.svd(projected, full_matrices=False)
        left = left[:, strength > strength[0] * np.finfo(float).eps]
        values, mixed = np.linalg.eigh(left.T @ a @ left)
        basis = left @ mixed
        inside = (values > low) & (values <= high)
        errors = np.linalg.norm(a @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == n and (errors <= EXACT * scale).all():
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {n} eigenvalues between {low} and {high}")


def largest_eigenpairs(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    if not len(a) or wanted < 1:
        return np.zeros(0), np.zeros((len(a), 0))
    inertia = Inertia(a)
    scale = max(abs(inertia.low), abs(inertia.high), inertia.tiny)
    found = [in_interval(a, low, high, n, scale)[1] for low, high, n in inertia.intervals(wanted)]
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to each other.
    basis, _ = np.linalg.qr(np.hstack(found))
    values, mixed = np.linalg.eigh(basis.T @ a @ basis)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], basis @ mixed[:, order]
