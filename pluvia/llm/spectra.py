"""Eigendecompositions of scatter matrices that grow by one rank at a time.

A spectrum holds the number of vectors seen, their mean, and the eigenvalues
and eigenvectors of their centred scatter matrix. A further vector changes that
matrix by rho * v v', and the new eigenvalues are the roots of the secular
equation 1 + rho * sum(z_i^2 / (d_i - x)) = 0 with z = U'v (Bunch, Nielsen and
Sorensen, 1978). Eigenvalues that are equal, or that the update hardly touches,
are deflated: they stay, and only the others enter the equation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps
MOST_STEPS = 60


@dataclass
class Spectrum:
    """Count, mean, ascending eigenvalues and eigenvectors (as columns) of the vectors seen."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        away = vector - self.mean
        self.mean = self.mean + away / (self.n + 1)
        if self.n:
            self.update(away, self.n / (self.n + 1))
        self.n += 1

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one of its components after the other."""
        if not other.n:
            return
        away, n = other.mean - self.mean, self.n + other.n
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.update(vector, value)
        if self.n:
            self.update(away, self.n * other.n / n)
        self.mean, self.n = self.mean + away * (other.n / n), n

    def update(self, vector: np.ndarray, rho: float) -> None:
        """Add rho * vector vector' to the scatter matrix."""
        d, u, z = self.values, self.vectors, self.vectors.T @ vector
        size = float(np.sqrt(z @ z))
        if not rho * size * size > 0:
            return
        least = 8 * EPSILON * max(float(d[-1]), rho * size * size)
        close = np.diff(d) <= least
        if close.any():
            u = u.copy()
            edges = np.flatnonzero(np.diff(np.concatenate(([False], close, [False])).astype(np.int8)))
            for first, last in zip(edges[::2], edges[1::2], strict=True):
                _gather(z, u, slice(first, last + 1))
        active = np.flatnonzero(rho * size * np.abs(z) > least)
        if not len(active):
            return
        values, turned = _rank_one(d[active], z[active], rho)
        d, u = d.copy(), u if close.any() else u.copy()
        d[active], u[:, active] = values, u[:, active] @ turned
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], u[:, order]


def _gather(z: np.ndarray, u: np.ndarray, group: slice) -> None:
    """Reflect the eigenvectors of one repeated eigenvalue so that only the last of them meets the update."""
    part = z[group].copy()
    norm = np.sqrt(part @ part)
    z[group] = 0.0
    if norm > 0:
        sign = -1.0 if part[-1] > 0 else 1.0
        z[group.stop - 1] = sign * norm
        part[-1] -= sign * norm
        u[:, group] -= np.outer(u[:, group] @ part, part * (2 / (part @ part)))


def _rank_one(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + rho z z' for ascending distinct d and no zero in z."""
    weights, k = rho * z * z, len(d)
    gaps = np.append(np.diff(d), weights.sum())
    # roots are sought as distances from the nearer of the poles around them, which keeps small ones exact
    middle = 1 + (weights[:, None] / ((d[:, None] - d) - gaps / 2)).sum(axis=0)
    upper = (middle < 0) & (np.arange(k) < k - 1)
    anchor = np.arange(k) + upper
    poles = d[:, None] - d[anchor]
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, np.where(np.arange(k) < k - 1, gaps / 2, gaps))
    below = np.tri(k, dtype=bool).T
    near, far = np.where(upper, -gaps, 0.0), np.where(upper, 0.0, gaps)
    x = (low + high) / 2
    for _ in range(MOST_STEPS):
        away = poles - x
        terms = weights[:, None] / away
        slopes = terms / away
        f = 1 + terms.sum(axis=0)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        found = (np.abs(f) <= 64 * EPSILON * (1 + np.abs(terms).sum(axis=0))) | (high - low <= 2 * EPSILON * np.abs(x))
        if found.all():
            break
        # each side's poles are stood for by one pole with the same value and slope; the root of that sum is next
        left, right = near - x, far - x
        slope_left = (slopes * below).sum(axis=0)
        slope_right = slopes.sum(axis=0) - slope_left
        c = f - left * slope_left - right * slope_right
        a = (left + right) * f - left * right * (slope_left + slope_right)
        b = left * right * f
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = x + step
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    away = poles - x
    # weights for which the roots found are exact give orthogonal eigenvectors (Gu and Eisenstat, 1994)
    spread = d - d[:, None]
    np.fill_diagonal(spread, 1.0)
    exact = np.sqrt(np.abs(np.prod(-away / spread, axis=1)))
    vectors = np.copysign(exact, z)[:, None] / away
    return d[anchor] + x, vectors / np.sqrt((vectors * vectors).sum(axis=0))
