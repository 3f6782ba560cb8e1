"""Singular values and right singular vectors of a square matrix by qd transformations.

Householder reflections make the matrix bidiagonal. Its singular values come from the differential qd
algorithm with shifts (dqds), which keeps small ones accurate relative to their own size; the vectors
come from twisted factorisations, which run elimination from both ends to the row where it is safest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """v and alpha so that x - 2 v (v . x) is (alpha, 0, 0, ...)."""
    norm = float(np.linalg.norm(x))
    if norm == 0:
        return np.zeros_like(x), 0.0
    alpha = -norm if x[0] > 0 else norm
    v = x.copy()
    v[0] -= alpha
    return v / np.linalg.norm(v), alpha


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b and orthogonal v, so that matrix' matrix = v (B' B) v'."""
    work, n = np.array(matrix, float), len(matrix)
    a, b, right = np.zeros(n), np.zeros(max(0, n - 1)), np.eye(n)
    for i in range(n):
        v, a[i] = _reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        if i < n - 1:
            v, b[i] = _reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return a, b, right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One dqds transformation: new arrays, the last d, and whether all earlier ones are positive."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, edge in enumerate(e):
        if d < 0:
            return q, e, d, False
        top = d + edge
        ratio = q[i + 1] / top if top > 0 else 0.0
        new_q.append(top)
        new_e.append(edge * ratio)
        d = (d * ratio if top > 0 else q[i + 1]) - shift
    return [*new_q, d], new_e, d, True


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of the bidiagonal matrix, largest first."""
    blocks, found = [((a**2).tolist(), (b**2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            parted = [i for i, edge in enumerate(e) if edge <= (100 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))]
            if parted:
                blocks.append((q[:parted[-1] + 1], e[:parted[-1]], moved))
                q, e = q[parted[-1] + 1:], e[parted[-1] + 1:]
            if len(q) == 1:
                found.append(moved + q.pop())
                continue
            if q[0] < q[-1]:
                # Values are found at the end, smallest first; the reversed arrays have the same ones.
                q, e = q[::-1], e[::-1]
            # The lower value of the last two rows lies near the least of all, or above it.
            x, y = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            shift = max(0.0, (x * y - q[-2] * e[-1]) / ((x + y) / 2 + np.hypot((x - y) / 2, (q[-2] * e[-1]) ** 0.5)))
            for attempt in range(4):
                new_q, new_e, last, early = _sweep(q, e, shift if attempt < 3 else 0.0)
                if early and last >= 0:
                    moved += shift if attempt < 3 else 0.0
                    break
                # A last d below 0 says how far the shift went beyond the least value.
                shift = max(0.0, (shift + last) * (1 - 4 * EPS)) if early else shift / 4
            q, e = new_q, new_e
    return np.sort(np.array(found))[::-1]


class TwistedFactors:
    """B' B - value, factored from the first row down and from the last row up, to meet at the best row."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n, tiny = len(a), EPS * max(value, 1e-300)
        safe = lambda pivot: pivot if abs(pivot) > tiny else -tiny
        self.down, self.down_pivot = np.zeros(n), np.zeros(n)
        self.up, self.up_pivot = np.zeros(n), np.zeros(n)
        s = np.full(n, -value)
        for i in range(n - 1):
            self.down_pivot[i] = safe(a[i] ** 2 + s[i])
            self.down[i] = a[i] * b[i] / self.down_pivot[i]
            s[i + 1] = self.down[i] * b[i] / a[i] * s[i] - value
        p = np.zeros(n)
        p[-1] = a[-1] ** 2 - value
        for i in range(n - 2, -1, -1):
            self.up_pivot[i + 1] = safe(b[i] ** 2 + p[i + 1])
            p[i + 1] = self.up_pivot[i + 1] - b[i] ** 2
            self.up[i] = a[i] * b[i] / self.up_pivot[i + 1]
            p[i] = p[i + 1] * a[i] ** 2 / self.up_pivot[i + 1] - value
        middle = s + p + value
        self.meet = int(np.argmin(np.abs(middle)))
        self.pivot = safe(middle[self.meet])

    def solve(self, right: np.ndarray) -> np.ndarray:
        """The solution for a right side, scaled to length 1."""
        x, k, n = right.copy(), self.meet, len(right)
        for i in range(k):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(n - 2, k - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x[:k] /= self.down_pivot[:k]
        x[k + 1:] /= self.up_pivot[k + 1:]
        x[k] /= self.pivot
        for i in range(k - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(k, n - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and, as columns, their right singular vectors.

    Values of 0 (below 1e-10 of the largest singular value) are left out. Vectors of equal or nearly
    equal values are an orthogonal basis of the space that they share.
    """
    a, b, right = bidiagonalise(matrix)
    values = squared_singular_values(a, b)
    if not len(values) or values[0] <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values = values[:count][values[:count] > 1e-20 * values[0]]
    # An entry of exactly 0 would stop elimination; one this small changes no value that counts.
    a = np.where(np.abs(a) < EPS**2 * values[0] ** 0.5, EPS**2 * values[0] ** 0.5, a)
    start = np.random.default_rng(1)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        factors = TwistedFactors(a, b, value)
        near = [v for v, other in zip(vectors, values) if other - value < 1e-3 * values[0]]
        side = np.zeros(len(a))
        side[factors.meet] = 1.0
        vector = factors.solve(side)
        for _ in range(8 if near else 0):
            rest = vector.copy()
            for v in near + near:
                rest -= v * (v @ rest)
            length = np.linalg.norm(rest)
            if length > 0.9:
                vector = rest / length
                break
            # Mostly a vector already found: try another side, without the parts of those found.
            vector = factors.solve(rest / length if length > 1e-3 else start.standard_normal(len(a)))
        else:
            if near:
                vector = rest / length
        vectors.append(vector)
    return values, right @ np.array(vectors).T
