"""Singular values and right singular vectors of a small square matrix.

Householder reflections leave only two diagonals. The qd algorithm with shifts finds the singular
values to high relative accuracy, and a factorisation that starts from both ends and meets
in the middle gives the vector of each, without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
NEGLIGIBLE = (100 * EPS) ** 2


def _reflect(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector ``u`` with ``x - 2 u (u.x)`` = (first, 0, 0, ...), and ``first``."""
    size = np.abs(x).max(initial=0.0)
    norm = float(np.linalg.norm(x / size) * size) if size else 0.0
    if not norm:
        return np.zeros(len(x)), 0.0
    u = x / norm
    first = -1.0 if u[0] > 0 else 1.0
    u[0] -= first
    return u / np.linalg.norm(u), first * norm


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, upper diagonal ``b`` and orthogonal ``v`` with
    ``matrix' matrix = v B' B v'`` for the B made of ``a`` and ``b``."""
    m, v = np.array(matrix, float), np.eye(len(matrix))
    n = len(m)
    a, b = np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        u, a[k] = _reflect(m[k:, k])
        m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k < n - 1:
            u, b[k] = _reflect(m[k, k + 1:])
            m[:, k + 1:] -= 2 * np.outer(m[:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return a, b, v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One qd transformation; also its last pivot, and whether every pivot before that was positive."""
    out_q, out_e, d = [], [], q[0] - shift
    for k, link in enumerate(e):
        if d < 0:
            return q, e, d, False
        top = d + link
        ratio = q[k + 1] / top if top else 0.0
        out_q.append(top)
        out_e.append(link * ratio)
        d = d * ratio - shift
    return [*out_q, d], out_e, d, True


def _bottom(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows."""
    x, y, z = q[-2], e[-1], q[-1]
    half = (x + y + z) / 2
    root = half + np.sqrt(max(half * half - x * z, 0.0))
    return x * z / root if root else 0.0


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [([x * x for x in a.tolist()], [x * x for x in b.tolist()], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) > 1 and 1.5 * q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        shift = 0.0
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= NEGLIGIBLE * (moved + min(q[k], q[k + 1]))), None)
            if cut == len(e) - 1:
                found.append(moved + q.pop())
                e.pop()
                continue
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            while True:
                new_q, new_e, last, whole = _sweep(q, e, shift)
                if last >= 0 and whole:
                    break
                # The last pivot alone below zero: what it lacks is a close, safe guess.
                shift = max(0.0, shift + last) * (1 - 4 * EPS) if whole and shift + last > 0.5 * shift else shift / 4 if shift > TINY else 0.0
            q, e, moved = new_q, new_e, moved + shift
            shift = _bottom(q, e) * (1 - 4 * EPS)
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector ``z`` with ``B' B z = value z``, orthogonal to ``others`` (vectors of close values)."""
    n, floor = len(a), EPS * EPS * max(value, TINY) + TINY
    safe = lambda pivot: pivot if abs(pivot) > floor else floor
    down, up = np.full(n, -value), np.empty(n)
    low, high = np.empty(n - 1), np.empty(n - 1)
    for k in range(n - 1):
        pivot = safe(down[k] + a[k] * a[k])
        low[k] = a[k] * b[k] / pivot
        down[k + 1] = b[k] * b[k] * down[k] / pivot - value
    up[-1] = a[-1] * a[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = safe(b[k] * b[k] + up[k + 1])
        high[k] = a[k] * b[k] / pivot
        up[k] = up[k + 1] * a[k] * a[k] / pivot - value
    best = None
    for middle in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(n)
        z[middle] = 1.0
        for k in range(middle - 1, -1, -1):
            z[k] = -low[k] * z[k + 1]
        for k in range(middle, n - 1):
            z[k + 1] = -high[k] * z[k]
        z /= np.linalg.norm(z)
        left = z.copy()
        for other in others * 2:
            left -= other * (other @ left)
        size = np.linalg.norm(left)
        if best is None or size > best[0]:
            best = size, left / max(size, TINY)
        if size > 0.1:
            break
    return best[1]


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of ``matrix' matrix``, falling, and their unit eigenvectors as columns."""
    a, b, v = bidiagonalise(matrix)
    size = max(np.abs(a).max(initial=0.0), np.abs(b).max(initial=0.0))
    edges = [0, *(np.flatnonzero(np.abs(b) <= EPS * size) + 1).tolist(), len(a)]
    ranked = sorted(((value, start, end) for start, end in zip(edges, edges[1:])
                     for value in squared_singular_values(a[start:end], b[start:end - 1])), reverse=True)[:count]
    values, vectors, near = np.array([r[0] for r in ranked]), [], {}
    for value, start, end in ranked:
        close = [z for other, z in near.setdefault(start, []) if other - value <= 1e-3 * value]
        z = _twisted(a[start:end], b[start:end - 1], value, close)
        near[start].append((value, z))
        vectors.append(v[:, start:end] @ z)
    return values, np.column_stack(vectors) if vectors else np.zeros((len(a), 0))
