"""Singular values and right singular vectors of a square matrix, by way of its bidiagonal form.

Householder reflections reduce the matrix to an upper bidiagonal one. The differential quotient
difference algorithm with shifts (dqds) finds the squares of its singular values to high relative
accuracy, since it only adds, multiplies and divides positive numbers. For each of them a twisted
factorisation of the shifted tridiagonal product gives the vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Values closer to each other than this share are made orthogonal explicitly.
CLUSTER_GAP = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of ``matrix`` = U B V', where U is not needed."""
    a = np.array(matrix, float)
    n = len(a)
    v = np.eye(n)
    for i in range(n):
        h = reflector(a[i:, i])
        a[i:, i:] -= np.outer(h, h @ a[i:, i:])
        if i < n - 2:
            h = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= np.outer(a[i:, i + 1 :] @ h, h)
            v[:, i + 1 :] -= np.outer(v[:, i + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def reflector(x: np.ndarray) -> np.ndarray:
    """h with (I - h h') x along the first axis; 0 if x is already."""
    largest = np.abs(x).max()
    if largest < 1e-290:
        return np.zeros(len(x))
    h = x / largest
    h[0] += np.copysign(np.linalg.norm(h), h[0])
    return h * (np.sqrt(2) / np.linalg.norm(h))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, open_ = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while open_:
        q, e, shift = open_.pop()
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (shift + q[i + 1]) or e[i] < 1e-290), None)
        if not e:
            found.append(shift + q[0])
        elif cut is not None:
            open_ += [(q[: cut + 1], e[:cut], shift), (q[cut + 1 :], e[cut + 1 :], shift)]
        else:
            q, e, moved = shifted_step(q, e)
            open_.append((q, e, shift + moved))
    return np.sort(np.array(found))[::-1]


def shifted_step(q: list[float], e: list[float]) -> tuple[list[float], list[float], float]:
    """One dqds step, by a shift that does not exceed the smallest value left."""
    # The smaller eigenvalue of the last 2 x 2 block is never below the smallest of all.
    a, b, c = q[-2] + e[-1], q[-1], e[-1] * q[-1]
    shift = (a * b - c) / (0.5 * (a + b + ((a - b) ** 2 + 4 * c) ** 0.5))
    while True:
        after, last = transformed(q, e, shift)
        if after:
            return *after, shift
        # A failure at the very end tells how far the shift was too large.
        closer = (shift + last) * (1 - 4 * EPS) if last is not None else 0.0
        shift = closer if shift / 4 < closer < shift else shift / 4 if shift > 1e-290 else 0.0


def transformed(q: list[float], e: list[float], shift: float):
    """The quotients and differences after a step, or None and the last pivot if one is negative."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None, None
        total = d + off
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return (None, d) if d < 0 else ((new_q + [d], new_e), None)


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Approximate eigenvectors of B'B at ``value``, best first, each with a correction of the value.

    B'B - value is factorised from the top and from the bottom. Where both meet at row k they leave
    one pivot; the smaller it is, the better the vector that solves all equations but the k-th.
    """
    n = len(diagonal)
    pivots, factors = diagonal**2, np.append(above / diagonal[:-1], 0.0)
    tiny = EPS * EPS * (value or 1.0)
    down, up = np.zeros(n), np.zeros(n)
    left, right = np.zeros(n), np.zeros(n)
    s = -value
    for i in range(n):
        down[i] = s
        pivot = s + pivots[i]
        pivot = pivot if abs(pivot) > tiny else tiny
        left[i] = pivots[i] * factors[i] / pivot
        s = left[i] * factors[i] * s - value
    p = pivots[n - 1] - value
    for i in range(n - 1, -1, -1):
        up[i] = p
        if i:
            pivot = pivots[i - 1] * factors[i - 1] ** 2 + p
            if abs(pivot) <= tiny:
                p, pivot = p + tiny - pivot, tiny
            ratio = pivots[i - 1] / pivot
            right[i - 1] = factors[i - 1] * ratio
            p = p * ratio - value
    meeting = down + up + value
    for k in np.argsort(np.abs(meeting), kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -left[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -right[i] * z[i]
        size = float(z @ z)
        yield z / size**0.5, float(meeting[k]) / size


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right vectors, as columns.

    Values below rounding error of the largest are left out.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above, v = bidiagonal(matrix / scale)
    # Entries below rounding error: as zeros above the diagonal they split the matrix, on it they would have no quotients.
    smallest = EPS * np.abs(np.append(diagonal, above)).max()
    diagonal = np.where(np.abs(diagonal) < smallest, smallest, diagonal)
    cuts = [0, *np.flatnonzero(np.abs(above) < smallest) + 1, len(diagonal)]
    parts = [(diagonal[a:b], above[a : b - 1], slice(a, b)) for a, b in zip(cuts, cuts[1:])]
    found = [(value, i) for i, (d, e, _) in enumerate(parts) for value in squared_singular_values(d, e)]
    found.sort(key=lambda f: -f[0])
    found = [f for f in found if f[0] > found[0][0] * (100 * len(matrix) * EPS) ** 2][:count]
    vectors = np.zeros((len(matrix), len(found)))
    for i, (value, part) in enumerate(found):
        d, e, rows = parts[part]
        close = [vectors[rows, j] for j in range(i) if found[j][1] == part and found[j][0] - value <= CLUSTER_GAP * value]
        vectors[rows, i] = vector_at(d, e, value, close)
    return np.array([value for value, _ in found]) * scale**2, v @ vectors


def vector_at(diagonal: np.ndarray, above: np.ndarray, value: float, close: list[np.ndarray]) -> np.ndarray:
    """The eigenvector of B'B at ``value``, orthogonal to those of values close to it."""
    _, correction = next(twisted_vectors(diagonal, above, value))
    if abs(correction) < 1e-12 * value:
        value += correction
    best, most = None, 0.0
    for z, _ in twisted_vectors(diagonal, above, value):
        for other in close * 2:
            z = z - (other @ z) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / left, left
        if left > 0.1:  # otherwise the vector nearly repeats one that is already there
            break
    return best
