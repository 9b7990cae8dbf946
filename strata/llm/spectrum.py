"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs of D in an LDLᵀ factoring of A - sI tell how many eigenvalues lie above s. Bisection with
these counts isolates each leading eigenvalue, Rayleigh quotient iteration finds it with its vector,
and the counts on either side prove its number.
"""

from __future__ import annotations

import numpy as np

_SWITCH = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`, from the blocks of an LDLᵀ factoring with full pivoting."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        k = int(diagonal.argmax())
        apart = np.abs(a - np.diag(a.diagonal()))
        i, j = np.unravel_index(int(apart.argmax()), a.shape)
        if diagonal[k] >= _SWITCH * apart[i, j]:
            if not diagonal[k]:
                break
            pivots = [k]
            above += int(a[k, k] > 0)
        else:
            # A block of two with a negative determinant: one eigenvalue on either side.
            pivots = [int(i), int(j)]
            above += 1
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return above


def _inverse_step(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """One solve with the shifted matrix, kept at right angles to the vectors found before."""
    identity, size = np.eye(len(matrix)), max(np.abs(matrix).max(), np.finfo(float).tiny)
    try:
        v = np.linalg.solve(matrix - shift * identity, vector)
    except np.linalg.LinAlgError:
        v = np.linalg.solve(matrix - (shift + 4 * np.finfo(float).eps * size) * identity, vector)
    v /= np.abs(v).max()
    for _ in range(2):
        v -= found.T @ (found @ v)
    return v / np.linalg.norm(v)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit vectors as rows.

    Only eigenvalues above zero, going by rounding, are given. Equal ones get vectors at right angles.
    """
    d = len(matrix)
    radius = float(np.abs(matrix).sum(axis=1).max()) if d else 0.0
    least = 8 * d * np.finfo(float).eps * radius
    count = min(count, eigenvalues_above(matrix, least) if radius else 0)
    values, vectors = np.zeros(0), np.zeros((0, d))
    start = np.random.default_rng(12).standard_normal((max(count, 1), d))
    for number in range(1, count + 1):
        # Above `low` lie `number` eigenvalues or more, above `high` fewer.
        low, high, seen = least, radius * (1 + 1e-12) + least, {}
        lonely = 0
        while high - low > least / 2:
            middle = (low + high) / 2
            seen[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if seen[middle] >= number else (low, middle)
            # Two more halvings once it is alone bring the middle nearer to it than to any other.
            lonely = lonely + 1 if seen.get(low) == number and seen.get(high, 0) == number - 1 else 0
            if lonely > 2:
                break
        value, v = (low + high) / 2, start[number - 1]
        for _ in range(3):
            v = _inverse_step(matrix, value, v, vectors)
        for _ in range(8):
            before, value = value, float(v @ matrix @ v)
            if not low - least <= value <= high + least:
                # Led away to another one: back to the middle of its own interval.
                value = (low + high) / 2
            v = _inverse_step(matrix, value, v, vectors)
            if abs(value - before) <= np.finfo(float).eps * radius:
                break
        value = float(v @ matrix @ v)
        if not low - least <= value <= high + least:
            raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
        values, vectors = np.append(values, value), np.vstack([vectors, v])
    return values, vectors
