"""Vantage-point search for 64-bit fingerprints within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF = 256  # points that are compared directly

Links = Iterator[tuple[np.ndarray, np.ndarray]]


def stars(rows: np.ndarray, columns: np.ndarray, near: np.ndarray) -> Links:
    """Links that connect what the matrix ``near`` connects, one for each point at most.

    Every point takes the lowest row that it reaches as its label, step by step.
    """
    if not near.any():
        return
    none = len(rows)
    of_row = np.arange(none)
    while True:
        of_column = np.where(near, of_row[:, None], none).min(0)
        lower = np.minimum(of_row, np.where(near, of_column[None, :], none).min(1))
        if (lower == of_row).all():
            break
        of_row = lower
    moved = of_row != np.arange(none)
    yield rows[moved], rows[of_row[moved]]
    linked = of_column < none
    yield columns[linked], rows[of_column[linked]]


def within(points: np.ndarray, radius: int) -> Links:
    """Links that connect all of ``points`` that are ``radius`` bits or less apart.

    A vantage-point tree: half of the points lie inside the median distance
    from the first one. By the triangle inequality, a point inside can be near
    one outside only if both are within ``radius`` of the boundary.
    """
    if len(points) <= LEAF:
        yield from stars(points, points, np.bitwise_count(points[:, None] ^ points[None, :]) <= radius)
        return
    distance = np.bitwise_count(points ^ points[0])
    near = distance <= radius
    yield points[near], np.repeat(points[:1], near.sum())
    middle = max(int(np.median(distance)), radius)
    inside = distance <= middle
    if inside.all() and middle > radius:
        middle = int(distance.max()) - 1
        inside = distance <= middle
    if middle > radius:  # otherwise the vantage point links all that is inside
        if inside.sum() <= 1:
            inside[:] = False
            yield from within(points[1:], radius)
            return
        yield from within(points[inside], radius)
    yield from within(points[~inside], radius)
    yield from between(points[inside & (distance >= middle + 1 - radius)],
                       points[~inside & (distance <= middle + radius)], radius)


def between(left: np.ndarray, right: np.ndarray, radius: int) -> Links:
    """Links that connect points of ``left`` with those of ``right`` near them."""
    for a in range(0, len(left), 4 * LEAF):
        for b in range(0, len(right), 4 * LEAF):
            rows, columns = left[a:a + 4 * LEAF], right[b:b + 4 * LEAF]
            yield from stars(rows, columns, np.bitwise_count(rows[:, None] ^ columns[None, :]) <= radius)
