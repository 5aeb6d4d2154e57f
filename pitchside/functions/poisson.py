"""Chances of a match whose goals are two independent Poisson variables."""

from __future__ import annotations

import numpy as np

#: Goals further from the mean than this many deviations (and a few) have no chance that a double could hold.
REACH, MARGIN = 12.0, 40
TABLE = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 256)))])
#: Numbers that are worked on at once.
CELLS = 1 << 20


def _log_factorial(k: np.ndarray) -> np.ndarray:
    big = np.maximum(k, 255).astype(float)
    series = big * np.log(big) - big + np.log(2 * np.pi * big) / 2 + 1 / (12 * big) - 1 / (360 * big ** 3)
    return np.where(k < 256, TABLE[np.minimum(k, 255)], series)


def _chances(mean: np.ndarray, goals: np.ndarray) -> np.ndarray:
    mean = mean[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        powers = np.where(goals == 0, 0.0, goals * np.log(mean))
    return np.exp(powers - mean - _log_factorial(goals))


def result_chances(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of a win and of a draw for sides that score ``own`` and ``other``
    goals on average. All numbers of goals count; a negative mean is 0."""
    own, other = np.maximum(own, 0.0), np.maximum(other, 0.0)
    spread = REACH * (np.sqrt(own) + np.sqrt(other)) + MARGIN
    win, draw = (own > other).astype(float), np.zeros(len(own))
    open_ = np.flatnonzero(np.abs(own - other) <= spread)
    first = np.maximum(np.minimum(own, other) - spread, 0).astype(np.int64)
    widths = (np.maximum(own, other) + spread).astype(np.int64) + 1 - first
    open_ = open_[np.argsort(widths[open_], kind="stable")]
    at = 0
    while at < len(open_):
        # Rows of similar width share a block.
        rows = open_[at:at + max(1, CELLS // int(widths[open_[min(at + 1023, len(open_) - 1)]]))][:1024]
        goals = first[rows, None] + np.arange(int(widths[rows].max()))
        p, q = _chances(own[rows], goals), _chances(other[rows], goals)
        draw[rows] = (p * q).sum(axis=1)
        win[rows] = (p * (np.cumsum(q, axis=1) - q)).sum(axis=1)
        at += len(rows)
    return win, draw
