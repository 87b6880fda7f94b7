"""The cutting-stock problem: how to fill equal bins with items of few different sizes."""

from __future__ import annotations

import numpy as np

#: The linear program is done when its value is within this share of the least possible.
GAP = 1e-4
#: The weight of prices by size at first.
STEADY = 0.8
#: Patterns tried for each size at most; the fullest patterns make up for what the program still lacks then.
TURNS = 4


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room``, any number of items of each size, by dynamic programming."""
    best = np.zeros(room + 1)
    choice = np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        best[r] = best[r - 1]
        if fits:
            worth = best[r - sizes[:fits]] + values[:fits]
            i = int(worth.argmax())
            if worth[i] > best[r] + 1e-12:
                best[r], choice[r] = worth[i], i
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[choice[r]] += 1
            r -= sizes[choice[r]]
    return float(best[room]), pattern


def fullest(sizes: np.ndarray, counts: np.ndarray, room: int) -> np.ndarray:
    """A filling with the largest item left and the fullest choice of the others, within ``counts``."""
    pattern = np.zeros(len(sizes), np.int64)
    top = int(np.flatnonzero(counts)[-1])
    pattern[top] = 1
    room -= int(sizes[top])
    left = counts - pattern
    reached = np.full(room + 1, -1)  # the last size that reaches a sum
    reached[0] = len(sizes)
    used = np.zeros(room + 1, np.int64)
    for i in np.flatnonzero(left)[::-1]:
        size = int(sizes[i])
        used[:] = 0
        for r in range(size, room + 1):
            if reached[r] < 0 and reached[r - size] >= 0 and used[r - size] < left[i]:
                reached[r], used[r] = i, used[r - size] + 1
        if reached[room] >= 0:
            break
    r = int(np.flatnonzero(reached >= 0)[-1])
    while r > 0:
        pattern[reached[r]] += 1
        r -= int(sizes[reached[r]])
    return pattern


def filled_up(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """The fullest patterns, one after another, until all items are placed."""
    plan = []
    while counts.any():
        pattern = fullest(sizes, counts, room)
        held = pattern > 0
        times = int((counts[held] // pattern[held]).min())
        plan.append((pattern, times))
        counts = counts - pattern * times
    return plan


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse, by plain array steps: threaded linear algebra can block in a process that has started Spark."""
    size = len(matrix)
    rows = np.hstack([matrix, np.eye(size)])
    for i in range(size):
        pivot = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, pivot]] = rows[[pivot, i]]
        rows[i] /= rows[i, i]
        others = rows[:, i].copy()
        others[i] = 0
        rows -= np.outer(others, rows[i])
    return rows[:, size:]


def fill_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often to use them, so that all items are placed once.

    ``sizes`` ascend and fit ``room``; all ``counts`` are positive. Column generation solves the
    linear program: a knapsack over the current prices finds the pattern to add, until none pays.
    The rounded-down solution is used, and the few items left over go into the fullest patterns.
    """
    if not len(sizes):
        return []
    patterns = np.diag(room // sizes).astype(float)
    # Demands a little apart keep the program from turning in circles where counts are equal.
    inverse, demand = np.diag(1.0 / np.diag(patterns)), counts * (1 + 1e-5 * np.arange(1, len(sizes) + 1) / len(sizes))
    least, even, steady = sizes @ demand / room, sizes / room, STEADY
    for turn in range(1, TURNS * len(sizes) + 1):
        amounts = inverse @ demand
        if amounts.sum() <= least * (1 + GAP):
            break
        prices = inverse.sum(axis=0)
        # Prices jump from turn to turn; leaning on those by size finds patterns that stay useful.
        _, pattern = best_pattern(steady * even + (1 - steady) * prices, sizes, room)
        if prices @ pattern <= 1 + GAP:
            if not steady:
                break
            steady = steady / 2 if steady > 0.1 else 0
            continue
        moved = inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        np.divide(np.maximum(amounts, 0), moved, out=ratios, where=moved > 1e-7)
        out = int(ratios.argmin())
        patterns[:, out] = pattern
        if turn % 50 == 0:
            inverse = inverted(patterns)
        else:
            row = inverse[out] / moved[out]
            inverse -= np.outer(moved, row)
            inverse[out] = row
    used = np.floor(np.maximum(inverted(patterns) @ counts, 0) + 1e-6).astype(np.int64)
    plan, left = [], counts.astype(np.int64)
    for column, times in zip(patterns.T.round().astype(np.int64), used):
        held = column > 0
        times = min(int(times), int((left[held] // column[held]).min()))
        if times:
            plan.append((column, times))
            left = left - column * times
    # Few items of many sizes round down to little: then the fullest patterns alone can be better.
    plans = [plan + filled_up(sizes, left, room), filled_up(sizes, counts.astype(np.int64), room)]
    return min(plans, key=lambda found: sum(times for _, times in found))
