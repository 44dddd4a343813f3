"""Cutting stock by column generation: how to fill equal rolls with pieces of given lengths.

A pattern says how many pieces of each size one roll holds.  The linear program over
patterns starts with one pattern per size.  Its prices tell what a piece of each size is
worth; the most valuable pattern, found by a knapsack program, joins until none is worth
more than a roll.  Patterns are then used a whole number of times, and the few pieces
left over are packed by the largest that fits.

The work depends on the number of sizes, never on the number of pieces.
"""

from __future__ import annotations

import numpy as np

# The search ends once the program is within this share of its bound.
TOLERANCE = 0.001


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern of pieces that fit into `room`; `sizes` ascend. Returns its value and counts."""
    worth, choice = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for space in range(1, room + 1):
        worth[space] = worth[space - 1]
        if fitting[space]:
            options = worth[space - sizes[: fitting[space]]] + values[: fitting[space]]
            piece = int(options.argmax())
            if options[piece] > worth[space]:
                worth[space], choice[space] = options[piece], piece
    counts, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            counts[choice[space]] += 1
            space -= sizes[choice[space]]
    return float(worth[room]), counts


def fractional_plan(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, to cut exactly `demand` pieces of each size."""
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1.0 / (room // sizes))
    uses = inverse @ demand
    floor = (sizes * demand).sum() / room  # no plan takes fewer rolls than its material
    while True:
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        floor = max(floor, uses.sum() / value)
        if value <= 1 + 1e-9 or uses.sum() <= floor * (1 + TOLERANCE):
            return patterns, uses
        change = inverse @ pattern
        growing = change > 1e-9
        ratios = np.where(growing, uses / np.where(growing, change, 1), np.inf)
        leaving = int(ratios.argmin())
        amount = ratios[leaving]
        uses = np.maximum(uses - amount * change, 0)
        uses[leaving] = amount
        patterns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns, as counts per size, and how many rolls to cut by each; all of `demand` is cut exactly."""
    left, plan = demand.astype(np.int64), []
    if not left.any():
        return plan
    patterns, uses = fractional_plan(sizes, demand.astype(float), room)
    for column in np.argsort(-uses, kind="stable"):
        pattern = patterns[:, column].astype(np.int64)
        used = pattern > 0
        times = min(int(uses[column] + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            plan.append((pattern, times))
            left = left - times * pattern
    while left.any():
        pattern, space = np.zeros_like(left), room
        for size in np.flatnonzero(left)[::-1]:
            pattern[size] = min(left[size], space // sizes[size])
            space -= pattern[size] * sizes[size]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan
