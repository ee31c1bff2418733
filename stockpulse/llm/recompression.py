"""Recompression: a run-length grammar of a sequence that tells how far two of its places continue alike.

The sequence is shortened in turns. Block compression writes each run of one symbol as a single new symbol, and pair
compression deals the symbols to two sides and writes each neighbouring left and right one as a new symbol. Equal
stretches become equal symbols but for a few at their ends, so two places are compared by climbing the levels while their
symbols agree and coming down again where they differ. All queries climb together, as arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Level:
    """The symbols of one level and the phrases that are the next one's symbols."""

    symbols: np.ndarray
    #: The phrase of each symbol, and the first symbol of each phrase (and the end).
    phrase: np.ndarray
    first: np.ndarray
    #: Whether phrases are runs of one symbol; else they are pairs and single symbols.
    blocks: bool

    def mirrored(self) -> Level:
        """The same level read from the end."""
        count = len(self.first) - 1
        return Level(self.symbols[::-1], count - 1 - self.phrase[::-1], len(self.symbols) - self.first[::-1], self.blocks)

    def inside(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Where ``i`` or ``j`` does not begin a phrase."""
        return (self.first[self.phrase[i]] != i) | (self.first[self.phrase[j]] != j)

    def alike(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols to pass at places that hold the same one."""
        if not self.blocks:
            return np.ones_like(i)
        return np.minimum(self.first[self.phrase[i] + 1] - i, self.first[self.phrase[j] + 1] - j)


def _grouped(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """The level of ``symbols`` whose phrases begin where told, and the symbols of the next level."""
    starts = np.flatnonzero(begins)
    first = np.append(starts, len(symbols))
    length = np.diff(first)
    second = length if blocks else np.where(length == 2, symbols[first[1:] - 1] + 1, 0)
    above, _ = pd.factorize(symbols[starts] * (int(second.max()) + 1) + second)
    return Level(symbols, np.cumsum(begins) - 1, first, blocks), above


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels of ``symbols`` (whole numbers from 0, fewer than 2**31) until no symbol is left twice.

    The last level tells all places apart, so nothing climbs beyond it.
    """
    levels, turn = [], 0
    symbols = symbols.astype(np.int64)
    while symbols.max() + 1 < len(symbols) or not levels:
        new = np.append(True, symbols[1:] != symbols[:-1])
        if not new.all():
            level, symbols = _grouped(symbols, new, True)
            levels.append(level)
            continue
        # Neighbours differ in some bit of their numbers, so a pair is found before all bits have had their turns.
        bit, side = divmod(turn % (2 * int(symbols.max()).bit_length()), 2)
        turn += 1
        left = (symbols >> bit & 1) == side
        new[1:] = ~(left[:-1] & ~left[1:])
        if not new.all():
            level, symbols = _grouped(symbols, new, False)
            levels.append(level)
    return levels


def common_length(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from the places ``i`` and from ``j`` on are the same.

    Each pair of places must meet a difference before the end, as it does if the last symbol is like no other.
    """
    begin, query = i, np.arange(len(i))
    apart: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = []
    for level in levels:
        same = level.symbols[i] == level.symbols[j]
        apart.append([(query[~same], i[~same], j[~same])])
        query, i, j = query[same], i[same], j[same]
        if not len(query):
            break
        step = np.where(level.inside(i, j), level.alike(i, j), 0)
        i, j = i + step, j + step
        ended = level.inside(i, j)  # one block is longer than the other
        apart[-1].append((query[ended], i[ended], j[ended]))
        query, i, j = query[~ended], level.phrase[i[~ended]], level.phrase[j[~ended]]
    else:
        apart.append([(query, i, j)])
    for depth in range(len(apart) - 1, -1, -1):
        query, i, j = (np.concatenate(part) for part in zip(*apart[depth]))
        if depth:
            below = levels[depth - 1]
            i, j = below.first[i], below.first[j]
            step = np.where(below.symbols[i] == below.symbols[j], below.alike(i, j), 0)
            apart[depth - 1].append((query, i + step, j + step))
    length = np.empty(len(begin), dtype=np.int64)
    length[query] = i
    return length - begin
