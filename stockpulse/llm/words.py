"""Hashes of words and word n-grams for whole Arrow text columns, as numpy array operations.

A word is a run of letters and digits; ASCII and Latin-1 letters are compared without case. Positions are bytes of
the UTF-8 text. A block of rows is handled at a time, so memory follows the longest text and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_U = np.uint64
_RANDOM = np.random.default_rng(20240701)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = _U(0x9E3779B97F4A7C15)
_UNSTEP = _U(pow(int(_STEP), -1, 2**64))
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | _U(1)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
for _span in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IN_WORD[slice(*_span)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse; the usual size is kept."""
    if size in _POWERS:
        return _POWERS[size]
    up, down = np.full(size, _STEP), np.full(size, _UNSTEP)
    up[0] = down[0] = 1
    found = np.multiply.accumulate(up), np.multiply.accumulate(down)
    if size <= 2 * BLOCK_BYTES:
        _POWERS[size] = found
    return found


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the sequence ``values[start:end]`` for each span, from one running sum."""
    size = 1 << max(19, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 capitals as small letters."""
    out = _FOLD[data]
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = lead[(data[lead] >= 0x80) & (data[lead] <= 0x9E) & (data[lead] != 0x97)]
    out[capital] += 32
    return out


@dataclass
class Words:
    """The words of a block: hash, row, and first and last byte."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = _IN_WORD[data]
    for lead, second in ((0xC2, None), (0xE2, 0x80), (0xE3, 0x80)):  # non-ASCII punctuation and blanks
        at = np.flatnonzero(data[:-1] == lead)
        if second is not None:
            at = at[data[at + 1] == second]
            at = at[at + 2 < len(data)]
            inside[at + 2] = False
        inside[at] = inside[at + 1] = False
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(BYTE_VALUES[folded(data)], starts, ends)
    return Words(hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends)


def ngrams(hashes: np.ndarray, units: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` successive words of each unit, with their unit, in unit order.

    ``units`` must not fall. A unit of fewer than ``n`` words has one gram of all its words.
    """
    if not len(hashes):
        return hashes, units
    first = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
    counts = np.diff(first, append=len(units))
    grams = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        grams += hashes[k : k + len(grams)] * _PLACE[k]
    owner = units[: len(grams)]
    whole = owner == units[n - 1 :] if len(grams) else np.zeros(0, dtype=bool)
    grams, owner = grams[whole], owner[whole]
    if (short := counts < n).any():
        at, size = first[short], counts[short]
        extra = np.zeros(len(at), dtype=np.uint64)
        for k in range(n - 1):
            has = size > k
            extra[has] += hashes[at[has] + k] * _PLACE[k]
        grams, owner = np.concatenate((grams, extra)), np.concatenate((owner, units[at]))
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    return mix(grams), owner


def band_hashes(grams: np.ndarray, owner: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band hashes, one line of ``bands`` values per distinct owner, in owner order."""
    first = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1)) if len(owner) else np.zeros(0, dtype=np.int64)
    seeds = np.random.default_rng(7).integers(1, 2**63, (2, bands * rows), dtype=np.uint64)
    out = np.zeros((len(first), bands), dtype=np.uint64)
    if len(first):
        for k in range(bands * rows):
            least = np.minimum.reduceat(grams * (seeds[0, k] | _U(1)) + seeds[1, k], first)
            out[:, k // rows] += mix(least) * _PLACE[k % rows]
    return mix(out + np.arange(bands, dtype=np.uint64))


def pair_keys(grams: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets share at least one if their Jaccard similarity is ``threshold`` (over 0.5) or more.

    ``grams`` holds the sets one after another, each sorted and without repeats, and ``sizes`` their sizes. Similar sets
    differ in so few grams that their two least common ones are among the first of either set, so each pair of these first
    grams is a key. Returns the keys and the place of their set.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    front = np.minimum(sizes, sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 2)
    alone = np.flatnonzero(sizes[owner] == 1)
    keys, owners = [grams[alone] * _PLACE[0]], [owner[alone]]
    for step in range(1, int(front.max(initial=0))):
        first = np.flatnonzero(place + step < front[owner])
        keys.append(grams[first] * _PLACE[0] + grams[first + step] * _PLACE[1])
        owners.append(owner[first])
    return mix(np.concatenate(keys)), np.concatenate(owners)


def prefix_hashes(data: np.ndarray, found: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word, which endings leave alone."""
    return span_hashes(BYTE_VALUES[folded(data)], found.starts, np.minimum(found.starts + size, found.ends))
