"""Suffix sorting by induction, with its large arrays on disk.

Suffixes are told apart by whether they are smaller (S) or larger (L) than the one after them. Once the
leftmost S suffixes of each run are in order, the order of all others follows by induction: reading the
suffixes from the smallest on, each puts the one before it, if that is L, at the end of the queue of its first
symbol; reading backwards does the same for S. The leftmost S suffixes are put in order by the same routine, on
a string that names the stretches between them.

Suffixes with the same first symbol form one queue, and a queue is read and filled in blocks, so each step
handles many suffixes at once. Queues lie one after the other in an array that is mapped to an unnamed file,
which the system drops when the task ends, also if it fails.
"""

from __future__ import annotations

import tempfile

import numpy as np


def disk_array(size: int, dtype: type = np.int64) -> np.ndarray:
    """An array in an unnamed temporary file of this task."""
    return np.memmap(tempfile.TemporaryFile(), dtype, "w+", shape=max(1, size))[:size]


def running_hash(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and inverse powers from which `stretch_hash` gets the hash of any stretch of `symbols`."""
    base = 0x9E3779B97F4A7C15 | 1
    n = len(symbols) + 1
    powers, inverse = disk_array(n, np.uint64), disk_array(n, np.uint64)
    for out, factor in ((powers, base), (inverse, pow(base, -1, 1 << 64))):
        out[:] = np.uint64(factor)
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    # Spread the symbols over 64 bits: sums of small numbers times powers would collide on regular texts.
    spread = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    spread *= np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(29)
    powers[1:] = np.cumsum(spread * powers[:-1], dtype=np.uint64)
    powers[0] = 0
    return powers, inverse


def stretch_hash(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return (sums[stop] - sums[start]) * inverse[start]


def by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Suffix order of a string with many different symbols: ranks of stretches of 1, 2, 4, ... symbols."""
    n, span = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        beyond = np.zeros(n, np.int64)
        beyond[:max(0, n - span)] = rank[span:] + 1
        key = rank * (n + 1) + beyond
        order = np.argsort(key)
        ordered = key[order]
        place = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        rank[order] = place
        if place[-1] == n - 1:
            return order
        span *= 2


class Queues:
    """One queue per first symbol, as stretches of one array; filled forwards or backwards."""

    def __init__(self, array: np.ndarray, text: np.ndarray, at: np.ndarray, backwards: bool):
        self.array, self.text, self.at, self.step = array, text, at, -1 if backwards else 1

    def push(self, suffixes: np.ndarray) -> None:
        first = self.text[suffixes]
        order = np.argsort(first, kind="stable")
        first, suffixes = first[order], suffixes[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        sizes = np.diff(np.append(starts, len(first)))
        nth = np.arange(len(first)) - np.repeat(starts, sizes)
        self.array[self.at[first] + self.step * nth] = suffixes
        self.at[first[starts]] += self.step * sizes


def induce(text: np.ndarray, is_small: np.ndarray, seeds: np.ndarray, alphabet: int) -> np.ndarray:
    """Order of all suffixes from the leftmost S suffixes `seeds`, given in their order."""
    sizes = np.bincount(text, minlength=alphabet)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    found = disk_array(len(text))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=alphabet))

    def before(block: np.ndarray, small: bool) -> np.ndarray:
        block = block[block > 0] - 1
        return block[is_small[block] == small]

    heads = Queues(found, text, starts.copy(), backwards=False)
    for symbol in np.flatnonzero(sizes).tolist():
        read = int(starts[symbol])
        while read < heads.at[symbol]:
            block = np.array(found[read:heads.at[symbol]])
            read += len(block)
            if len(larger := before(block, False)):
                heads.push(larger)
        block = seeds[seed_ends[symbol - 1] if symbol else 0:seed_ends[symbol]]
        if len(larger := before(block, False)):
            heads.push(larger)
    tails = Queues(found, text, ends - 1, backwards=True)
    # The last suffix has no successor to induce it.
    tails.push(np.array([len(text) - 1]))
    for symbol in np.flatnonzero(sizes)[::-1].tolist():
        read = int(ends[symbol]) - 1
        while read > tails.at[symbol]:
            block = np.array(found[tails.at[symbol] + 1:read + 1])[::-1]
            read -= len(block)
            if len(smaller := before(block, True)):
                tails.push(smaller)
        block = np.array(found[starts[symbol]:heads.at[symbol]])[::-1]
        if len(smaller := before(block, True)):
            tails.push(smaller)
    return found


def suffix_order(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Starts of all suffixes of `text` in order; its last symbol must be 0 and stand nowhere else."""
    n = len(text)
    if n < 3 or alphabet > n // 64:
        return by_doubling(text)
    # A suffix is S if the next different symbol is larger.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], True)
    is_small = np.repeat(rises, np.diff(np.append(-1, change)))
    leftmost = is_small.copy()
    leftmost[0] = False
    leftmost[1:] &= ~is_small[:-1]
    seeds = np.flatnonzero(leftmost)
    if len(seeds) > 1:
        # With the seeds in any order, induction still puts the stretches between them in order.
        order = induce(text, is_small, seeds, alphabet)
        order = order[leftmost[order]]
        sums, inverse = running_hash(text)
        stop = np.zeros(n, np.int64)
        stop[seeds] = np.minimum(np.append(seeds[1:], n - 1) + 1, n)
        size, mark = stop[order] - order, stretch_hash(sums, inverse, order, stop[order])
        name = np.cumsum(np.append(0, (size[1:] != size[:-1]) | (mark[1:] != mark[:-1])))
        names = np.zeros(n, np.int64)
        names[order] = name
        seeds = seeds[suffix_order(names[seeds], int(name[-1]) + 1)] if name[-1] < len(seeds) - 1 else order
    return induce(text, is_small, seeds, alphabet)
