"""Simple-8b coding of integers in 64-bit words, vectorised over blocks.

The top four bits of a word select how many values it holds and how wide each
is; the other 60 bits hold them, the first lowest. Selector 0 marks an escape:
a value too wide for a word, kept in a list beside the words, whose place in
that list the word holds. Values are coded in blocks of 240, and the first
word of every block is recorded, so blocks can be coded and decoded together
or read alone.
"""

from __future__ import annotations

import numpy as np

#: Values in a word by selector; each is 60 // values bits wide. 0: escape.
VALUES = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = 60 // VALUES
BLOCK = 240
_POWERS = np.uint64(1) << np.arange(61, dtype=np.uint64)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits of each value; 61 where a word cannot hold it."""
    if values.max(initial=0) < 1 << 53:  # doubles hold these exactly
        return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    return np.searchsorted(_POWERS, values, side="right").astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escaped values."""
    values = values.astype(np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    bits = _widths(values)
    # The selector at each place, should a word begin there: the most values
    # that all fit, none beyond the block's end.
    grid = np.full(blocks * BLOCK + 60, 255, dtype=np.uint8)
    grid[:n] = bits
    left = np.tile(np.arange(BLOCK, 0, -1, dtype=np.uint8), blocks)
    left[n:] = 0
    if n % BLOCK:
        left[n - n % BLOCK:n] = np.arange(n % BLOCK, 0, -1)
    # Where more values fit, fewer do too: the number of fitting selectors tells the best.
    fitting = np.zeros(blocks * BLOCK, dtype=np.uint8)
    widest, reach = grid, 1
    for k in range(len(VALUES) - 1, 0, -1):
        # No run is more than twice as long as the one before, so two of those cover it.
        step = VALUES[k] - reach
        if step:
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach = VALUES[k]
        fitting += (widest[: len(fitting)] <= WIDTHS[k]) & (left >= VALUES[k])
    selector = np.where(fitting > 0, len(VALUES) - fitting, 0)
    # All blocks take their next word at once.
    at, end = np.arange(blocks) * BLOCK, np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    starts, owners = [], []
    live = np.arange(blocks)
    while len(live):
        starts.append(at[live])
        owners.append(live)
        at[live] += VALUES[selector[at[live]]]
        live = live[at[live] < end[live]]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, dtype=np.int64)
    chosen = selector[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        rows = chosen == k
        if k == 0:
            words[rows] |= np.arange(rows.sum(), dtype=np.uint64)
            continue
        first = starts[rows]
        packed = words[rows]
        for j in range(VALUES[k]):
            packed |= values[first + j] << np.uint64(j * WIDTHS[k])
        words[rows] = packed
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK), values[starts[chosen == 0]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of any whole run of words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = VALUES[selector]
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for k in np.unique(selector):
        rows = selector == k
        first = ends[rows] - counts[rows]
        if k == 0:
            out[first] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        packed, width = words[rows], np.uint64(WIDTHS[k])
        mask = (np.uint64(1) << width) - np.uint64(1)
        for j in range(VALUES[k]):
            out[first + j] = packed & mask
            packed >>= width
    return out
