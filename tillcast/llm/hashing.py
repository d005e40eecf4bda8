"""Hashing of words and byte ranges of many texts at once.

Texts are laid end to end in one block of bytes. A polynomial hash of every
prefix of the block gives the hash of any byte range by one subtraction, so
words, shingles and windows are hashed without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class PrefixHashes:
    """Polynomial hashes of all prefixes of a block of bytes."""

    def __init__(self, block: np.ndarray):
        size = 1 << max(12, int(len(block)).bit_length())
        self.powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[block] * self.powers[: len(block)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``starts`` up to ``ends``."""
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def text_blocks(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts of a batch as blocks: (first row, offsets of the texts, bytes).

    A block holds whole texts, up to ``limit`` bytes or a single longer text.
    Null texts are empty.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        own = offsets[first : last + 1]
        yield first, own - own[0], data[own[0] : own[-1]]
        first = last


def words(block: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``block``; words never cross ``breaks``."""
    inside = ~SPACE[block]
    fresh = np.zeros(len(block) + 1, dtype=bool)
    fresh[breaks] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def lower_case(block: np.ndarray) -> np.ndarray:
    """``block`` with A-Z in lower case."""
    return np.where((block >= 65) & (block <= 90), block + np.uint8(32), block)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Sorted batches joined to tables of about ``rows`` rows that never split a group of equal ``column`` values."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table[column].to_numpy()
        # The last group may go on in the next batch.
        whole = int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield table.slice(0, whole)
        waiting = table.slice(whole).to_batches()
        count -= whole
    if count:
        yield pa.Table.from_batches(waiting)
