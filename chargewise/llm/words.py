"""Words, lines and shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Texts arrive as one UTF-8 byte array with row offsets. Words are runs of
characters other than ASCII white space, so they can be cut and hashed on the
bytes of a whole batch at once, without a Python string per word. Equal byte
runs always get equal hashes, in every task and every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # one per code point

SLICE_BYTES = 2 << 20
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class Texts(NamedTuple):
    """Some consecutive rows: their first row's number, bytes and row offsets."""
    row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``limit`` bytes; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; spans ascend and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, "right"))
        if j <= i:  # one span longer than a block
            digest = hashlib.blake2b(data[base:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        values = np.zeros(ends[j - 1] - base + 1, np.uint64)
        np.multiply(_BYTE_CODES[data[base:ends[j - 1]]], _POWERS[:len(values) - 1], out=values[:-1])
        edges = np.column_stack([starts[i:j], ends[i:j]]).ravel() - base
        sums = np.add.reduceat(values, edges)[::2]
        sums[starts[i:j] == ends[i:j]] = 0
        out[i:j] = mix(sums * _INVERSE[starts[i:j] - base])
        i = j
    return out


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for empty rows."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class Words(NamedTuple):
    """Byte spans of all words, and for each row the number of its first word."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Texts) -> Words:
    word = ~SPACE[texts.data]
    if not len(word):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(texts.rows + 1, np.int64))
    cut = np.zeros(len(word) + 1, bool)
    cut[texts.offsets] = True
    before = cut[:-1].copy()
    before[1:] |= ~word[:-1]
    after = cut[1:].copy()
    after[:-1] |= ~word[1:]
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def find_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each line: the parts between line feeds."""
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.offsets[:-1], feeds + 1])
    row = np.concatenate([np.arange(texts.rows), np.searchsorted(texts.offsets, feeds, "right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    last = np.append(row[1:] != row[:-1], True)
    ends = np.where(last, texts.offsets[row + 1], np.append(starts[1:], 0) - 1)
    return starts, ends, row


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of a row, and the row offsets in them.

    A row with fewer words gives one shingle of them all; a row without words none.
    """
    words = np.diff(first)
    counts = np.maximum(words - n + 1, words > 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    short = bool((words[words > 0] < n).any())
    end = np.repeat(first[1:], counts) if short else None
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        value = hashes[np.minimum(at + k, len(hashes) - 1)] if short else hashes[at + k]
        if short:
            value = np.where(at + k < end, value, np.uint64(0))
        out = out * np.uint64(_BASE) + value
    return mix(out), offsets


def by_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Make hashes of different rows differ, so that repeats within a row can be found at once."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    return mix(hashes + rows * np.uint64(0xD1342543DE82EF95))
