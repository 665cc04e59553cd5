"""NumPy views of Arrow text columns: bytes, words and sliding minima without a loop over characters.

All functions work on the concatenated UTF-8 bytes of many texts at once, in
blocks of bounded size, so the memory of a task does not depend on the batch.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII white space and punctuation.
SPACE_AND_PUNCTUATION = _SPACE.copy()
SPACE_AND_PUNCTUATION[list(string.punctuation.encode())] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``size`` bytes, or one longer text."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, from one running sum."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of every word, and the first word of each text (one more at the end).

    Words are the runs of bytes other than ``separators``, a table of 256 flags
    that has ASCII white space by default; A-Z count as a-z.
    """
    blank = separators[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~blank)
    edge[:-1] = blank
    edge[offsets] = True
    edge[0] = False
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    return span_hashes(_BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by its first word."""
    count = max(len(word_hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0xA0761D6478BD642F | 1) + word_hashes[k : k + count]
        total ^= total >> np.uint64(29)
    return mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, exact bytes: upper and lower case differ."""
    return span_hashes(_EXACT_VALUES[data], starts, ends)


_EXACT_VALUES = np.random.default_rng(3141).integers(1, 1 << 63, 256, dtype=np.uint64)


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer."""
    whole = np.ascontiguousarray(data)
    return np.ndarray(len(whole) - 7, dtype="<u8", buffer=whole, strides=(1,)).copy()


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """First index of each run of equal keys in sorted columns."""
    first = np.zeros(len(keys[0]), dtype=bool)
    first[:1] = True
    for key in keys:
        first[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(first)


def spread(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Give every row the value of its group."""
    return np.repeat(values, np.diff(np.append(starts, count)))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted order by several keys, where each further key only orders the rows still tied."""
    order = np.argsort(keys[0], kind="stable")
    tied_keys = [keys[0]]
    for key in keys[1:]:
        starts = group_starts(*(k[order] for k in tied_keys))
        sizes = np.diff(np.append(starts, len(order)))
        group = np.repeat(np.arange(len(starts)), sizes)
        rows = np.flatnonzero(np.repeat(sizes > 1, sizes))
        order[rows] = order[rows][np.lexsort((key[order[rows]], group[rows]))]
        tied_keys.append(key)
    return order
