"""Words and word shingles of whole texts, found on the UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Words and shingles are held as
64-bit hashes, so a batch is handled with a few numpy passes and no Python object
per word.  Texts are taken a slice at a time, so memory follows the slice (or the
longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C17  # odd, and 3 modulo 4
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable on its own."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
EXACT_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(length, SLICE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts in them; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def strings(column: pa.Array, rows: int = 256) -> Iterator[str]:
    """The column's texts, a few at a time as Python strings; a null text is empty."""
    for first in range(0, len(column), rows):
        for text in column.slice(first, rows).to_pylist():
            yield text or ""


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes, one text at least."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each text's words start in those arrays.

    ``bounds`` are the offsets of the texts within ``data``, the first being 0.
    """
    inside = ~_IS_SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """One 64-bit hash per span of bytes, the same wherever the span stands; A-Z count as a-z, unless ``values`` differ."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(column: pa.Array, width: int, marked: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Per text, the hashes of its ``width``-word shingles in text order, below 2**63.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.  Shingles whose hash is in the sorted array ``marked``
    get 2**63 added, so that they sort behind all others.
    """
    table = None
    if marked is not None:
        table = np.zeros(1 << 20, dtype=bool)
        table[marked >> np.uint64(43)] = True
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first]: offsets[last]]
        starts, ends, at = word_spans(part, offsets[first: last + 1] - offsets[first])
        words = word_hashes(part, starts, ends)
        rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            rolled = (rolled ^ words[k: k + len(rolled)]) * np.uint64(_BASE)
            rolled ^= rolled >> np.uint64(32)
        short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < width))
        whole = np.array([_sequence(words[at[i]: at[i + 1]]) for i in short], dtype=np.uint64)
        found = np.concatenate([rolled, whole]) >> np.uint64(1)
        if table is not None:
            likely = np.flatnonzero(table[found >> np.uint64(43)])
            sure = likely[np.isin(found[likely], marked)]
            found[sure] |= np.uint64(1 << 63)
        place = dict(zip(short.tolist(), range(len(rolled), len(found)), strict=True))
        for i, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if i in place:
                yield found[place[i]: place[i] + 1]
            else:
                yield found[low: max(low, high - width + 1)]


def _sequence(words: np.ndarray) -> int:
    """Hash of a whole short word sequence; its length counts."""
    value = len(words)
    for word in words.tolist():
        value = (value ^ word) * _BASE % (1 << 64)
        value ^= value >> 29
    return value


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
