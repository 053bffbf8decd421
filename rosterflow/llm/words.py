"""Words of many texts at once, as hashed numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), with A-Z folded to a-z.  The functions work on Arrow string columns
without making a Python object per word, so a task handles some tens of MB of
text a second and needs memory for one slice of texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space between words, as a regular expression class and as a set of bytes.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are taken in slices of about so many bytes (one longer text alone).
SLICE_BYTES = 1 << 21

_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 0x20
_EXACT_CODE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODE = _EXACT_CODE[_FOLD]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """``hashes`` holds a 64-bit hash per word; words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, offsets of each text in them); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + rows + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        # No more than about needed: tasks get the table along with the functions that use it.
        steps = np.full(max(n, 2 * len(_powers[kind])), base)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever they lie."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODE if fold else _EXACT_CODE)[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", _BASE_INVERSE, len(data) + 1)[start])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that lie at ``offsets`` in ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    return Words(span_hashes(data, start, end, fold=True), np.searchsorted(start, offsets), start, end)


def word_hash(word: str) -> int:
    """The hash that ``split_words`` gives one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(split_words(data, np.array([0, len(data)])).hashes[0])
