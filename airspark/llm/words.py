"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

The helpers work on the UTF-8 bytes of a column slice at once, so a task needs no
Python object per word.  A word is a run of bytes that belong to a word class; two
words are the same if their hashes are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once; bounds the memory of a task whatever the length of a text.
_PIECE = 1 << 18
#: Longest table of factors that a worker keeps.
_KEPT = 1 << 20

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def _byte_class(*gaps: tuple[int, int]) -> np.ndarray:
    known = np.ones(256, dtype=bool)
    for first, last in gaps:
        known[first:last + 1] = False
    return known


#: Runs of anything but ASCII white space.
SPACED = _byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, letters a-z (after lower-casing) and all non-ASCII characters.
LETTERS = _byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of some rows in text order: row i owns hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def paired(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mixed(x * _STEP + (y ^ (y >> np.uint64(31))))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    if held is None or not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(held, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@cache
def _return_memory() -> None:
    """Give freed arrays back to the system at once: a Python worker outlives its task, and others need the memory.

    By default the C library of Linux keeps blocks of up to 32 MB for itself.  Elsewhere this does nothing.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        library.mallopt(-3, 4 << 20)  # from this size on, each block is mapped and unmapped by itself
        library.mallopt(-1, 16 << 20)  # free memory at the end of the heap that may stay


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``most`` bytes of the text column, one row at least."""
    _return_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def words(texts: pa.Array, kind: np.ndarray, lower: bool = True) -> Words:
    """Hashed words of each row, after lower-casing A-Z if asked; null and empty texts have none."""
    case = _LOWER if lower else _SAME
    data, offsets = text_bytes(texts)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        upto = min(len(data), at + _PIECE)
        if upto < len(data):
            gaps = np.flatnonzero(~kind[case[data[at:upto]]])
            if len(gaps):
                upto = at + int(gaps[-1]) + 1
            else:  # one word longer than a piece: go on to its end
                while upto < len(data) and kind[case[data[upto]]]:
                    upto += 1
        parts.append(_piece(case[data[at:upto]], offsets, at, kind))
        at = upto
    if not parts:
        none = np.empty(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    hashes, begin, end = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, np.searchsorted(begin, offsets), begin, end)


def _piece(data: np.ndarray, offsets: np.ndarray, at: int, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = kind[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(data))] - at
    starts[cuts] = inside[cuts]  # a row begins
    cuts = cuts[cuts > 0] - 1
    ends[cuts] = inside[cuts]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers = _powers(_STEP, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=total[1:])
    hashes = mixed((total[end] - total[begin]) * _powers(_BACK, len(data))[begin])
    return hashes, begin + at, end + at


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_STEP, len(hashes)), out=total[1:])
    return mixed((total[size:] - total[:-size]) * _powers(_BACK, len(hashes))[:len(hashes) - size + 1])


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The factors of places 0 to n - 1 in a hash of a sequence, and what undoes them."""
    return _powers(_STEP, n), _powers(_BACK, n)


_known: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    if len(_known.get(int(base), ())) < n:
        table = np.full(max(n, 1 << 12), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n > _KEPT:
            return table
        _known[int(base)] = table
    return _known[int(base)][:n]
