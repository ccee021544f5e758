"""Words and word runs of Arrow text columns as arrays of 64-bit hashes.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return.  Hashes are the same on every machine and in every
process, so they can be joined on.  Texts are read whole; memory is bounded by
working on a few megabytes at a time, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SHINGLE = 5

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z; bytes of other scripts stay as they are
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a finaliser: one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
#: Multipliers by place in a run; runs can be up to so long.
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


class Words(NamedTuple):
    """Word hashes of several texts: text i has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` are the words' first bytes in the texts laid end to end.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins; a null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, fold_case: bool = False, punctuation: bool = True) -> Words:
    """Hash every word of every text.

    ``fold_case`` takes A-Z as a-z.  Without ``punctuation`` all ASCII signs
    separate words as white space does.
    """
    separator = _SEPARATOR if punctuation else _NOT_ALPHANUMERIC
    data, offsets = text_bytes(column)
    found, starts = [], []
    at = 0
    while at < len(data):
        to = _cut(data, offsets, at)
        part = data[at:to]
        solid = ~separator[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = offsets[np.searchsorted(offsets, at, side="right") : np.searchsorted(offsets, to)] - at
        begins[inner[solid[inner]]] = True
        first = np.flatnonzero(begins)
        if len(first):
            codes = _BYTE_CODE[_FOLD[part] if fold_case else part]
            codes[~solid] = 0
            sums = np.add.reduceat(codes * _power(len(part)), first)
            found.append(mix(sums * _power_inverse(len(part))[first]))
            starts.append(first + at)
        at = to
    if not found:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.int64))
    first = np.concatenate(starts)
    return Words(np.concatenate(found), np.searchsorted(first, offsets), first)


def _cut(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The end of the next piece to hash, never inside a word."""
    to = at + SLICE_BYTES
    if to >= len(data):
        return len(data)
    row = int(offsets[np.searchsorted(offsets, to, side="right") - 1])
    if row > at:
        return row
    gaps = np.flatnonzero(_SEPARATOR[data[at + 1 : to]])
    if len(gaps):
        return at + 1 + int(gaps[-1])
    next_row = int(offsets[np.searchsorted(offsets, at, side="right")])
    gaps = np.flatnonzero(_SEPARATOR[data[to:next_row]])
    return to + int(gaps[0]) if len(gaps) else next_row


def _table(base: np.uint64, length: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < length:
        size = max(length, SLICE_BYTES)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size > SLICE_BYTES:
            return have
        _powers[int(base)] = have
    return have[:length]


def _power(length: int) -> np.ndarray:
    return _table(_BASE, length)


def _power_inverse(length: int) -> np.ndarray:
    return _table(_BASE_INVERSE, length)


def runs(hashes: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``length`` words, from its first word on; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total += hashes[k : n + k] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: Words, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """For each text its sorted distinct runs of ``length`` words.

    A text with fewer words has one element, the whole sequence; one without
    words has none.
    """
    every = runs(texts.hashes, length)
    for begin, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
        if end - begin >= length:
            ordered = np.sort(every[begin : end - length + 1])
            fresh = np.empty(len(ordered), dtype=bool)
            fresh[0] = True
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            yield ordered[fresh]
        else:
            yield runs(texts.hashes[begin:end], end - begin) if end > begin else every[:0]
