"""Words of whole columns of text as numpy arrays.

A column of texts is looked at as one array of UTF-8 bytes. Word boundaries
come from a table over byte values, and every word gets a 64-bit hash, so no
Python object is made for a word. All separators used here are ASCII, and no
byte of a longer UTF-8 character is ASCII, so bytes split exactly where
characters would.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words are runs of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
BLANK_SEPARATED = np.ones(256, bool)
BLANK_SEPARATED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words are runs of ASCII letters, digits and any character beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    LETTERS_AND_DIGITS[_low:_high] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_MIX_A, _MIX_B, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # by number of bytes kept
_LONG_WORD = 256


class Words(NamedTuple):
    """Words of several texts: byte positions in `data`, a hash each, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more than there are texts; text i has words first[i] to first[i + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its texts in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces_of(column: pa.Array, most_bytes: int = 1 << 20) -> list[pa.Array]:
    """The column cut into runs of whole texts of about `most_bytes`, so that working arrays stay small."""
    _, at = text_bytes(column)
    cuts = np.unique(np.r_[0, np.searchsorted(at, np.arange(most_bytes, at[-1], most_bytes)), len(column)])
    return [column.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` between neighbouring positions of `first`."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def find_words(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray = BLANK_SEPARATED, lower: bool = True) -> Words:
    """Words of texts that lie one after another in `raw`; `lower` turns A-Z into a-z first."""
    data = np.zeros(len(raw) + 8, np.uint8)  # a word's last bytes are read eight at a time
    data[: len(raw)] = _LOWER[raw] if lower else raw
    is_in = inside[raw]
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = is_in[:-1], is_in[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = False
    after[edges - 1] = False
    start, end = np.flatnonzero(is_in & ~before), np.flatnonzero(is_in & ~after) + 1
    return Words(data, start, end, hash_words(data, start, end), np.searchsorted(start, offsets))


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each word; eight more bytes must follow the last word in `data`."""
    eights = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    size = end - start
    h = mix((eights[start] & _KEEP[np.minimum(size, 8)]) + _STEP * size.astype(np.uint64)) if len(start) else np.zeros(0, np.uint64)
    more, done = np.flatnonzero((size > 8) & (size <= _LONG_WORD)), 8
    while len(more):
        part = eights[start[more] + done] & _KEEP[np.minimum(size[more] - done, 8)]
        h[more] = mix(h[more] * _STEP + part)
        done += 8
        more = more[size[more] > done]
    for i in np.flatnonzero(size > _LONG_WORD):
        h[i] = int.from_bytes(blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return h


def hash_windows(word_hash: np.ndarray, width: int) -> np.ndarray:
    """A hash for every window of `width` neighbouring words, by the position of its first word."""
    n = len(word_hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = word_hash[:n].copy()
    for k in range(1, width):
        h *= _MIX_A
        h += word_hash[k : k + n]
    return mix(h)
