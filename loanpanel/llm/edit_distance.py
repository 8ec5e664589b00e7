"""Whether two strings are within a few edits, for many pairs at once."""

from __future__ import annotations

import numpy as np

_ONE, _TOP = np.uint64(1), 63
_CHUNK = 4096


def within_edits(a: list[bytes], b: list[bytes], most: int) -> np.ndarray:
    """For each pair, whether at most `most` inserted, deleted or replaced bytes turn one into the other.

    Only cells within `most` of the distance matrix's diagonal matter. A column
    of that band is one machine word for each pair, which holds where values
    rise or fall by one, and a few word operations give the next column.
    """
    size_a, size_b = np.fromiter(map(len, a), np.int64, len(a)), np.fromiter(map(len, b), np.int64, len(b))
    close = np.abs(size_a - size_b) <= most
    out = close & (np.maximum(size_a, size_b) <= most)
    todo = np.flatnonzero(close & (np.minimum(size_a, size_b) >= most) & ~out)
    for i in np.flatnonzero(close & ~out & (np.minimum(size_a, size_b) < most)):
        out[i] = _plain(a[i], b[i]) <= most
    todo = todo[np.argsort(size_b[todo], kind="stable")]
    for start in range(0, len(todo), _CHUNK):
        part = todo[start : start + _CHUNK]
        out[part] = _banded([a[i] for i in part], [b[i] for i in part], size_a[part], size_b[part], most) <= most
    return out


def _plain(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _matrix(strings: list[bytes], size: np.ndarray, before: int, after: int, fill: int) -> np.ndarray:
    """Strings as columns, with room before and after that matches nothing."""
    out = np.full((before + int(size.max()) + after, len(strings)), fill, np.uint8)
    for i, s in enumerate(strings):
        out[before : before + len(s), i] = np.frombuffer(s, np.uint8)
    return out


def _banded(a: list[bytes], b: list[bytes], size_a: np.ndarray, size_b: np.ndarray, most: int) -> np.ndarray:
    """Distances where they are at most `most`, else something larger. Strings are UTF-8, so never hold 0xFE or 0xFF."""
    rows = _matrix(a, size_a, most, 2 * most + int(max(0, size_b.max() - size_a.max())), 0xFF)
    columns = _matrix(b, size_b, 0, 0, 0xFE)
    # The word's top bit is the row `most` below the diagonal; the bits under it are the rows above.
    up = np.full(len(a), (1 << 64) - (1 << (_TOP - most)), np.uint64)
    down = np.zeros(len(a), np.uint64)
    distance = np.full(len(a), most, np.int64)
    for j in range(len(columns)):
        same = np.zeros(len(a), np.uint64)
        for k in range(2 * most + 1):
            same |= (rows[j + k] == columns[j]).astype(np.uint64) << np.uint64(_TOP - 2 * most + k)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up), diagonal & up
        # Down the diagonal until the last row is reached, then along that row.
        past = j - (size_a - most)
        sloping = past < 0
        bit = np.clip(_TOP - 1 - past, 0, _TOP).astype(np.uint64)
        along = ((rise >> bit) & _ONE).astype(np.int64) - ((fall >> bit) & _ONE).astype(np.int64)
        step = np.where(sloping, 1 - (diagonal >> np.uint64(_TOP)).astype(np.int64), along)
        distance += np.where(j < size_b, step, 0)
        shifted = diagonal >> _ONE
        up, down = fall | ~(shifted | rise), shifted & rise
    return distance
