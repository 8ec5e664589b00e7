"""Exact integer matrix products by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: Matrices with a side of this length or less are multiplied directly.
LEAF = 32


def _even(m: np.ndarray) -> np.ndarray:
    """`m` with a row and a column of zeros more where it has an odd number of them."""
    rows, columns = m.shape
    return np.pad(m, ((0, rows % 2), (0, columns % 2))) if rows % 2 or columns % 2 else m


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every row of `a` with every row of `b`, both int64 and equally wide.

    Seven products of half the size replace eight at each step. Sums may wrap
    around on the way; results that fit into 64 bits are exact all the same.
    """
    if min(*a.shape, len(b)) <= LEAF:
        return np.einsum("ik,jk->ij", a, b)
    rows, columns = len(a), len(b)
    a, b = _even(a), _even(b)
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]  # b holds columns as rows

    both = inner_products(a11 + a22, b11 + b22)
    low = inner_products(a21 + a22, b11)
    right = inner_products(a11, b12 - b22)
    left = inner_products(a22, b21 - b11)
    top = inner_products(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + left - top + inner_products(a12 - a22, b21 + b22)
    out[:i, j:] = right + top
    out[i:, :j] = low + left
    out[i:, j:] = both - low + right + inner_products(a21 - a11, b11 + b12)
    return out[:rows, :columns]
