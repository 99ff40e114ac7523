"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

from __future__ import annotations

import numpy as np


def multiply(left: np.ndarray, right: np.ndarray, leaf: int = 16) -> np.ndarray:
    """Multiply two matrices in int64, using seven half-size products instead of eight.

    Odd dimensions are zero-padded, and recursion stops once any dimension is at most ``leaf``.
    Intermediate overflow wraps around and cancels out, so every entry that fits in int64 is exact.
    """
    (num_rows, inner_dim), num_cols = left.shape, right.shape[1]
    if min(num_rows, inner_dim, num_cols) <= max(leaf, 1):
        return np.einsum("ik,kj->ij", left, right, dtype=np.int64)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22, leaf)
    m2 = multiply(a21 + a22, b11, leaf)
    m3 = multiply(a11, b12 - b22, leaf)
    m4 = multiply(a22, b21 - b11, leaf)
    m5 = multiply(a11 + a12, b22, leaf)
    m6 = multiply(a21 - a11, b11 + b12, leaf)
    m7 = multiply(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :num_rows, :num_cols
    ]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    height, width = ((dim + 1) // 2 for dim in matrix.shape)
    padded = np.zeros((2 * height, 2 * width), np.int64)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    top, bottom = padded[:height], padded[height:]
    return top[:, :width], top[:, width:], bottom[:, :width], bottom[:, width:]
