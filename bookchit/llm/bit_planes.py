"""Exact cross-products of integer columns using bit slicing (O'Neil and Quass, 1997).

Each column is shifted to start at 0 and split into bit planes, packed 64 rows per word. The dot product of two columns
is then the sum, over pairs of their planes, of the popcount of the planes' AND multiplied by both plane weights.
"""

import numpy as np

_WORD_BITS = 64
_WORDS_PER_CHUNK = 1 << 16


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack an unsigned (row, column) matrix into bit planes indexed by (column, bit, word), with 64 rows per word."""
    n_rows, n_cols = values.shape
    columns = np.zeros(
        (n_cols, n_rows + -n_rows % _WORD_BITS),
        np.min_scalar_type(values.max(initial=0)),
    )
    columns[:, :n_rows] = values.T
    bits = range(max(int(columns.max(initial=0)).bit_length(), 1))
    return np.stack(
        [np.packbits(columns >> bit & 1, axis=1).view(np.uint64) for bit in bits],
        axis=1,
    )


def compute_cross_products(planes: np.ndarray) -> np.ndarray:
    """Compute the dot product of every pair of columns (the Gram matrix), as Python integers."""
    n_cols, n_bits, n_words = planes.shape
    fits_int64 = 4**n_bits * n_words * _WORD_BITS < 2**63
    weights = np.array(
        [1 << bit for bit in range(n_bits)], np.int64 if fits_int64 else object
    )
    products = np.zeros((n_cols, n_cols), weights.dtype)
    chunk_size = _WORDS_PER_CHUNK // (n_bits * n_bits * n_words + 1) + 1
    for column in range(n_cols):
        for start in range(column, n_cols, chunk_size):
            common_bits = planes[start : start + chunk_size, :, None] & planes[column]
            popcounts = (
                np.bitwise_count(common_bits)
                .sum(axis=-1, dtype=np.uint32)
                .astype(weights.dtype)
            )
            products[column, start : start + chunk_size] = popcounts @ weights @ weights
    return (products + np.triu(products, 1).T).astype(object)


def moments(vectors: np.ndarray) -> np.ndarray:
    """Compute the exact cross-products of ``vectors`` with a column of ones prepended. Requires at least one row.

    Row 0 of the result holds the vector count and the column sums. Moments of separate batches can be merged by addition.
    """
    column_mins = vectors.min(axis=0)
    # Signed subtraction may overflow, but the result is correct when reinterpreted as unsigned.
    shifted = np.insert((vectors - column_mins).view(np.uint64), 0, 1, axis=1)
    products = compute_cross_products(to_bit_planes(shifted))
    shift = np.insert(column_mins, 0, 0).astype(object)
    products += np.outer(shift, products[0])
    return products + np.outer(products[:, 0], shift)
