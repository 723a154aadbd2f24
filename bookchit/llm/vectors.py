"""Integer-quantised embeddings. Sums and products are exact, so results do not depend on partitioning."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, floor, transform

from bookchit.llm.batches import flatten_list_array

SCALE = 256


def is_valid_vector(vector: Column) -> Column:
    """Check whether a vector is non-null and contains only finite numbers. The result is never null."""
    has_invalid_entry = exists(
        vector,
        lambda entry: entry.isNull() | ~(F.abs(entry.cast("double")) < float("inf")),
    )
    return vector.isNotNull() & ~has_invalid_entry


def quantise(vector: Column, scale: int) -> Column:
    """Cast each entry to double, multiply it by ``scale`` and round down."""
    return transform(vector, lambda entry: floor(entry.cast("double") * scale))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padded to ``width``. Raises ``ValueError`` if a vector is longer."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has {lengths.max()} entries where at most {width} are expected"
        )
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype (float64, int64 or object) that keeps inner products of these integer vectors exact."""
    bound = _max_abs(left) * _max_abs(right) * left.shape[-1]
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
