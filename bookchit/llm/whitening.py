"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Each task computes exact moments using bit planes, and Spark sums them as decimals. Centring uses integer arithmetic,
so the covariance is rounded only once, regardless of the vectors' distance from the origin or their partitioning.
Only the moment matrix is collected to the driver, and its size depends only on the embedding dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from bookchit.llm.batches import (
    apply_arrow_udf,
    to_list_array,
    map_arrow_partitions,
    to_struct_array,
)
from bookchit.llm.bit_planes import moments
from bookchit.llm.columns import with_struct_fields
from bookchit.llm.vectors import (
    SCALE,
    as_matrix,
    select_exact_dtype,
    is_valid_vector,
    quantise,
)
from bookchit.workspace import materialize_and_measure, scratch_scope

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``n`` distinct integer vectors with exact per-dimension ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending eigenvalue
    (``variances``) and signed so that the largest-magnitude entry is positive. ``explained`` holds the explained
    variance ratios. ``identity_error`` is the measured maximum absolute difference between the whitened covariance and
    the identity matrix.
    """

    scale: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project integer vectors into the whitened space."""
        shifted, remainder = self._from_mean(vectors)
        return (shifted - remainder / max(self.n, 1)) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the exact squared norm of ``n * vector - sums``: ``n**2`` times the squared distance from the mean."""
        shifted, remainder = self._from_mean(vectors)
        if object in (
            select_exact_dtype(shifted, shifted),
            select_exact_dtype(shifted, remainder),
        ):
            shifted = shifted.astype(object)
        squared_norms = (shifted * shifted).sum(axis=1).astype(object)
        cross_terms = (shifted @ remainder.astype(shifted.dtype)).astype(object)
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + sum(entry**2 for entry in remainder.tolist())
        )

    def _from_mean(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the floored mean, and the remainder (``n`` times the mean's fractional part)."""
        n = max(self.n, 1)
        return vectors - (self.sums // n).astype(np.int64), (self.sums % n).astype(
            np.int64
        )


@scratch_scope()
def fit_whitening(
    embeddings: DataFrame, components: int | None = None, scale: int = SCALE
) -> Whitening:
    """Fit a whitening transform on ``embedding``, keeping the top ``components`` axes (all by default).

    Vectors are quantised (multiplied by ``scale`` and floored) and deduplicated, so duplicates do not bias the axes.
    Null vectors and vectors with null or non-finite entries are excluded. Short and empty vectors are zero-padded.
    Zero-variance axes cannot be whitened and are dropped, so empty input or a single vector yields no axes. For tied
    eigenvalues, the choice of axes is arbitrary but deterministic.
    """
    if components is not None and components < 1:
        raise ValueError("at least one component must be asked for")
    vectors = (
        _filter_valid_embeddings(embeddings)
        .select(quantise(col("embedding"), scale).alias("vector"))
        .distinct()
    )
    vectors, metrics = materialize_and_measure(
        vectors, "distinct-vectors", width=F.max(size("vector"))
    )
    width = metrics["width"] or 1
    moment_matrix = np.vectorize(int, [object])(
        _sum_symmetric_matrices(vectors, width, moments, width + 1, _EXACT_DECIMAL_TYPE)
    )
    n = moment_matrix[0, 0]
    sums = moment_matrix[0, 1:]
    covariance = (
        (n * moment_matrix[1:, 1:] - np.outer(sums, sums)) / max(n, 1) ** 2
    ).astype(np.float64)
    variances, axes = _principal_axes(covariance, components)
    model = Whitening(
        scale, n, sums, axes, variances, variances / (covariance.trace() or 1)
    )
    return (
        replace(model, identity_error=_identity_error(vectors, model))
        if len(variances)
        else model
    )


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Add the ``whitened`` array and exact ``deviation`` for each ``embedding``, without a shuffle.

    Rows with invalid embeddings are dropped, as in :func:`fit_whitening`; duplicate rows and null IDs are kept.
    Existing ``whitened`` and ``deviation`` columns are overwritten, and all others are preserved. A vector longer than
    the fitted dimension fails the job.
    """
    spark = embeddings.sparkSession
    whiten_fn = partial(_whiten_batch, spark.sparkContext.broadcast(model))
    return_type = f"struct<whitened: array<double>, deviation: {_EXACT_DECIMAL_TYPE}>"
    return with_struct_fields(
        _filter_valid_embeddings(embeddings),
        apply_arrow_udf(
            spark, whiten_fn, quantise(col("embedding"), model.scale), return_type
        ),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(is_valid_vector(col("embedding")))


def _sum_symmetric_matrices(
    vectors: DataFrame,
    width: int,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
    matrix_size: int,
    entry_type: str,
):
    """Sum the symmetric matrices that ``matrix_fn`` returns for each batch. Tasks emit only the upper triangle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partial_sum = sum(
            matrix_fn(as_matrix(batch["vector"], width))
            for batch in batches
            if batch.num_rows
        )
        if isinstance(partial_sum, np.ndarray):
            entries = partial_sum[np.triu_indices(matrix_size)]
            yield {"place": np.arange(len(entries)), "entry": entries.tolist()}

    sums = (
        map_arrow_partitions(
            vectors, sum_partition, f"place bigint, entry {entry_type}"
        )
        .groupBy("place")
        .agg(F.sum("entry"))
        .toArrow()
    )
    rows, columns = (
        indices[sums["place"].to_numpy()] for indices in np.triu_indices(matrix_size)
    )
    matrix = np.zeros((matrix_size, matrix_size), object)
    matrix[rows, columns] = matrix[columns, rows] = sums[1].to_pylist()
    return matrix


def _principal_axes(
    covariance: np.ndarray, components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    above_tolerance = (
        variances > variances[-1] * len(variances) * np.finfo(np.float64).eps
    )
    top_indices = np.flatnonzero(above_tolerance)[::-1][:components]
    max_abs_rows = np.abs(axes[:, top_indices]).argmax(axis=0)
    return variances[top_indices], axes[:, top_indices] * np.sign(
        axes[max_abs_rows, top_indices]
    )


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    def compute_whitened_moments(batch: np.ndarray) -> np.ndarray:
        whitened = np.insert(model.project(batch), 0, 1, axis=1)
        return whitened.T @ whitened

    n_components = len(model.variances)
    means = (
        _sum_symmetric_matrices(
            vectors,
            len(model.sums),
            compute_whitened_moments,
            n_components + 1,
            "double",
        ).astype(np.float64)
        / model.n
    )
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(n_components)
        ).max()
    )


def _whiten_batch(shared_fit: Broadcast, vectors: pa.ListArray) -> pa.StructArray:
    model = shared_fit.value
    matrix = as_matrix(vectors, len(model.sums))
    return to_struct_array(
        whitened=to_list_array(
            model.project(matrix).ravel(),
            np.arange(len(matrix) + 1) * len(model.variances),
        ),
        deviation=pa.array(model.deviations(matrix).tolist(), pa.decimal128(38, 0)),
    )
