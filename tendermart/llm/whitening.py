"""PCA whitening of embeddings: centre, project onto the principal axes and scale to unit variance.

The vector sums and centred outer products are aggregated on the cluster. Only the covariance
matrix, whose size depends solely on the vector width, is collected to the driver, where its
eigenvectors are refined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm.eigen_refinement import compute_refined_eigenpairs
from tendermart.llm.vectors import IS_FINITE, as_matrix, is_finite
from tendermart.sources.scratch import ScratchDir

MAX_WIDTH = 4_096

_ENTRIES_PER_BATCH = 1 << 21
# Variance below this fraction of the largest variance is just rounding error.
_VARIANCE_TOLERANCE = 1e-11


def _iter_matrix_batches(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    batch_size = _ENTRIES_PER_BATCH // (width + 1) + 1
    for start in range(0, len(vectors) or 1, batch_size):
        yield as_matrix(vectors[start : start + batch_size], width, np.float64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _apply_affine_transform(
    vector: Column | str,
    origin: np.ndarray,
    weights: np.ndarray,
    shift: np.ndarray | float = 0.0,
) -> Column:
    """Return ``(vector - origin) @ weights + shift``, or null if the vector is not finite."""

    def project(vectors: pa.Array) -> pa.Array:
        batches = _iter_matrix_batches(vectors, len(origin))
        return _matrix_to_list_array(
            np.vstack([(batch - origin) @ weights + shift for batch in batches])
        )

    truncated = F.coalesce(F.slice(vector, 1, len(origin)), F.array())
    return F.when(is_finite(vector), F.arrow_udf(project, "array<double>")(truncated))


@dataclass(frozen=True)
class Moments:
    """Count, per-dimension ``sums`` (exact for integers) and covariance of a set of vectors."""

    count: int
    sums: list[int | float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task emits one upper triangle."""
    width = len(mean)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            for matrix in _iter_matrix_batches(batch["vector"], width):
                matrix -= mean
                scatter += matrix.T @ matrix
        indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch({"cell": indices, "value": scatter.ravel()[indices]})

    partial_sums = vectors.mapInArrow(
        compute_partial_scatter, "cell long, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    upper = np.zeros((width, width))
    upper.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def compute_moments(vectors: DataFrame, max_width: int = MAX_WIDTH) -> Moments:
    """Compute the count, sums and population covariance in two passes.

    The ``vector`` column must contain only finite vectors.
    """
    dimension_stats = (
        vectors.selectExpr("posexplode_outer(vector) AS (dimension, x)")
        .groupBy("dimension")
        .agg(F.expr("count(*) AS vectors"), F.expr("sum(x) AS total"))
        .orderBy("dimension")
        .take(max_width + 2)
    )
    count = sum(row.vectors for row in dimension_stats if row.dimension in (None, 0))
    sums = [row.total for row in dimension_stats if row.dimension is not None]
    if len(sums) > max_width:
        raise ValueError(f"a vector has more than max_width = {max_width} components")
    first_pass = Moments(count, sums, np.zeros((0, 0)))
    if not sums:
        return first_pass
    return replace(
        first_pass, covariance=_compute_scatter_matrix(vectors, first_pass.mean) / count
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform and the moments of its training vectors.

    The columns of ``axes`` are unit vectors, ordered by descending ``variances``.
    ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    training vectors and the identity matrix.
    """

    fitted: Moments
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.fitted.covariance)

    def whitened(self, vector: Column | str) -> Column:
        """Whiten a vector, returning one coordinate per axis.

        Returns null if the vector is null or contains a null or non-finite entry. Shorter vectors
        are zero-padded and longer ones are truncated to the fitted width.
        """
        return _apply_affine_transform(
            vector, self.fitted.mean, self.axes / np.sqrt(self.variances)
        )

    def restored(self, coordinates: Column | str) -> Column:
        """Apply the inverse transform, using the mean along any dropped axes.

        Null, non-finite, short and long inputs are handled as in ``whitened``.
        """
        weights = (self.axes * np.sqrt(self.variances)).T
        return _apply_affine_transform(
            coordinates, np.zeros(len(weights)), weights, self.fitted.mean
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a Parquet table with one row per model vector.

        Queries must be whitened with exactly the same axes as their corpus. Refitting is not
        enough: when variances are nearly equal, a few extra rows can rotate the axes.
        """
        # Serialise as JSON so that integer sums keep full precision.
        metadata = json.dumps(
            [self.fitted.count, self.fitted.sums, self.identity_error]
        )
        vectors = np.vstack([self.axes.T, self.fitted.covariance])
        vector_table = pa.table(
            {
                "place": np.arange(len(vectors)),
                "variance": pa.array(
                    [*self.variances, *[None] * len(self.axes)], pa.float64()
                ),
                "vector": _matrix_to_list_array(vectors),
            }
        )
        metadata_table = pa.table({"place": [-1], "figures": [metadata]})
        model_table = pa.concat_tables(
            [metadata_table, vector_table], promote_options="default"
        )
        spark.createDataFrame(model_table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``. The round trip is bit-exact."""
        model_table = spark.read.parquet(path).toArrow().sort_by("place")
        count, sums, identity_error = json.loads(model_table["figures"][0].as_py())
        variances = model_table["variance"].drop_null().to_numpy()
        vectors = as_matrix(model_table["vector"][1:], len(sums), np.float64)
        axes, covariance = np.split(vectors, [len(variances)])
        return cls(Moments(count, sums, covariance), variances, axes.T, identity_error)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    *,
    vector_column: str = "embedding",
    max_width: int = MAX_WIDTH,
) -> WhiteningModel:
    """Fit a whitening model that keeps the top ``components`` principal axes (all by default).

    Vectors are deduplicated so that duplicates don't bias the axes. Vectors that are null or
    contain a null or non-finite entry are excluded, shorter ones are zero-padded, and other columns
    are ignored. Axes of equal variance form an arbitrary orthonormal basis of their eigenspace.
    Zero-variance axes can't be scaled and are dropped, so an empty table or a single vector yields
    no axes. ``max_width`` limits the size of the covariance matrix held on the driver; wider input
    raises ``ValueError``.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1")
    scratch = ScratchDir(df.sparkSession)
    valid_df = df.select(df[vector_column].alias("vector")).filter(IS_FINITE)
    distinct_df = scratch.stage(valid_df.distinct())
    moments = compute_moments(distinct_df, max_width)
    variances, axes = compute_refined_eigenpairs(moments.covariance)
    axis_indices = np.flatnonzero(
        variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    )[:components]
    model = WhiteningModel(moments, variances[axis_indices], axes[:, axis_indices])
    whitened_df = scratch.stage(
        distinct_df.select(model.whitened("vector").alias("vector"))
    )
    error = np.abs(
        compute_moments(whitened_df, max_width).covariance - np.eye(len(axis_indices))
    ).max(initial=0)
    scratch.discard()
    return replace(model, identity_error=float(error))
