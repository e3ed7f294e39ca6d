from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tendermart.llm import queries
from tendermart.llm.eigen_refinement import (
    cluster_eigenvalues,
    compute_correction,
    compute_refined_eigenpairs,
    compute_float32_eigenvectors,
)
from tendermart.llm.whitening import Moments, WhiteningModel, fit_whitening
from tests.llm.samples import table

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan] * 9),
    (-4, [-math.inf]),
    (-5, [1e30, math.nan]),
]

SPECTRA = {
    "apart": np.arange(40.0, 0, -1),
    "closer than single precision": np.r_[
        5 + 1e-9 * np.arange(4, 0, -1), 3, 1 + 1e-8, 1, 0.5
    ],
    "clusters within clusters": 1 + np.r_[1, 1e-7, 1e-7 - 1e-14, 1e-10, 1e-13, 0, -0.5],
    "equal": np.r_[[2.0] * 5, [1.0] * 20, [0.0] * 15],
    "steep": 10.0 ** -np.linspace(0, 18, 200),
    "beyond the range of single precision": 1e80 * np.arange(6.0, 0, -1),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def max_eigenvector_error(actual: np.ndarray, expected: np.ndarray) -> float:
    return np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = SPECTRA[name]
    for seed in range(10):
        matrix, _ = make_matrix_with_spectrum(spectrum, seed)
        eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
        assert np.abs(eigenvalues - spectrum).max() <= 1e-14 * spectrum[0]
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvectors))).max()
            <= 1e-14
        )
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= 1e-14 * spectrum[0]
        )


def test_refinement_is_accurate_across_eigenvalue_gaps():
    for gap in 10.0 ** -np.arange(3, 17, 0.05):
        matrix, _ = make_matrix_with_spectrum(np.array([1 + 2 * gap, 1 + gap, 1]))
        eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
        assert (
            np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max() <= 1e-14
        )


def test_refinement_converges_quadratically():
    matrix, expected = make_matrix_with_spectrum(SPECTRA["apart"])
    initial = compute_float32_eigenvectors(matrix)
    refined = initial + initial @ compute_correction(
        matrix, initial, cluster_eigenvalues(matrix, initial)
    )
    assert (
        max_eigenvector_error(initial, expected) > 1e-8
        and max_eigenvector_error(refined, expected) < 1e-12
    )


def test_clustered_eigenvectors_require_subproblem_solves():
    matrix, expected = make_matrix_with_spectrum(
        SPECTRA["closer than single precision"]
    )
    eigenvectors = compute_float32_eigenvectors(matrix)
    clusters = cluster_eigenvalues(matrix, eigenvectors)
    assert clusters.tolist() == [0, 0, 0, 0, 1, 2, 2, 3]
    for _ in range(3):
        eigenvectors += eigenvectors @ compute_correction(
            matrix, eigenvectors, clusters
        )
    assert max_eigenvector_error(eigenvectors, expected) > 1e-2
    assert max_eigenvector_error(compute_refined_eigenpairs(matrix)[1], expected) < 1e-5


def test_whitening_matches_numpy_with_duplicates_and_large_mean(spark):
    rng = np.random.default_rng(0)
    vectors = 1e7 + rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))
    duplicates = [(1_000 + n, vectors[0].tolist()) for n in range(150)]
    df = table(
        spark, [*enumerate(vectors.tolist()), *duplicates, *INVALID_EMBEDDINGS], SCHEMA
    ).repartition(5)
    model = fit_whitening(df)
    variances, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.fitted.count == 300 and 0 < model.identity_error < 1e-8
    assert model.variances == pytest.approx(variances[::-1], rel=1e-9)

    whitened = dict(df.select("vec_id", model.whitened("embedding")).collect())
    expected = ((vectors - vectors.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1]
    assert (
        max_eigenvector_error(np.array([whitened[n] for n in range(300)]), expected)
        < 1e-6
    )
    assert whitened[1_000] == pytest.approx(whitened[0])
    assert all(whitened[vec_id] is None for vec_id, _ in INVALID_EMBEDDINGS)


def test_handles_short_vectors_tied_eigenvalues_and_zero_variance_axes(spark):
    square_corners = [[], [2.0], [0.0, 2.0, 0.0], [2.0, 2.0]]
    df = table(spark, [(None, vector) for vector in square_corners], SCHEMA)
    model = fit_whitening(df, components=3)
    assert model.explained.tolist() == [0.5, 0.5]
    whitened = np.array(
        [vector for (vector,) in df.select(model.whitened("embedding")).collect()]
    )
    assert np.allclose(whitened.T @ whitened / 4, np.eye(2))
    with pytest.raises(ValueError, match="max_width"):
        fit_whitening(df, max_width=2)


def test_saved_model_whitens_and_restores_unseen_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    coplanar_vectors = 5 + rng.normal(size=(60, 2)) @ rng.normal(size=(2, 4))
    original = fit_whitening(
        table(spark, list(enumerate(coplanar_vectors[:50].tolist())), SCHEMA)
    )
    original.save(spark, str(tmp_path / "model"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "model"))
    assert loaded.axes.shape == (4, 2) and (loaded.axes == original.axes).all()
    assert (
        loaded.explained == original.explained
    ).all() and loaded.fitted.sums == original.fitted.sums

    unseen_df = table(
        spark, [*enumerate(coplanar_vectors[50:].tolist()), *INVALID_EMBEDDINGS], SCHEMA
    )
    restored = dict(
        unseen_df.select(
            "vec_id", loaded.restored(loaded.whitened("embedding"))
        ).collect()
    )
    assert (
        np.abs([restored[n] for n in range(10)] - coplanar_vectors[50:]).max() < 1e-12
    )
    assert all(restored[vec_id] is None for vec_id, _ in INVALID_EMBEDDINGS)


@pytest.mark.parametrize("sums", [[], [2**62 + 1, -3]])
def test_saving_model_without_components_preserves_exact_sums(spark, tmp_path, sums):
    width = len(sums)
    empty_model = WhiteningModel(
        Moments(1, sums, np.zeros((width, width))), np.zeros(0), np.zeros((width, 0))
    )
    empty_model.save(spark, str(tmp_path / "model"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "model"))
    assert (loaded.fitted.sums, loaded.axes.shape) == (sums, (width, 0))


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5, 1.0]), (2, [0.5, 1.0]), *INVALID_EMBEDDINGS]]
)
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_matches_numpy(spark, sample_dir, tmp_path):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    embeddings += embeddings[:20]
    df = table(
        spark,
        [*enumerate(embeddings, 100), *INVALID_EMBEDDINGS],
        "vec_id long, embedding array<float>",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in actual.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    actual = actual.orderBy("vec_id", "component").toArrow()
    actual = {
        name: actual[name].to_numpy().reshape(-1, 4) for name in actual.column_names
    }

    quantized = np.floor(256 * np.array(embeddings)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    whitened = (
        (quantized - distinct.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
    )
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(
        axis=1, keepdims=True
    )
    assert (actual["vec_id"].T == 100 + np.arange(len(embeddings))).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (actual["deviation"] == deviations).all()
    assert max_eigenvector_error(actual["whitened"], whitened) < 1e-11
    assert np.allclose(
        actual["explained"], variances[:4] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-13
    )
