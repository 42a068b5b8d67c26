import numpy as np
import pytest

from fieldlens.models.svd import fit_randomized_pca
from fieldlens.plans.lyrics import similarity
from fieldlens.runtime import materialize, create_local_df
from tests.support import collect_sorted_rows


def create_points_df(spark, points, partitions=2):
    rows = enumerate(np.asarray(points, float).tolist())
    return materialize(
        create_local_df(spark, rows, "id int, vector array<double>").repartition(
            partitions
        )
    )


def test_randomized_pca_matches_numpy_for_wide_vectors_with_flat_spectrum(spark):
    points = 50 + np.random.default_rng(1).normal(size=(1500, 150))
    projection = fit_randomized_pca(create_points_df(spark, points, partitions=17), k=3)
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(
        np.abs(projection.axes @ axes[:3].T), np.eye(3), atol=1e-3
    )
    np.testing.assert_allclose(
        projection.shares,
        singular_values[:3] ** 2 / np.sum(singular_values**2),
        rtol=1e-6,
    )


def test_zero_variance_axis_projects_to_zero(spark):
    def project_points(points):
        return collect_sorted_rows(
            similarity.project_vectors_2d(create_points_df(spark, points)).drop(
                "vector"
            )
        )

    assert project_points([[0.1, 0.7, 0.3]] * 3) == [
        (i, 0.0, 0.0, 0.0, 0.0) for i in range(3)
    ]
    assert np.allclose(
        project_points([[1, 1, 1], [4, 5, 1]]),
        [(0, -2.5, 0, 1, 0), (1, 2.5, 0, 1, 0)],
        atol=0,
    )
    assert project_points([]) == []


def test_projects_full_vocabulary_onto_principal_axes(spark, small_dir):
    rows = similarity.lyrics_vocabulary_map(spark, small_dir).toPandas()
    vectors = np.stack(rows.vector).astype(float)
    coordinates = rows[["x", "y"]].to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(
        np.abs(coordinates),
        np.abs(left_vectors[:, :2] * singular_values[:2]),
        atol=1e-3,
    )
    variance_ratios = coordinates.var(axis=0) / vectors.var(axis=0).sum()
    assert rows[["explained_1", "explained_2"]].drop_duplicates().to_numpy()[
        0
    ] == pytest.approx(variance_ratios)
