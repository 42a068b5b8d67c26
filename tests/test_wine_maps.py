import numpy as np
import pytest

from fieldlens.models import layout
from fieldlens.models.kernels import KernelMap
from fieldlens.operators import neighbors
from fieldlens.operators.quadtree import PointMasses
from fieldlens.operators.vectors import DistinctVectors
from fieldlens.plans.wines import maps, placing
from fieldlens.plans.wines.measures import MEASURES
from fieldlens.runtime import create_local_df
from tests import brute_force
from tests.support import (
    append_rows,
    assert_same_rows,
    read_pandas,
    measure_shuffle_bytes,
)


def load_wine_matrix(data_dir, *extra_required_columns):
    wines = brute_force.filter_finite_rows(
        read_pandas(data_dir, "wines"), [*MEASURES, *extra_required_columns]
    ).sort_values("wine_id")
    return wines, brute_force.z_scores(wines[list(MEASURES)])


def normalize_axis_signs(axes):
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def test_principal_components(spark, awkward_dir):
    _, z = load_wine_matrix(awkward_dir)
    _, singular_values, axes = np.linalg.svd(z)
    result = maps.wine_pca(spark, awkward_dir).toPandas().sort_values("wine_id")
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], z @ normalize_axis_signs(axes[:2].T), atol=1e-9
    )
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    assert list(result.iloc[0, 3:]) == pytest.approx(
        [variance_ratios[0], variance_ratios[1], variance_ratios[2:].sum()]
    )


def test_discriminant_axes(spark, awkward_dir):
    wines, z = load_wine_matrix(awkward_dir, "quality")
    class_means = np.array(
        [z[wines.quality == grade].mean(axis=0) for grade in wines.quality]
    )
    within_class_cov = (
        (z - class_means).T @ (z - class_means) / (len(z) - wines.quality.nunique())
    )
    eigenvalues, axes = np.linalg.eig(
        np.linalg.pinv(within_class_cov) @ class_means.T @ class_means
    )
    axes = axes.real[:, np.argsort(-eigenvalues.real)[:2]]
    axes = normalize_axis_signs(
        axes / np.sqrt(np.diag(axes.T @ within_class_cov @ axes))
    )
    result = (
        maps.wine_discriminant_axes(spark, awkward_dir)
        .toPandas()
        .sort_values("wine_id")
    )
    np.testing.assert_allclose(result[["ld1", "ld2"]], z @ axes, atol=1e-7)


@pytest.mark.parametrize(("grades", "axes"), [([5], 0), ([5, 6], 1)])
def test_class_count_limits_discriminant_axes(spark, small_dir, tmp_path, grades, axes):
    wines = read_pandas(small_dir, "wines")
    data_dir = append_rows(tmp_path, "wines", wines[wines.quality.isin(grades)])
    result = maps.wine_discriminant_axes(spark, data_dir).toPandas()
    assert result[["ld1", "ld2"]].notna().any().sum() == axes
    assert result.empty == (axes == 0)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_kernel_pca_approximates_exact_eigenvalues(spark, request, folder, store):
    data_dir = request.getfixturevalue(folder)
    _, z = load_wine_matrix(data_dir)
    kernels = brute_force.kernel_matrices(z, z)
    result = (
        maps.wine_kernel_pca(spark, data_dir, store.root)
        .toPandas()
        .sort_values("wine_id")
    )
    for name, kernel in kernels.items():
        centered_kernel = (
            kernel - kernel.mean(axis=0) - kernel.mean(axis=1)[:, None] + kernel.mean()
        )
        expected = np.linalg.eigvalsh(centered_kernel)[[-1, -2]]
        coordinates = result[result.kernel == name][["pc1", "pc2"]].to_numpy()
        squared_norms = np.square(coordinates).sum(axis=0)
        np.testing.assert_allclose(squared_norms, expected, rtol=0.03, err_msg=name)
        np.testing.assert_allclose(
            np.diag(coordinates.T @ centered_kernel @ coordinates) / squared_norms,
            expected,
            rtol=0.03,
            err_msg=name,
        )
        np.testing.assert_allclose(
            [*coordinates.mean(axis=0), np.corrcoef(coordinates.T)[0, 1]],
            0,
            atol=1e-6,
            err_msg=name,
        )

        saved_params = store.read_parameters(f"projections/{name}")
        np.testing.assert_allclose(
            KernelMap(
                name,
                saved_params["landmarks"],
                saved_params["weights"],
                saved_params["offset"],
            )(z),
            coordinates,
            atol=1e-6,
        )


def test_approximate_neighbor_graph_has_high_recall(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_ROWS", 128)
    wines, z = load_wine_matrix(medium_dir)
    graph = (
        maps.wine_neighbor_graph(spark, medium_dir)
        .toPandas()
        .sort_values(["wine_id", "rank"])
    )
    neighbor_indices = wines.wine_id.searchsorted(graph.neighbor_id).reshape(len(z), 15)
    graph_distances = graph.distance.to_numpy().reshape(len(z), 15)
    exact_distances = brute_force.distances(z, z)
    assert (graph.wine_id != graph.neighbor_id).all() and not graph.duplicated(
        ["wine_id", "neighbor_id"]
    ).any()
    np.testing.assert_allclose(
        graph_distances,
        np.take_along_axis(exact_distances, neighbor_indices, axis=1),
        atol=1e-9,
    )
    assert (graph_distances <= np.sort(exact_distances)[:, [15]] + 1e-9).mean() > 0.95


def test_layout_preserves_more_neighbors_than_pca(spark, medium_dir):
    _, z = load_wine_matrix(medium_dir)
    true_neighbors = brute_force.nearest_neighbor_indices(z, 15)

    def compute_recall(positions):
        return (
            (
                brute_force.nearest_neighbor_indices(positions, 15)[:, :, None]
                == true_neighbors[:, None, :]
            )
            .any(axis=2)
            .mean()
        )

    result = (
        maps.wine_neighbor_embedding(spark, medium_dir, tile_rows=256)
        .toPandas()
        .sort_values("wine_id")
    )
    assert compute_recall(result[["x", "y"]].to_numpy()) > 1.5 * compute_recall(
        z @ np.linalg.svd(z, full_matrices=False)[2][:2].T
    )


def test_layout_logs_non_convergence(spark, small_dir, monkeypatch, caplog):
    monkeypatch.setattr(layout, "MAX_SWEEPS", 1)
    result = maps.wine_neighbor_embedding(spark, small_dir).toPandas()
    assert "had not settled after 1 sweeps" in caplog.text
    assert np.isfinite(result[["x", "y"]].to_numpy()).all()


def test_layout_ignores_row_order_and_maps_duplicates_to_same_position(
    spark, awkward_dir, tmp_path
):
    _, z = load_wine_matrix(awkward_dir)
    reversed_dir = append_rows(
        tmp_path, "wines", read_pandas(awkward_dir, "wines").iloc[::-1]
    )
    first, second = (
        maps.wine_neighbor_embedding(spark, data_dir)
        .toPandas()
        .sort_values("wine_id")[["x", "y"]]
        .to_numpy()
        for data_dir in (awkward_dir, reversed_dir)
    )
    assert np.isfinite(first).all()
    assert len(np.unique(first, axis=0)) == len(np.unique(z, axis=0))
    np.testing.assert_allclose(first, second)


def load_history_matrix(data_dir):
    """Return complete wine features standardized using the labeled rows, and a mask of new (unlabeled) rows."""
    wines, _ = load_wine_matrix(data_dir)
    features = wines[list(MEASURES)]
    is_new = wines.quality.isna().to_numpy()
    return brute_force.z_scores(features, features[~is_new]), is_new


def test_projects_new_wines_with_saved_models(spark, medium_dir, store, monkeypatch):
    z, is_new = load_history_matrix(medium_dir)
    first_result = placing.place_new_wines(spark, medium_dir, store.root).toArrow()
    rows_by_projection = dict(
        list(first_result.to_pandas().sort_values("wine_id").groupby("projection"))
    )
    for name, kernel in brute_force.kernel_matrices(z, z[~is_new]).items():
        centered_kernel = (
            kernel
            - kernel[~is_new].mean(axis=0)
            - kernel.mean(axis=1)[:, None]
            + kernel[~is_new].mean()
        )
        coordinates = rows_by_projection[name][["x", "y"]].to_numpy()
        train_coordinates = coordinates[~is_new]
        errors = (
            centered_kernel
            @ train_coordinates
            / np.square(train_coordinates).sum(axis=0)
            - coordinates
        )[is_new]
        assert (
            np.sqrt(np.square(errors).mean(axis=0))
            < 0.05 * train_coordinates.std(axis=0)
        ).all(), name

    rows = rows_by_projection["discriminant"]
    lda_coordinates = (
        maps.wine_discriminant_axes(spark, medium_dir)
        .toPandas()
        .sort_values("wine_id")[["ld1", "ld2"]]
    )
    np.testing.assert_allclose(
        rows[["x", "y"]], z @ np.linalg.lstsq(z[~is_new], lda_coordinates)[0], atol=1e-7
    )
    centroids = np.array(
        [
            z[~is_new & (rows.kmeans_cluster == cluster_id)].mean(axis=0)
            for cluster_id in range(3)
        ]
    )
    distances = brute_force.distances(z, centroids)
    assert (
        distances[range(len(z)), rows.kmeans_cluster] < 1.02 * distances.min(axis=1)
    ).all()
    assert list(rows.is_new) == list(is_new)

    monkeypatch.delattr(placing, "_fit_models")
    monkeypatch.delattr(placing.Scaler, "fit")
    assert_same_rows(
        placing.place_new_wines(spark, medium_dir, store.root), first_result
    )


def test_embeds_new_wines_near_neighbors_in_saved_layout(
    spark, medium_dir, store, tmp_path, monkeypatch
):
    z, is_new = load_history_matrix(medium_dir)
    embedding = (
        placing.extend_wine_layout(spark, medium_dir, store.root)
        .toPandas()
        .set_index("wine_id")
        .sort_index()
    )

    def find_training_neighbors(points):
        distances = brute_force.distances(points, points) + np.diag(
            np.full(len(points), np.inf)
        )
        return np.argsort(distances[:, ~is_new], axis=1, kind="stable")[:, :15]

    true_neighbors = find_training_neighbors(z)
    embedded_neighbors = find_training_neighbors(embedding[["x", "y"]].to_numpy())
    recall = (
        (embedded_neighbors[:, :, None] == true_neighbors[:, None, :])
        .any(axis=2)
        .mean(axis=1)
    )
    assert recall[is_new].mean() > 0.8 * recall[~is_new].mean() > 0.15

    monkeypatch.delattr(placing, "lay_out")
    subset_dir = append_rows(tmp_path, "wines", read_pandas(medium_dir, "wines")[:300])
    subset_embedding = (
        placing.extend_wine_layout(spark, subset_dir, store.root)
        .toPandas()
        .set_index("wine_id")
    )
    assert subset_embedding.is_new.any()
    np.testing.assert_allclose(
        subset_embedding[["x", "y"]], embedding.loc[subset_embedding.index, ["x", "y"]]
    )


def test_quadtree_masses_approximate_exact_repulsion(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal(size=(15_000, 2)),
            0.2 * rng.normal(size=(5000, 2)) + 3,
            [[900.0, -1e9]],
        ]
    )
    positions = create_local_df(
        spark, [(point,) for point in points.tolist()], "vector array<double>"
    )
    masses = PointMasses.of(positions, leaf_points=40)
    is_in_tile = points[:, 0] < -0.5
    assert (
        masses.counts.sum() == len(points)
        and len(masses.keys) < 2000
        and not masses.without(points).counts.any()
    )

    def compute_tile_repulsion(source_points):
        offsets = points[is_in_tile][:100, None] - source_points
        return (offsets / (0.05 + np.square(offsets).sum(axis=2, keepdims=True))).mean(
            axis=1
        )

    sampled_points = masses.without(points[is_in_tile]).draw(20_000, rng)
    np.testing.assert_allclose(
        compute_tile_repulsion(sampled_points),
        compute_tile_repulsion(points[~is_in_tile]),
        atol=0.005,
    )


def test_sweep_shuffles_each_edge_once_without_endpoint_positions(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_SWEEPS", 1)
    monkeypatch.setattr(layout, "COOLING_SWEEPS", 1)
    points = DistinctVectors.of(
        spark.range(2000).selectExpr("id", "array(sin(id), cos(3 * id)) AS vector")
    )
    steps = spark.range(2000).selectExpr("id", "explode(sequence(1, 50)) AS step")
    graph = steps.selectExpr(
        "id",
        "(id + step * step) % 2000 AS neighbor_id",
        "abs(sin(id * step)) AS distance",
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: layout.compute_neighbor_layout(points, graph)
        )
        < 55 * 200_000
    )


def test_tiles_fetch_neighbor_positions_across_shards_with_bounded_shuffle(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(layout, "SHARD_ROWS", 5000, raising=False)
    points = spark.range(16_000)
    positions = points.selectExpr("id", "array(sin(id), cos(3 * id)) AS vector")
    neighbor_ids_expr = (
        "transform(sequence(1, 40), step -> (id + step * step) % 16000) AS neighbor_id"
    )
    edges = points.selectExpr(
        "id", neighbor_ids_expr, "array_repeat(1D, 40) AS strength"
    ).repartition(8, "id")

    class NeighborPositionChecker:
        n_points = 16_000

        def relax(self, edges):
            errors = np.stack(edges["neighbor_vector"].to_numpy())[:, 0] - np.sin(
                edges["neighbor_id"].to_numpy()
            )
            return edges.select(["id", "vector"]).append_column(
                "strain", [np.abs(errors)]
            )

    def run_sweep():
        with layout._run_sweep(
            positions, edges, tiles, NeighborPositionChecker()
        ) as result_df:
            assert result_df.where("strain < 1e-9").count() == 40 * 16_000

    tiles = layout.CellIndex.fit(positions, 16_000, 2, 1000, 1)
    with layout.cached(edges):
        edges.count()
        assert 0 < measure_shuffle_bytes(spark, run_sweep) < 360 * 16_000
