import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from fieldlens.operators import cells, neighbor_graph, neighbors
from fieldlens.operators.cells import (
    ConePartitioner,
    KdTreePartitioner,
    iter_cell_matches,
)
from fieldlens.operators.neighbor_graph import run_nn_descent
from fieldlens.operators.neighbors import find_cosine_neighbors, find_nearest_neighbors
from fieldlens.plans.lab.diagnosis import knn_diagnosis
from fieldlens.plans.lab.samples import MEASURES
from fieldlens.runtime import create_local_df
from tests import brute_force
from tests.support import append_rows, collect_sorted_rows


def create_points_df(spark, points):
    return create_local_df(
        spark,
        enumerate(np.asarray(points, dtype=float).tolist()),
        "id bigint, vector array<double>",
    )


def generate_point_clouds():
    rng = np.random.default_rng(5)
    return {
        "wide": rng.normal(size=(900, 12)),
        "lattice": rng.integers(6, size=(900, 3)).astype(float),
        "copies_and_outliers": np.vstack(
            [np.ones((300, 2)), rng.standard_cauchy((600, 2)) ** 3]
        ),
    }


@pytest.mark.parametrize("name", generate_point_clouds())
def test_knn_join_is_exact_with_multilevel_cell_index(
    spark, at_scale, monkeypatch, name
):
    points = generate_point_clouds()[name]
    monkeypatch.setattr(neighbors, "CELL_ROWS", 32)
    monkeypatch.setattr(
        cells, "MAX_SAMPLE_NUMBERS", 4 * cells.SAMPLE_PER_CELL * points.shape[1]
    )
    points_df = create_points_df(spark, points)
    actual = np.array(
        collect_sorted_rows(
            find_nearest_neighbors(points_df, points_df, 4, exclude_self=True)
        )
    )
    expected = brute_force.nearest_neighbor_indices(points, 4)
    np.testing.assert_array_equal(actual[:, 2].reshape(-1, 4), expected)
    np.testing.assert_allclose(
        actual[:, 3].reshape(-1, 4),
        np.linalg.norm(points[expected] - points[:, None], axis=2),
    )


def test_knn_join_handles_fewer_than_k_candidates(spark):
    queries_df = create_points_df(spark, [[0.0]])
    candidates_df = create_points_df(spark, [[3.0], [-1.0]])
    assert collect_sorted_rows(
        find_nearest_neighbors(queries_df, candidates_df, 5)
    ) == [(0, 1, 1, 1.0), (0, 2, 0, 3.0)]
    assert (
        collect_sorted_rows(
            find_nearest_neighbors(queries_df, candidates_df.limit(0), 5)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_nearest_neighbors(queries_df.limit(0), candidates_df, 5)
        )
        == []
    )


def test_kd_tree_cells_are_balanced_and_queries_probe_few_cells():
    points = np.random.default_rng(2).lognormal(size=(200_000, 3))
    partitioner = KdTreePartitioner.from_sample(points[:8192], depth=8)
    _, cell_ids = partitioner.boxes_within(points, np.zeros(len(points)))
    assert len(cell_ids) == len(points)
    assert np.bincount(cell_ids).max() < 2 * len(points) / 256

    queries = points[-200:]
    radius = np.partition(brute_force.distances(queries, points), 5)[:, 5]
    probes, _ = partitioner.boxes_within(queries, radius)
    assert len(probes) < 3 * len(queries)


def generate_clustered_unit_vectors(count, n_clusters):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(n_clusters, 64))[rng.integers(n_clusters, size=count)]
    points = centroids + 0.25 * rng.normal(size=(count, 64))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_clustered_high_dimensional_queries_probe_few_cones():
    points = generate_clustered_unit_vectors(50_000, 100)
    partitioner = ConePartitioner.from_sample(points[:8192], depth=8)
    queries = points[-200:]
    radius = np.sqrt(np.partition(2 - 2 * queries @ points.T, 5)[:, 5])
    probes, _ = partitioner.boxes_within(queries, radius)
    assert len(probes) < 0.05 * len(queries) * partitioner.count


def test_cosine_search_is_exact_with_multilevel_cone_index(
    spark, at_scale, monkeypatch
):
    points = generate_clustered_unit_vectors(1200, 12)
    monkeypatch.setattr(neighbors, "WIDE_CELL_ROWS", 64)
    monkeypatch.setattr(cells, "MAX_INNER_DEPTH", 3)
    points_df = create_points_df(spark, points)
    actual = np.array(
        collect_sorted_rows(
            find_cosine_neighbors(points_df, points_df, 4, 64),
            "id",
            "rank",
            "neighbor_id",
        )
    )
    np.testing.assert_array_equal(
        actual[:, 2].reshape(-1, 4), brute_force.nearest_neighbor_indices(points, 4)
    )


@pytest.mark.parametrize("method", ["cells", "scan"])
def test_cosine_ties_between_scaled_vectors_are_broken_by_id(spark, method):
    points_df = create_points_df(
        spark, np.outer(range(1, 25, 2), np.random.default_rng(4).normal(size=64))
    )
    neighbors_df = find_cosine_neighbors(points_df, points_df, 5, 64, method).filter(
        "id = 0"
    )
    assert collect_sorted_rows(neighbors_df) == [
        (0, rank, rank, 1.0) for rank in range(1, 6)
    ]


def generate_manifold_unit_vectors(count):
    """Generate unit vectors on an 8-dimensional manifold embedded in 32 dimensions."""
    rng = np.random.default_rng(6)
    projection = rng.normal(size=(8, 32))
    points = np.tanh(rng.normal(size=(count, 8)) @ projection)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def measure_recall(points, graph):
    """Return recall@5 over up to 2,000 vectors.

    Also assert that each has five distinct neighbors, excluding itself, with correct cosines in descending order.
    """
    actual = np.array(collect_sorted_rows(graph.rows.filter("id < 2000"))).reshape(
        -1, 5, 4
    )
    cosines = points[:2000] @ points.T
    np.fill_diagonal(cosines, -2)
    np.testing.assert_allclose(
        actual[:, :, 3],
        np.take_along_axis(cosines, actual[:, :, 2].astype(int), 1),
        atol=1e-9,
    )
    assert (np.diff(actual[:, :, 3]) <= 0).all() and (
        np.diff(np.sort(actual[:, :, 2])) > 0
    ).all()
    return np.mean(actual[:, :, 3] >= np.partition(cosines, -5)[:, [-5]] - 1e-9)


def test_nn_descent_maintains_recall_and_bounds_comparisons_per_vector_at_10x_scale(
    spark,
):
    comparisons = []
    for points in (
        generate_manifold_unit_vectors(1500),
        generate_manifold_unit_vectors(15_000),
    ):
        graph = run_nn_descent(create_points_df(spark, points), 5, 32, recall=0.95)
        assert (
            graph.rows.count() == 5 * len(points)
            and measure_recall(points, graph) > 0.93
        )
        comparisons.append(graph.comparisons_per_vector)
    assert comparisons[1] < 2.5 * comparisons[0]


def test_nn_descent_grows_neighbor_lists_to_meet_recall_despite_duplicates(
    spark, at_scale
):
    points = np.random.default_rng(7).normal(size=(450, 24))
    points[::3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        measure_recall(
            points,
            run_nn_descent(
                create_points_df(spark, points), 5, 24, recall=0.95, degree=5
            ),
        )
        >= 0.95
    )


def test_nn_descent_handles_fewer_than_k_vectors(spark):
    points_df = create_points_df(spark, [[1, 0], [0, 0], [0, 2], [-1, 0]])
    assert collect_sorted_rows(
        run_nn_descent(points_df, 5, 2, recall=1).rows.filter("id = 2")
    ) == [(2, 1, 0, 0.0), (2, 2, 3, 0.0)]
    assert (
        collect_sorted_rows(
            run_nn_descent(points_df.filter("id < 2"), 5, 2, recall=1).rows
        )
        == []
    )


def test_kth_neighbor_tie_is_broken_by_smaller_id(spark, tmp_path):
    samples = []
    for group in range(40):
        sign = 1 if group % 2 else -1
        for offset, target in (
            (0, None),
            (0, 0),
            (0, 0),
            (0, 1),
            (0, 1),
            (sign, 1),
            (-sign, 0),
        ):
            readings = {**dict.fromkeys(MEASURES, 1), "osmo": 37 * group + offset}
            samples.append({"sample_id": len(samples), "target": target, **readings})
    assert (
        collect_sorted_rows(
            knn_diagnosis(spark, append_rows(tmp_path, "lab_samples", samples)),
            "probability",
        )
        == [(0.6,)] * 40
    )


def test_query_is_shuffled_once_per_cell_group_and_matches_all_cells_in_radius(spark):
    points = np.random.default_rng(5).normal(size=(1024, 4))
    points_df = create_points_df(spark, points)
    index = cells.CellIndex.fit(points_df, len(points), 4, 4, seed=1)
    queries_df = points_df.selectExpr("*", "0.8D AS reach")

    def add_matched_cells(queries, candidates):
        matched_cells = [[] for _ in range(len(queries))]
        for query_indices, candidate_indices in iter_cell_matches(queries, candidates):
            for i in query_indices:
                matched_cells[i].append(
                    candidates["home"][candidate_indices[0]].as_py()
                )
        return queries.append_column(
            "met", pa.array(matched_cells, pa.list_(pa.int64()))
        )

    candidates_df = index.place(points_df).selectExpr("*", "cell AS home")
    schema = StructType.fromDDL("id bigint, met array<bigint>")
    joined_rows = index.join_within_reach(
        queries_df, candidates_df, add_matched_cells, schema, (4, 4)
    ).collect()
    expected = collect_sorted_rows(index.visits(queries_df), "id", "cell")
    assert sorted((row.id, cell) for row in joined_rows for cell in row.met) == expected
    assert len(joined_rows) < len(expected) / 3


def test_compare_candidates_does_not_copy_block_vectors():
    vectors = np.random.default_rng(5).random((5001, 100)) / 10
    block = pa.table(
        {
            "node": range(5001),
            "packed": map(np.ndarray.tobytes, vectors),
            "floor": np.zeros(5001),
        }
    )[1:]
    tracemalloc.start()
    try:
        edges = neighbor_graph._compare_candidates(
            np.array([[0, 4999]]), np.array([2]), block, 1
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert edges["cosine"].drop_null().to_pylist() == pytest.approx(
        [vectors[1] @ vectors[5000]] * 2
    )
    assert peak_bytes < vectors.nbytes / 2
