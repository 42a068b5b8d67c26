from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fieldlens.models import clustering
from fieldlens.models.cluster_quality import Labelings, silhouette_scores
from fieldlens.operators.vectors import DistinctVectors
from fieldlens.plans.wines import clusters
from fieldlens.plans.wines.grades import grade_davies_bouldin, grade_silhouette
from fieldlens.plans.wines.maps import wine_discriminant_axes
from fieldlens.plans.wines.measures import MEASURES
from fieldlens.runtime import create_local_df
from fieldlens.sources.csv_files import read_csv
from tests import brute_force
from tests.support import append_rows, read_pandas, collect_sorted_rows

LABELED_POINTS_SCHEMA = (
    "labeling string, cluster int, id bigint, vector array<double>, weight bigint"
)
# Use far fewer micro-clusters than wines to simulate a large table.
COARSE_MICRO_CLUSTERS = 200


@pytest.fixture(scope="module")
def z(medium_dir):
    wines = brute_force.filter_finite_rows(
        read_pandas(medium_dir, "wines"), MEASURES
    ).sort_values("wine_id")
    return brute_force.z_scores(wines[list(MEASURES)])


def test_cluster_count_sweep_matches_brute_force(spark, medium_dir, z):
    rows = clusters.choose_cluster_count(
        spark, medium_dir, micro_clusters=COARSE_MICRO_CLUSTERS
    ).collect()
    assert [(row.k, row.n) for row in rows] == [(k, len(z)) for k in range(2, 11)]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        distances = brute_force.distances(np.array(row.centres), z)
        assert len(set(distances.argmin(axis=0))) == row.k
        assert row.inertia == pytest.approx(np.sum(distances.min(axis=0) ** 2))
        assert row.inertia < 1.02 * brute_force.kmeans_cost(z, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(z, distances.argmin(axis=0)), abs=0.005
        )


def test_ward_cuts_are_nested_with_near_exact_sse(spark, medium_dir, z):
    result = clusters.wine_ward_hierarchy(
        spark, medium_dir, micro_clusters=COARSE_MICRO_CLUSTERS
    ).toPandas()
    cuts = result.pivot(index="wine_id", columns="k", values="cluster_no")
    exact_costs = brute_force.ward_costs(z)
    for k in range(2, 11):
        cluster_points = [z[cuts[k] == cluster_id] for cluster_id in range(k)]
        ward_distances = [
            np.sqrt(2 * len(a) * len(b) / (len(a) + len(b)))
            * np.linalg.norm(a.mean(axis=0) - b.mean(axis=0))
            for a, b in combinations(cluster_points, 2)
        ]
        assert list(result.merge_distance[result.k == k].unique()) == pytest.approx(
            [min(ward_distances)]
        )
        assert brute_force.within_cluster_sse(z, cuts[k]) < 1.1 * exact_costs[k]
    assert len(cuts.drop_duplicates()) == 10


def test_kmeans_and_hierarchical_clusters_and_exports(spark, medium_dir, z, store):
    labels = (
        clusters.cluster_wines(spark, medium_dir, store.root)
        .toPandas()
        .sort_values("wine_id")
    )
    centroids = np.array(
        [z[labels.kmeans_cluster == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    assert (
        brute_force.distances(centroids, z).argmin(axis=0) == labels.kmeans_cluster
    ).mean() > 0.995
    assert brute_force.within_cluster_sse(
        z, labels.kmeans_cluster
    ) < 1.005 * brute_force.kmeans_cost(z, 3)
    assert (
        brute_force.within_cluster_sse(z, labels.hierarchical_cluster)
        < 1.1 * brute_force.ward_costs(z)[3]
    )

    exported_df = read_csv(spark, store.path("clustered_wines"))
    assert (exported_df.count(), exported_df.columns[-2:]) == (
        len(z),
        ["kmeans_cluster", "hierarchical_cluster"],
    )
    assert store.read("profiles").count() == 2 * 3 * len(MEASURES)
    assert max(collect_sorted_rows(store.read("merge_tree"), "size")) == (len(z),)
    expected = {
        method: brute_force.silhouette(z, labels[f"{method}_cluster"])
        for method in clusters.CLUSTERING_METHODS
    }
    for metrics_df in (
        store.read("quality"),
        clusters.compare_wine_clusterings(spark, medium_dir),
    ):
        assert dict(
            collect_sorted_rows(metrics_df, "method", "silhouette")
        ) == pytest.approx(expected, abs=0.005)
        for method, n_clusters, davies_bouldin in collect_sorted_rows(
            metrics_df, "method", "n_clusters", "davies_bouldin"
        ):
            assert (n_clusters, davies_bouldin) == (
                3,
                pytest.approx(
                    brute_force.davies_bouldin(z, labels[f"{method}_cluster"])
                ),
            )

    profiles = clusters.wine_cluster_profiles(spark, medium_dir).collect()
    assert len(profiles) == 2 * 3 * len(MEASURES)
    for row in profiles:
        cluster_mask = labels[f"{row.method}_cluster"] == row.cluster
        centroid_z = z[cluster_mask, MEASURES.index(row.measure)].mean()
        assert (
            row.n,
            row.group_share,
            row.mean_quality,
            row.centre_z,
        ) == pytest.approx(
            (
                cluster_mask.sum(),
                cluster_mask.mean(),
                labels.quality[cluster_mask].mean(),
                centroid_z,
            )
        )


def test_clusters_three_distinct_vectors_with_many_duplicates(spark, tmp_path):
    wines = [
        {
            "wine_id": wine_id,
            **dict.fromkeys(MEASURES, 1.0),
            "ph": float(wine_id % 3) ** 2,
        }
        for wine_id in range(30)
    ]
    data_dir = append_rows(tmp_path, "wines", wines)
    assert collect_sorted_rows(clusters.choose_cluster_count(spark, data_dir), "k") == [
        (2,)
    ]
    assert set(
        collect_sorted_rows(clusters.wine_ward_hierarchy(spark, data_dir), "k")
    ) == {(2,), (3,)}
    assert collect_sorted_rows(
        clusters.cluster_wines(spark, data_dir).groupBy("kmeans_cluster").count()
    ) == [
        (0, 10),
        (1, 10),
        (2, 10),
    ]


def test_silhouette_is_exact_for_small_grade_groups(spark, awkward_dir):
    wines = brute_force.filter_finite_rows(
        read_pandas(awkward_dir, "wines"), [*MEASURES, "quality"]
    )
    expected = brute_force.silhouette(
        brute_force.z_scores(wines[list(MEASURES)]), wines.quality
    )
    assert tuple(grade_silhouette(spark, awkward_dir).first()) == pytest.approx(
        (len(wines), 4, expected)
    )


def test_large_cluster_silhouette_is_robust_to_duplicates_and_outliers(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(3, size=6000)
    points = rng.standard_t(2, size=(6000, 4)) + 2 * labels[:, None]
    weights = np.where(np.arange(6000) == 0, 3000, 1)
    rows = [
        ("one", *row)
        for row in zip(labels, range(6000), points.tolist(), weights, strict=True)
    ]
    estimate = silhouette_scores(
        Labelings.of(create_local_df(spark, rows, LABELED_POINTS_SCHEMA), 4)
    )["one"]
    assert estimate == pytest.approx(
        brute_force.silhouette(points.repeat(weights, axis=0), labels.repeat(weights)),
        abs=0.01,
    )


def test_degenerate_silhouettes(spark):
    rows = [
        ("single", 0, 1, [0.1], 2),
        ("single", 0, 2, [0.7], 1),
        ("coincident", 0, 1, [0.1], 3),
        ("coincident", 1, 2, [0.1], 7),
    ]
    assert silhouette_scores(
        Labelings.of(create_local_df(spark, rows, LABELED_POINTS_SCHEMA), 1)
    ) == {
        "single": None,
        "coincident": 0.0,
    }


def test_davies_bouldin_matches_hand_computed_values(spark, tmp_path):
    # Centroids at 1, 6 and 23 with scatters of 1, 2 and 3.
    points = [(3, 0), (3, 2), (5, 4), (5, 8), (7, 20), (7, 26)]
    wines = [
        {"wine_id": ph, **dict.fromkeys(MEASURES, 1.0), "ph": ph, "quality": grade}
        for grade, ph in points
    ]
    result_df = grade_davies_bouldin(spark, append_rows(tmp_path, "wines", wines)).drop(
        "scatter"
    )
    expected_index = (3 / 5 + 3 / 5 + 5 / 17) / 3
    np.testing.assert_allclose(
        collect_sorted_rows(result_df),
        [
            (3, 5, 3 / 5, expected_index),
            (5, 3, 3 / 5, expected_index),
            (7, 5, 5 / 17, expected_index),
        ],
    )


def test_handles_high_cardinality_grades(spark, tmp_path):
    # Each grade has two wines whose pH differs by 2; consecutive grades are offset by 10.
    grades = np.arange(24_000) // 2
    columns = {
        "wine_id": range(24_000),
        **dict.fromkeys(MEASURES, 1.0),
        "ph": 10.0 * grades + [0, 2] * 12_000,
    }
    data_dir = append_rows(
        tmp_path, "wines", pd.DataFrame({**columns, "quality": grades})
    )
    assert tuple(grade_silhouette(spark, data_dir, 0.05).first()) == pytest.approx(
        (24_000, 12_000, 7 / 9), abs=0.001
    )
    overlaps = grade_davies_bouldin(spark, data_dir).toPandas()
    assert len(overlaps) == 12_000 and set(
        abs(overlaps.quality - overlaps.worst_quality)
    ) == {1}
    np.testing.assert_allclose(overlaps.davies_bouldin, 0.2)
    axes = wine_discriminant_axes(spark, data_dir).toPandas()
    assert axes.groupby("quality").ld1.var().mean() == pytest.approx(1, rel=1e-3)


def test_silhouette_from_small_sample_is_within_tolerance(spark, medium_dir):
    wines = brute_force.filter_finite_rows(
        read_pandas(medium_dir, "wines"), [*MEASURES, "quality"]
    )
    expected = brute_force.silhouette(
        brute_force.z_scores(wines[list(MEASURES)]), wines.quality
    )
    assert grade_silhouette(
        spark, medium_dir, tolerance=0.08
    ).first().silhouette == pytest.approx(expected, abs=0.04)


def test_kmeans_reports_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    points = DistinctVectors.of(
        spark.range(500).selectExpr("id", "array(id / 100D) AS vector")
    )
    assert not clustering.fit_kmeans(points, clustering.MicroClusters.of(points), [7])[
        7
    ].converged
    assert "had not converged" in caplog.text
