import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fieldlens.models import comparison
from fieldlens.models.descent import assign_batches
from fieldlens.models.linear import least_squares
from fieldlens.models.moments import Moments
from fieldlens.plans.football.outcomes import compare_goal_regressors
from fieldlens.plans.football.views import CATEGORICAL_COLUMNS
from fieldlens.plans.wines.grades import lasso_and_elastic_net, least_squares_and_ridge
from fieldlens.plans.wines.measures import MEASURES
from fieldlens.sources.tables import read_table
from tests import brute_force
from tests.support import append_rows, read_pandas, collect_sorted_rows


@pytest.fixture
def tasted(awkward_dir):
    wines = brute_force.filter_finite_rows(
        read_pandas(awkward_dir, "wines"), [*MEASURES, "quality"]
    )
    return brute_force.z_scores(wines[list(MEASURES)]), wines.quality.to_numpy()


def get_fit_results(results, model):
    rows = results[results.model == model].set_index("term")
    return (
        rows.coefficient[list(MEASURES)].to_numpy(),
        rows.coefficient["intercept"],
        rows.objective.iloc[0],
    )


def test_least_squares_and_ridge(spark, awkward_dir, tasted):
    (x, y), results = tasted, least_squares_and_ridge(spark, awkward_dir).toPandas()
    for model, alpha in (("linear", 0), ("ridge", 1)):
        weights, intercept, objective = get_fit_results(results, model)
        assert weights == pytest.approx(
            np.linalg.pinv(x.T @ x + alpha * np.eye(11)) @ x.T @ y
        )
        assert intercept == pytest.approx(y.mean())
        assert objective == pytest.approx(
            np.square(y - x @ weights - intercept).sum() + alpha * weights @ weights
        )


def test_sparse_models_satisfy_optimality_conditions(spark, awkward_dir, tasted):
    (x, y), results = tasted, lasso_and_elastic_net(spark, awkward_dir).toPandas()
    for model, l1, l2 in (("lasso", 0.01, 0), ("elastic_net", 0.005, 0.005)):
        weights, intercept, objective = get_fit_results(results, model)
        residuals = y - x @ weights - intercept
        is_nonzero = weights != 0
        neg_gradient = x.T @ residuals / len(y) - l2 * weights
        assert neg_gradient[is_nonzero] == pytest.approx(
            l1 * np.sign(weights[is_nonzero])
        )
        assert not is_nonzero.all() and (np.abs(neg_gradient[~is_nonzero]) <= l1).all()
        assert objective == pytest.approx(
            np.mean(residuals**2) / 2
            + l1 * np.abs(weights).sum()
            + l2 * weights @ weights / 2
        )


def test_duplicate_features_get_equal_weights(spark):
    df = spark.range(10).select(
        "id", col("id").alias("twin"), (4 * col("id") + 1).alias("y")
    )
    model = least_squares(Moments.of(df, df.columns))
    assert [*model.weights, model.intercept] == pytest.approx([2, 2, 1])


def test_batches_are_reshuffled_each_epoch():
    batches = assign_batches(
        np.random.default_rng(1).integers(-(2**63), 2**63, 10_000),
        epochs=500,
        batches=4,
    )
    same_batch_rate = (batches[:, 1:] == batches[:, :1]).mean(axis=0)
    assert 0.15 < same_batch_rate.min() and same_batch_rate.max() < 0.35
    assert all(np.ptp(np.bincount(epoch)) < 400 for epoch in batches)


def test_failed_model_is_reported_and_saved_best_model_reproduces_predictions(
    spark, small_dir, store, monkeypatch
):
    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(comparison, "knn_regress", fail)
    scores = compare_goal_regressors(spark, small_dir, store.root)
    assert collect_sorted_rows(scores, "model") == [
        ("elastic_net",),
        ("lasso",),
        ("linear",),
        ("ridge",),
    ]
    assert collect_sorted_rows(store.read("failed_models")) == [
        ("knn", "made-up failure")
    ]

    recomputed = dict(
        comparison.predict_with_best(
            read_table(spark, small_dir, "cup_matches"), "match_id", store
        ).collect()
    )
    stored = dict(collect_sorted_rows(store.read("predictions"), "id", "predicted"))
    assert stored and stored == pytest.approx(
        {match_id: recomputed[match_id] for match_id in stored}
    )


def test_knn_is_selected_for_nonlinear_target_and_reused_for_prediction(spark, store):
    df = spark.range(200).selectExpr("id AS key", "id - 100 AS x", "abs(id - 100) AS y")
    scores = comparison.compare_table_regressors(df, "key", "y", store)
    assert collect_sorted_rows(scores.where("is_best"), "model") == [("knn",)]
    predicted = comparison.predict_with_best(
        df.where("x = -60").drop("y"), "key", store
    )
    assert collect_sorted_rows(predicted) == [(40, pytest.approx(60, abs=2))]


def test_goal_regressors_match_reference_models_on_predictive_features(
    spark, tmp_path, store
):
    rng = np.random.default_rng(6)
    codes = rng.integers([5, 31, 43, 17], size=(1500, 4))
    goals = codes[:, 1] // 5 + codes[:, 0] % 2 + rng.integers(2, size=1500)
    matches = pd.DataFrame(
        np.char.zfill(codes.astype(str), 2), columns=list(CATEGORICAL_COLUMNS)
    )
    matches = matches.assign(
        match_id=[f"m{n:04d}" for n in range(1500)],
        home_team_score=goals,
        away_team_score=0,
    )
    data_dir = append_rows(tmp_path, "cup_matches", matches.to_dict("records"))
    scores = (
        compare_goal_regressors(spark, data_dir, store.root)
        .toPandas()
        .set_index("model")
    )

    is_test = matches.match_id.isin(store.read("predictions").toPandas().id).to_numpy()
    x = np.column_stack([brute_force.z_scores(codes), np.ones(1500)])
    neighbor_indices = np.argsort(
        brute_force.distances(x[is_test], x[~is_test]), kind="stable"
    )[:, :5]
    reference_predictions = {
        "linear": x[is_test] @ np.linalg.lstsq(x[~is_test], goals[~is_test])[0],
        "knn": goals[~is_test][neighbor_indices].mean(axis=1),
    }
    for model, predicted in reference_predictions.items():
        r2 = 1 - np.mean((goals[is_test] - predicted) ** 2) / goals[is_test].var()
        assert r2 > 0.8 and scores.r2[model] == pytest.approx(r2, abs=0.002)
