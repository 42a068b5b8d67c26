import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from fieldlens.operators import normality
from fieldlens.operators.normality import shapiro_wilk
from fieldlens.operators.shaping import create_names_df
from fieldlens.operators.significance import compare_samples, run_pearson_tests
from fieldlens.plans.football.statistics import (
    attendance_goal_test,
    home_away_goal_test,
)
from fieldlens.plans.lab.markers import lab_group_tests, lab_normality
from fieldlens.plans.salaries.statistics import (
    salary_correlation_tests,
    salary_welch_tests,
)
from fieldlens.runtime import create_local_df
from tests import brute_force
from tests.support import read_pandas, collect_sorted_rows


def run_shapiro_wilk(spark, samples):
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    results_df = shapiro_wilk(
        create_local_df(spark, rows, "name string, x double"), "x", ["name"]
    )
    return {row.name: (row.w, row.p_value) for row in results_df.collect()}


def get_finite_values(samples, measure, target):
    return brute_force.filter_finite_rows(samples[samples.target == target], [measure])[
        measure
    ].to_numpy(dtype=float)


def test_shapiro_wilk_on_known_samples(spark):
    # Weights of eleven men, from the original Shapiro-Wilk paper.
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    samples = {
        "weights": weights,
        "shifted": weights * 1e-3 + 1e5,
        "three": [1, 2, 4],
        "two": [1, 2],
        "flat": [0.1] * 9,
    }
    results = run_shapiro_wilk(spark, samples)
    assert results["weights"] == pytest.approx((0.78881, 0.006704), abs=1e-5)
    assert results["shifted"] == pytest.approx(results["weights"])
    assert results["three"] == pytest.approx((27 / 28, 0.63689), abs=1e-5)
    assert results["two"] == results["flat"] == (None, None)


@pytest.mark.parametrize("size", [4, 5, 8, 12, 100])
def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark, size):
    samples = {
        str(i): sample
        for i, sample in enumerate(
            np.random.default_rng(size).normal(size=(1000, size))
        )
    }
    p_values = np.sort([p for _, p in run_shapiro_wilk(spark, samples).values()])
    assert np.abs(p_values - np.linspace(0, 1, 1000)).max() < 0.06


def test_normality_of_lab_measures_with_long_runs_of_ties(
    spark, awkward_dir, at_scale, monkeypatch
):
    monkeypatch.setattr(normality, "RANKS_PER_PIECE", 4)
    samples = read_pandas(awkward_dir, "lab_samples")
    rows = lab_normality(spark, awkward_dir).collect()
    assert len(rows) == 12
    for row in rows:
        sample = get_finite_values(samples, row.measure, row.target)
        assert (row.n, row.p_reliable) == (len(sample), True)
        assert row.w == (
            pytest.approx(brute_force.shapiro_w(sample)) if np.ptp(sample) else None
        )


def test_selects_welch_or_mann_whitney_based_on_normality(spark):
    rng = np.random.default_rng(3)
    pairs = {
        "normal": (rng.normal(0, 1, 60), rng.normal(0.9, 2, 45)),
        "skewed": (rng.poisson(1, 60), rng.poisson(1.2, 70)),
        "constant": ([1, 1, 1], [1, 1]),
        "lonely": ([1, 5], []),
        "absent": ([], []),
    }
    rows = [
        (name, group == 0, float(x))
        for name, pair in pairs.items()
        for group in (0, 1)
        for x in pair[group]
    ]
    df = create_local_df(
        spark,
        [*rows, ("normal", None, 99.0), ("normal", True, None)],
        "name string, first boolean, x double",
    )
    results = {
        row[0]: row[3:]
        for row in compare_samples(
            df, "x", col("first"), create_names_df(spark, "name", pairs)
        ).collect()
    }

    t, _, p = brute_force.welch_t_test(*pairs["normal"])
    assert results["normal"] == pytest.approx(
        (True, True, "welch", t, p, bool(p < 0.05))
    )
    u, p = brute_force.mann_whitney(*pairs["skewed"])
    assert results["skewed"] == pytest.approx(
        (False, False, "mann_whitney", u, p, p < 0.05)
    )
    assert results["constant"] == (False, False, "mann_whitney", 3.0, None, False)
    assert (
        results["lonely"]
        == results["absent"]
        == (False, False, "mann_whitney", 0.0, None, False)
    )


def test_lab_group_comparisons_match_reference(spark, small_dir):
    samples = read_pandas(small_dir, "lab_samples")
    rows = lab_group_tests(spark, small_dir).collect()
    assert len(rows) == 6
    for row in rows:
        a, b = (get_finite_values(samples, row.measure, target) for target in (1, 0))
        statistic, *_, p = (
            brute_force.welch_t_test(a, b)
            if row.normal_a and row.normal_b
            else brute_force.mann_whitney(a, b)
        )
        assert (row.n_a, row.n_b, row.statistic, row.p_value) == pytest.approx(
            (len(a), len(b), statistic, p)
        )


def test_goal_comparisons_match_reference(spark, awkward_dir):
    matches = read_pandas(awkward_dir, "cup_matches").drop_duplicates()
    row = home_away_goal_test(spark, awkward_dir).first()
    expected = brute_force.mann_whitney(
        matches.home_team_score.dropna(), matches.away_team_score.dropna()
    )
    assert (row.statistic, row.p_value) == pytest.approx(expected)

    goals = matches.home_team_score + matches.away_team_score
    median = matches.attendance.median()
    row = attendance_goal_test(spark, awkward_dir).first()
    expected = brute_force.mann_whitney(
        goals[matches.attendance > median].dropna(),
        goals[matches.attendance <= median].dropna(),
    )
    assert (row.median_attendance, row.statistic, row.p_value) == pytest.approx(
        (median, *expected)
    )


def test_salary_welch_tests_cover_all_language_pairs(spark, awkward_dir, at_scale):
    developers = (
        read_pandas(awkward_dir, "developers")
        .astype({"salary": float})
        .query("salary > 0")
    )
    salaries = {
        language: group.to_numpy()
        for language, group in developers.groupby("programming_language").salary
    }
    rows = salary_welch_tests(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (a, b) for a in salaries for b in salaries if "" < a < b
    ]
    for row in rows:
        a, b = salaries[row.language_a], salaries[row.language_b]
        expected = (
            brute_force.welch_t_test(a, b)
            if min(len(a), len(b)) > 1
            else (None, None, None)
        )
        assert row[2:9] == pytest.approx(
            (len(a), len(b), a.mean(), b.mean(), *expected)
        )


def test_salary_correlations(spark, awkward_dir):
    developers = read_pandas(awkward_dir, "developers")
    for row in salary_correlation_tests(spark, awkward_dir).collect():
        complete_pairs = developers[[row.feature, "salary"]].astype(float).dropna()
        r = complete_pairs.corr().iloc[0, 1]
        n = len(complete_pairs)
        t = r * np.sqrt((n - 2) / (1 - r * r))
        assert row[1:5] == pytest.approx(
            (n, r, t, brute_force.student_t_p_value(t, n - 2))
        )


def test_pearson_handles_perfect_correlation_constant_column_and_too_few_rows(spark):
    columns = {
        "line": col("id") * -0.1 + 0.3,
        "flat": lit(0.1),
        "short": when(col("id") < 2, col("id")),
    }
    assert collect_sorted_rows(
        run_pearson_tests(spark.range(50).withColumns(columns), list(columns), "id")
    ) == [
        ("flat", 50, None, None, None, False),
        ("line", 50, -1.0, None, 0.0, True),
        ("short", 2, 1.0, None, None, False),
    ]
