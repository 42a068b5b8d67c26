"""Check every job that has a SQL equivalent against DuckDB, on both typical and edge-case data."""

import pytest

from fieldlens.plans.datasets import profiles, profiles_sql
from fieldlens.plans.football import (
    dashboard,
    dashboard_sql,
    database,
    database_sql,
    features,
    features_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
)
from fieldlens.plans.football import statistics as match_statistics
from fieldlens.plans.football import statistics_sql as match_statistics_sql
from fieldlens.plans.lab import diagnosis, diagnosis_sql, markers, markers_sql
from fieldlens.plans.lyrics import (
    similarity,
    similarity_sql,
    terms,
    terms_sql,
    unlisted,
)
from fieldlens.plans.salaries import statistics as salary_statistics
from fieldlens.plans.salaries import statistics_sql as salary_statistics_sql
from fieldlens.plans.wines import grades, grades_sql
from fieldlens.streaming import football as football_streams
from fieldlens.streaming import football_sql
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    get_physical_plan,
    submit_jobs,
    run_sql,
    session_settings,
)

SQL_BY_JOB = {
    database.load_football_database: database_sql.LOAD_ACCOUNTS,
    database.load_matches: database_sql.TYPED_MATCHES,
    database.load_players: database_sql.TYPED_PLAYERS,
    database.load_managers: database_sql.KEYED_MANAGERS,
    database.check_constraints: database_sql.KEY_VIOLATIONS,
    database.missing_stadium_cities: database_sql.MISSING_STADIUM_CITIES,
    reports.home_attendance: reports_sql.HOME_ATTENDANCE,
    reports.top_scorers: reports_sql.TOP_SCORERS,
    reports.player_profile: reports_sql.PLAYER_PROFILE,
    reports.stadium_usage: reports_sql.STADIUM_USAGE,
    reports.season_goals: reports_sql.SEASON_GOALS,
    reports.home_goal_difference: reports_sql.HOME_GOAL_DIFFERENCE,
    reports.multi_team_scorers: reports_sql.MULTI_TEAM_SCORERS,
    reports.top_scoring_matches: reports_sql.TOP_SCORING_MATCHES,
    dashboard.home_attendance_all: dashboard_sql.HOME_ATTENDANCE_ALL,
    dashboard.top_scorers_by_name: dashboard_sql.TOP_SCORERS_BY_NAME,
    dashboard.top_scorer_nationalities: dashboard_sql.TOP_SCORER_NATIONALITIES,
    dashboard.find_players: dashboard_sql.FIND_PLAYERS,
    dashboard.stadium_usage_by_name: dashboard_sql.STADIUM_USAGE_BY_NAME,
    dashboard.season_summary: dashboard_sql.SEASON_SUMMARY,
    dashboard.season_score_means: dashboard_sql.SEASON_SCORE_MEANS,
    dashboard.dataset_overview: dashboard_sql.DATASET_OVERVIEW,
    publishing.run_football_reports: publishing_sql.REPORT_CONTROL_TOTALS,
    publishing.export_match_json: publishing_sql.MATCH_JSON,
    match_statistics.match_numeric_profile: match_statistics_sql.MATCH_NUMERIC_PROFILE,
    match_statistics.attendance_correlations: match_statistics_sql.ATTENDANCE_CORRELATIONS,
    match_statistics.goal_target_correlations: match_statistics_sql.GOAL_TARGET_CORRELATIONS,
    match_statistics.goal_baseline_metrics: match_statistics_sql.GOAL_BASELINE_METRICS,
    features.match_category_codes: features_sql.MATCH_CATEGORY_CODES,
    features.encode_latest_season: features_sql.LATEST_SEASON_CODES,
    features.attendance_features: features_sql.ATTENDANCE_FEATURES,
    features.home_win_features: features_sql.HOME_WIN_FEATURES,
    profiles.missing_report: profiles_sql.MISSING_REPORT,
    profiles.categorical_profile: profiles_sql.CATEGORICAL_PROFILE,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    salary_statistics.salary_univariate: salary_statistics_sql.SALARY_UNIVARIATE,
    salary_statistics.numeric_histograms: salary_statistics_sql.NUMERIC_HISTOGRAMS,
    salary_statistics.salary_group_stats: salary_statistics_sql.SALARY_GROUP_STATS,
    markers.marker_metrics: markers_sql.MARKER_METRICS,
    markers.marker_roc_curves: markers_sql.MARKER_ROC_CURVES,
    diagnosis.standardize_lab_samples: diagnosis_sql.STANDARDIZED_READINGS,
    diagnosis.knn_diagnosis: diagnosis_sql.NEIGHBOR_VOTES,
    grades.wine_summary: grades_sql.WINE_SUMMARY,
    grades.knn_wine_quality: grades_sql.NEIGHBOR_GRADES,
    grades.grade_davies_bouldin: grades_sql.GRADE_DAVIES_BOULDIN,
    grades.grade_profiles: grades_sql.GRADE_PROFILES,
    terms.split_songs: terms_sql.SONGS,
    terms.clean_lyrics: terms_sql.CLEAN_LYRICS,
    unlisted.guess_unlisted_lemmas: terms_sql.GUESSED_LEMMAS,
    terms.lyrics_corpus_stats: terms_sql.CORPUS_STATS,
    terms.lyrics_tfidf: terms_sql.TFIDF_WEIGHTS,
    terms.lyrics_top_terms: terms_sql.TOP_TERMS,
    similarity.nearest_vectors: similarity_sql.NEAREST_VECTORS,
    football_streams.stream_goal_load: football_sql.VALIDATED_GOALS,
    football_streams.stream_season_stats: football_sql.SEASON_STATS,
}


@pytest.fixture(
    scope="module",
    params=[("small_dir", {}), ("awkward_dir", LARGE_SCALE_CONFIG)],
    ids=["ordinary", "awkward_planned_as_large"],
)
def outcomes(spark, request):
    """Return the data directory and a future per job holding its rows and physical plan."""
    fixture_name, settings = request.param
    data_dir = request.getfixturevalue(fixture_name)

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    with session_settings(spark, settings):
        return data_dir, submit_jobs(run_job, SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures_by_job = outcomes
    rows, plan = futures_by_job[job].result()
    assert_same_rows(rows, run_sql(SQL_BY_JOB[job], data_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
