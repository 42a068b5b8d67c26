"""Run any job from the command line. Job parameters are exposed as command-line options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fieldlens.plans.datasets import any_table, importing, profiles, recovery
from fieldlens.plans.football import (
    attendance,
    dashboard,
    database,
    deliveries,
    extracts,
    features,
    outcomes,
    publishing,
    reports,
)
from fieldlens.plans.football import statistics as match_statistics
from fieldlens.plans.lab import diagnosis, markers
from fieldlens.plans.lyrics import similarity, terms, unlisted
from fieldlens.plans.salaries import loading, regression
from fieldlens.plans.salaries import statistics as salary_statistics
from fieldlens.plans.wines import clusters, grades, maps, placing, tree
from fieldlens.session import build_session
from fieldlens.sources.csv_files import CSV_OPTIONS
from fieldlens.streaming import football as football_streams

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    importing.import_table,
    importing.import_unmarked_csv,
    recovery.recover_csv_folder,
    any_table.profile_numbers,
    any_table.compare_groups,
    any_table.correlate_with,
    any_table.compare_regressors_for,
    any_table.predict_for,
    any_table.select_regressor_for,
    any_table.predict_by_selection,
    any_table.compare_classifiers_for,
    database.load_football_database,
    database.restore_dump,
    database.load_matches,
    database.load_players,
    database.load_managers,
    database.check_constraints,
    database.missing_stadium_cities,
    deliveries.append_match_deliveries,
    deliveries.inspect_csv_files,
    deliveries.read_match_csv_files,
    deliveries.list_workbook_sheets,
    deliveries.read_match_workbooks,
    reports.home_attendance,
    reports.top_scorers,
    reports.player_profile,
    reports.stadium_usage,
    reports.season_goals,
    reports.home_goal_difference,
    reports.multi_team_scorers,
    reports.top_scoring_matches,
    dashboard.home_attendance_all,
    dashboard.top_scorers_by_name,
    dashboard.top_scorer_nationalities,
    dashboard.find_players,
    dashboard.stadium_usage_by_name,
    dashboard.season_summary,
    dashboard.season_score_means,
    dashboard.dataset_overview,
    extracts.report_on_extracts,
    publishing.query_football,
    publishing.run_football_reports,
    publishing.export_match_json,
    match_statistics.match_numeric_profile,
    match_statistics.attendance_correlations,
    match_statistics.goal_target_correlations,
    match_statistics.home_away_goal_test,
    match_statistics.attendance_goal_test,
    match_statistics.goal_baseline_metrics,
    features.match_category_codes,
    features.encode_latest_season,
    features.attendance_features,
    features.home_win_features,
    outcomes.compare_home_win_classifiers,
    outcomes.compare_goal_regressors,
    attendance.train_attendance_forest,
    attendance.grow_exact_attendance_forest,
    attendance.attendance_feature_importances,
    attendance.attendance_permutation_importances,
    attendance.attendance_out_of_bag,
    attendance.explain_attendance_predictions,
    attendance.predict_attendance,
    attendance.select_attendance_model,
    attendance.predict_with_selected_model,
    attendance.selected_model_improvement,
    profiles.describe_catalog,
    profiles.missing_report,
    profiles.categorical_profile,
    profiles.approximate_distinct_counts,
    profiles.class_balance,
    loading.load_salary_files,
    salary_statistics.salary_univariate,
    salary_statistics.numeric_histograms,
    salary_statistics.salary_group_stats,
    salary_statistics.salary_welch_tests,
    salary_statistics.salary_correlation_tests,
    regression.batch_gradient_descent,
    regression.minibatch_gradient_descent,
    regression.salary_residual_histogram,
    regression.prepare_salary_features,
    regression.compare_salary_regressors,
    regression.select_salary_model,
    regression.estimate_missing_salaries,
    markers.lab_normality,
    markers.lab_group_tests,
    markers.marker_metrics,
    markers.marker_roc_curves,
    diagnosis.standardize_lab_samples,
    diagnosis.stratified_split,
    diagnosis.logistic_diagnosis,
    diagnosis.knn_diagnosis,
    diagnosis.kernel_svm_diagnosis,
    diagnosis.compare_lab_classifiers,
    grades.wine_summary,
    grades.approximate_wine_summary,
    grades.least_squares_and_ridge,
    grades.lasso_and_elastic_net,
    grades.knn_wine_quality,
    grades.grade_silhouette,
    grades.grade_davies_bouldin,
    grades.grade_profiles,
    maps.wine_pca,
    maps.wine_kernel_pca,
    maps.wine_discriminant_axes,
    maps.wine_neighbor_graph,
    maps.wine_neighbor_embedding,
    placing.place_new_wines,
    placing.extend_wine_layout,
    clusters.choose_cluster_count,
    clusters.wine_ward_hierarchy,
    tree.wine_merge_tree,
    tree.cut_wine_merge_tree,
    clusters.cluster_wines,
    clusters.compare_wine_clusterings,
    clusters.wine_cluster_profiles,
    terms.split_songs,
    terms.clean_lyrics,
    unlisted.guess_unlisted_lemmas,
    unlisted.lemma_guess_accuracy,
    unlisted.clean_lyrics_with_guesses,
    terms.lyrics_corpus_stats,
    terms.lyrics_tfidf,
    terms.lyrics_top_terms,
    similarity.lyrics_word_vectors,
    similarity.nearest_vectors,
    similarity.lyrics_similar_words,
    similarity.lyrics_thesaurus,
    similarity.lyrics_word_map,
    similarity.lyrics_vocabulary_map,
    similarity.analyse_lyrics,
    football_streams.stream_goal_load,
    football_streams.stream_season_stats,
    football_streams.stream_attendance_predictions,
)

# Maps a parameter's type annotation to its argparse settings. Parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
}


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fieldlens", description="Run a job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                optional_kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                    **kwargs,
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--save-format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the job named in ``argv``, then save the result if ``--save`` is set or show its first rows otherwise."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_dir, file_format = (
        options.pop(name) for name in ("job", "save", "save_format")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldlens").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.save(
            output_dir, file_format, **CSV_OPTIONS, ignoreNullFields=False
        )
    else:
        result_df.show(50, truncate=60)
