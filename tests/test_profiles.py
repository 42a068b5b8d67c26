import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fieldlens.operators.profiling import (
    PROFILE_QUANTILES,
    QUARTILES,
    approximate_text_profile,
    numeric_profile,
)
from fieldlens.plans.datasets.profiles import approximate_distinct_counts
from fieldlens.plans.wines.grades import approximate_wine_summary
from fieldlens.runtime import create_local_df
from tests.brute_force import filter_finite_rows
from tests.support import read_pandas, collect_sorted_rows


def test_approximate_distinct_counts_are_within_tolerance(spark, medium_dir):
    rows = approximate_distinct_counts(spark, medium_dir).collect()
    assert len(rows) == 23
    for row in rows:
        values = read_pandas(medium_dir, row.table_name)[row.column_name].replace(
            "", None
        )
        assert row.n_values == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)


@pytest.mark.parametrize("size", [20_000, 300_000])
def test_approximate_distinct_counts_ignore_order_and_duplicates(spark, size):
    df = spark.range(0, size, numPartitions=1).select(
        F.hex("id").alias("x"), lit("").alias("blank")
    )
    baseline = collect_sorted_rows(
        approximate_text_profile(df), "column_name", "approx_distinct"
    )
    assert baseline == [("blank", 0), ("x", pytest.approx(size, rel=0.05))]
    shuffled_df = df.union(df).repartition(11)
    assert (
        collect_sorted_rows(
            approximate_text_profile(shuffled_df), "column_name", "approx_distinct"
        )
        == baseline
    )


def test_approximate_quartiles_have_bounded_rank_error(spark, medium_dir):
    wines_pdf = read_pandas(medium_dir, "wines")
    rows = approximate_wine_summary(spark, medium_dir).collect()
    assert len(rows) == 12
    for row in rows:
        x = filter_finite_rows(wines_pdf, [row.column_name])[row.column_name]
        assert (
            row.n,
            row.mean,
            row.std_dev,
            row.min_value,
            row.max_value,
        ) == pytest.approx((len(x), x.mean(), x.std(), x.min(), x.max()))
        for name, probability in QUARTILES.items():
            assert (
                (x < row[name]).mean() - 0.001
                <= probability
                <= (x <= row[name]).mean() + 0.001
            )


def test_numeric_profile_handles_edge_case_columns(spark, at_scale):
    finite_values = np.concatenate(
        [np.random.default_rng(3).normal(1e6, 1, 400).round(2), np.full(200, 1e6)]
    )
    values = [*finite_values, None, np.nan, np.inf, -np.inf]
    rows = [(value, 0.1, None, None if i else 7) for i, value in enumerate(values)]
    df = create_local_df(
        spark, rows, "tied double, constant double, empty int, single int"
    )
    profile = {row.column_name: row for row in numeric_profile(df).collect()}

    def get_stats(column, *names):
        return [profile[column][name] for name in names]

    stat_names = ("n", "missing_share", "mean", "variance")
    assert get_stats("tied", *stat_names) == pytest.approx(
        [600, 4 / 604, finite_values.mean(), finite_values.var(ddof=1)], rel=1e-9
    )
    expected = np.quantile(finite_values, list(PROFILE_QUANTILES.values()))
    assert get_stats("tied", *PROFILE_QUANTILES) == pytest.approx(expected, rel=1e-12)
    assert get_stats("constant", *stat_names, "median") == [604, 0.0, 0.1, 0.0, 0.1]
    assert get_stats("empty", *stat_names, "median") == [0, 1.0, None, None, None]
    assert get_stats("single", *stat_names, "median") == [1, 603 / 604, 7.0, None, 7.0]
