"""Standard analyses for any user-supplied table, with column names passed as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from fieldlens.models.comparison import (
    compare_classifiers,
    compare_table_regressors,
    predict_with_best,
)
from fieldlens.models.raw_selection import SELECTION, Fitted, select_regressor
from fieldlens.operators.cleaning import filter_complete_rows, normalize_missing
from fieldlens.operators.encoding import apply_label_encoding, fit_label_encoding
from fieldlens.operators.profiling import numeric_profile
from fieldlens.operators.shaping import get_numeric_columns, get_string_columns
from fieldlens.operators.significance import compare_samples, run_pearson_tests
from fieldlens.operators.splitting import train_test_split
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table


def profile_numbers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Profile every numeric column of a table with its missing rate, moments and exact quantiles."""
    return numeric_profile(read_table(spark, data_dir, table))


def compare_groups(
    spark: SparkSession,
    data_dir: str,
    table: str,
    value: str,
    group: str,
    a: str,
    b: str,
) -> DataFrame:
    """Test whether ``value`` differs between the rows whose ``group`` is ``a`` and those where it is ``b``."""
    category = col(group).cast("string")
    df = normalize_missing(
        read_table(spark, data_dir, table).filter(category.isin(a, b))
    )
    return compare_samples(df, value, category == a)


def correlate_with(
    spark: SparkSession, data_dir: str, table: str, target: str
) -> DataFrame:
    """Test every numeric column and every label-encoded string column for correlation with ``target``."""
    df = normalize_missing(read_table(spark, data_dir, table))
    string_cols = get_string_columns(df)
    encoded = apply_label_encoding(
        df, fit_label_encoding(df, string_cols), string_cols, unseen=None, suffix=""
    )
    return run_pearson_tests(
        encoded, get_numeric_columns(encoded, without=[target]), target
    ).orderBy(desc_nulls_last("r"))


def compare_regressors_for(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str,
    key: str = "line_no",
    out_dir: str | None = None,
) -> DataFrame:
    """Compare five regressors that predict ``target`` from all columns except the unique ``key``, and save the best."""
    return compare_table_regressors(
        _load_keyed_table(spark, data_dir, table, key),
        key,
        target,
        Store.open(spark, out_dir),
    )


def predict_for(
    spark: SparkSession, data_dir: str, table: str, model_dir: str, key: str = "line_no"
) -> DataFrame:
    """Score a table with the best regressor from an earlier comparison. Pass that run's ``out_dir`` as ``model_dir``."""
    return predict_with_best(
        _load_keyed_table(spark, data_dir, table, key), key, Store(spark, model_dir)
    )


def select_regressor_for(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str,
    key: str = "line_no",
    out_dir: str | None = None,
) -> DataFrame:
    """Cross-validate eight regressors for ``target`` on a raw table with automatic preprocessing, and save the best."""
    store = Store.open(spark, out_dir).child(SELECTION)
    return select_regressor(
        _load_keyed_table(spark, data_dir, table, key), key, target, store
    )


def predict_by_selection(
    spark: SparkSession, data_dir: str, table: str, model_dir: str, key: str = "line_no"
) -> DataFrame:
    """Score a raw table with the best model from an earlier selection. Pass that run's ``out_dir`` as ``model_dir``."""
    best_model = Fitted.load(Store(spark, model_dir).child(f"{SELECTION}/winner"))
    return best_model.predict(read_table(spark, data_dir, table), [key])


def compare_classifiers_for(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str,
    key: str = "line_no",
    out_dir: str | None = None,
) -> DataFrame:
    """Compare three classifiers for a binary (0 or 1) ``target``, using rows with no missing numeric features."""
    df = _load_keyed_table(spark, data_dir, table, key).filter(col(target).isin(0, 1))
    features = get_numeric_columns(df, without=[key, target])
    labelled = filter_complete_rows(df, features).select(
        col(key).alias("id"), *features, col(target).cast("int").alias("label")
    )
    return compare_classifiers(
        train_test_split(labelled, "id", stratify="label"),
        features,
        Store.open(spark, out_dir),
    )


def _load_keyed_table(
    spark: SparkSession, data_dir: str, table: str, key: str
) -> DataFrame:
    """Read a table and drop row ID columns other than ``key``, since they have no predictive value."""
    return read_table(spark, data_dir, table).drop(*({"line_no", "id"} - {key}))
