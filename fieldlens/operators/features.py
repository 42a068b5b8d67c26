"""Feature preprocessing for flat tables: impute, encode and scale each column according to its type."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from fieldlens.operators.cleaning import (
    fill_missing,
    fit_fill_values,
    normalize_missing,
)
from fieldlens.operators.encoding import (
    CODE_SCHEMA,
    apply_label_encoding,
    fit_label_encoding,
)
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.shaping import get_string_columns
from fieldlens.runtime import materialize
from fieldlens.sources.store import Store


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted imputation, encoding and scaling parameters that convert training or new data to z-scored features."""

    fill_values: dict[str, float | str]
    categories: list[str]
    codes: DataFrame
    scaler: Scaler

    @classmethod
    def fit(cls, df: DataFrame, key: str, target: str) -> FeaturePreprocessor:
        """Fit using every column except ``key`` and ``target`` as a feature. The target is imputed but not scaled."""
        normalized_df = normalize_missing(df)
        fill_values = fit_fill_values(normalized_df, without=[key])
        imputed_df = fill_missing(normalized_df, fill_values)
        categorical_cols = get_string_columns(normalized_df, without=[key, target])
        codes_df = materialize(fit_label_encoding(imputed_df, categorical_cols))
        feature_cols = [
            name
            for name in normalized_df.columns
            if name in fill_values and name != target
        ]
        return cls(
            fill_values,
            categorical_cols,
            codes_df,
            Scaler.fit(
                apply_label_encoding(imputed_df, codes_df, categorical_cols, suffix=""),
                feature_cols,
            ),
        )

    @property
    def features(self) -> list[str]:
        """The feature column names, in input order."""
        return list(self.scaler.means)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the same columns with every feature replaced by its z-score."""
        fill_values = {
            name: value
            for name, value in self.fill_values.items()
            if name in df.columns
        }
        imputed_df = fill_missing(normalize_missing(df), fill_values)
        return self.scaler.transform(
            apply_label_encoding(imputed_df, self.codes, self.categories, suffix="")
        )

    def save(self, store: Store) -> None:
        """Save the preprocessor alongside the model that depends on it."""
        store.write("codes", self.codes)
        parameters = {
            "fill_values": self.fill_values,
            "categories": self.categories,
            "scaler": asdict(self.scaler),
        }
        store.write_parameters("parameters", parameters)

    @classmethod
    def load(cls, store: Store) -> FeaturePreprocessor:
        """Load a preprocessor written by :meth:`save`."""
        parameters = store.read_parameters("parameters")
        codes_df = store.read("codes", CODE_SCHEMA)
        return cls(
            parameters["fill_values"],
            parameters["categories"],
            codes_df,
            Scaler(**parameters["scaler"]),
        )
