"""Wines with complete feature values, and the scaler that standardises those features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.operators.cleaning import filter_complete_rows
from fieldlens.operators.scaling import Scaler
from fieldlens.sources.tables import read_table

MEASURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)


@dataclass(frozen=True)
class WineDataset:
    """Wine ``rows`` in original units, paired with their feature scaler."""

    rows: DataFrame
    scaler: Scaler

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        tasted_only: bool = False,
        scaler: Scaler | None = None,
    ) -> WineDataset:
        """Load wines with finite features, optionally only graded ones. Fit a ``scaler`` on them if none is given."""
        df = filter_complete_rows(read_table(spark, data_dir, "wines"), MEASURES)
        df = df.filter("quality IS NOT NULL") if tasted_only else df
        return cls(df, scaler or Scaler.fit(df, MEASURES))

    def z_scores(self) -> DataFrame:
        """Return the rows with each feature replaced by its z-score."""
        return self.scaler.transform(self.rows)

    def vectors(self) -> DataFrame:
        """Return the rows with an ``id`` column and a ``vector`` column of z-scores."""
        return self.rows.withColumns(
            {"id": col("wine_id"), "vector": self.scaler.vector()}
        )
