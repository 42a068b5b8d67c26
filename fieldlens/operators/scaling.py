"""Z-score scaling by the population standard deviation. MLlib's StandardScaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from fieldlens.functions.values import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and standard deviation. A column fitted on no values has a mean of None and scales to null."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit on each column's finite values. A constant column gets a standard deviation of 1 and scales to exactly 0."""
        stats_template = "if(min(`{0}`) < max(`{0}`), array(avg(`{0}`), stddev_pop(`{0}`)), array(min(`{0}`), 1)) AS `{0}`"
        stats = (
            df.select(*map(finite_or_null, columns))
            .selectExpr(*map(stats_template.format, columns))
            .first()
        )
        return cls(
            {name: stats[name][0] for name in columns},
            {name: stats[name][1] or 1.0 for name in columns},
        )

    def z_score(self, name: str, value: Column) -> Column:
        """Convert ``value`` from the units of column ``name`` to a z-score."""
        return (value - lit(self.means[name]).cast("double")) / self.deviations[name]

    def restore(self, name: str, z_score: Column) -> Column:
        """Convert a z-score back to the original units of column ``name``."""
        return z_score * self.deviations[name] + lit(self.means[name]).cast("double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""
        return df.withColumns(
            {name: self.z_score(name, col(name)) for name in self.means}
        )

    def vector(self) -> Column:
        """Return the z-scores of all fitted columns as an array column."""
        return array(*(self.z_score(name, col(name)) for name in self.means))
