"""Shared helpers for loading and reshaping the lab samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.functions.values import finite_or_null
from fieldlens.operators.cleaning import filter_complete_rows
from fieldlens.operators.shaping import unpivot_columns
from fieldlens.sources.tables import read_table

MEASURES = ("gravity", "ph", "osmo", "cond", "urea", "calc")
DIAGNOSES = (0, 1)


def unpivot_measures(samples_df: DataFrame) -> DataFrame:
    """Unpivot to one ``(sample_id, target, measure, value)`` row per sample and measure; non-finite values become null."""
    return unpivot_columns(
        samples_df,
        {name: finite_or_null(name) for name in MEASURES},
        ["sample_id", "target"],
        "measure",
    )


def load_labeled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the finite readings of labeled samples in long format (see :func:`unpivot_measures`)."""
    labeled_df = read_table(spark, data_dir, "lab_samples").filter(
        col("target").isin(*DIAGNOSES)
    )
    return unpivot_measures(labeled_df).filter("value IS NOT NULL")


def load_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(id, *MEASURES, label)`` for labeled and unlabeled samples whose measures are all finite."""
    samples_df = filter_complete_rows(
        read_table(spark, data_dir, "lab_samples"), MEASURES
    )
    return samples_df.withColumnsRenamed({"sample_id": "id", "target": "label"})
