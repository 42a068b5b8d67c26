import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from fieldlens.operators.encoding import TargetEncoder
from fieldlens.plans.football.views import CATEGORICAL_COLUMNS, SCORE_COLUMNS
from fieldlens.streaming.football import stream_attendance_predictions
from tests.support import read_pandas, collect_sorted_rows


@pytest.fixture(scope="module")
def matches(medium_dir):
    return (
        read_pandas(medium_dir, "cup_matches")
        .drop_duplicates()
        .replace("", None)
        .set_index("match_id")
    )


def test_target_encoding_excludes_specified_folds(spark):
    df = spark.createDataFrame(
        [("a", 0, 10), ("a", 1, 20), ("a", 2, 60)], "kind string, fold int, y int"
    )
    encoder = TargetEncoder.fit(df, ["kind"], "y", folds=3)
    for excluded_folds, expected in (
        ([], [30, 30, 30]),
        ([col("fold")], [40, 35, 15]),
        ([0, 2], [20, 20, 20]),
    ):
        means = collect_sorted_rows(
            encoder.means(encoder.attach(df), excluded_folds), "fold", "kind_mean"
        )
        assert [mean for _, mean in means] == pytest.approx(expected)


def create_numbered_matches(spark, n_matches):
    """Create synthetic matches whose attendance equals their match ID."""
    columns = [
        *(f"string(id % 3) AS {name}" for name in CATEGORICAL_COLUMNS),
        *(f"int(id % 4) AS {name}" for name in SCORE_COLUMNS),
    ]
    return spark.range(n_matches).selectExpr(
        "string(id) AS match_id", *columns, "int(id) AS attendance"
    )
