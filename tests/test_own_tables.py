import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from fieldlens.plans.datasets import any_table
from fieldlens.plans.datasets.importing import import_table
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def cars():
    rng = np.random.default_rng(6)
    weight = rng.normal(1500, 200, 300)
    origin = rng.choice(["north", "south", "west"], 300)
    fuel_consumption = weight / 200 + (origin == "west") + rng.normal(0, 0.2, 300)
    return pd.DataFrame(
        {
            "Id": range(300),
            "Kerb weight": weight,
            "Origin": origin,
            "Value": fuel_consumption,
        }
    )


@pytest.fixture(scope="module")
def cars_dir(spark, cars, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("cars")
    cars.assign(Thirsty=(cars.Value > 8).astype(int)).to_csv(
        data_dir / "cars.csv", index=False
    )
    import_table(spark, str(data_dir), "cars", str(data_dir / "cars.csv"))
    return str(data_dir)


def test_import_applies_known_schema_and_preserves_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "CITY;NAME;COUNTRY;CAPACITY\nAlby;Zed;;100.0\nCove;Bowl;X;n/a\n", "utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        "CITY;NAME;COUNTRY;CAPACITY\n" + "Берг;Арена;Y;7\n" * 9, "utf-8"
    )
    stadiums_df = import_table(
        spark, str(tmp_path), "stadiums", str(tmp_path / "*.csv"), ";"
    )
    assert collect_sorted_rows(stadiums_df)[:3] == [
        (1, "Zed", "Alby", None, 100),
        (2, "Bowl", "Cove", "X", None),
        (3, "Арена", "Берг", "Y", 7),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        import_table(spark, str(tmp_path), "stadiums", str(tmp_path / "a.csv"), ";")
    with pytest.raises(ValueError, match="lack the columns"):
        import_table(spark, str(tmp_path), "teams", str(tmp_path / "a.csv"), ";")


def test_statistics_match_reference_values(spark, cars, cars_dir):
    medians = dict(
        collect_sorted_rows(
            any_table.profile_numbers(spark, cars_dir, "cars"), "column_name", "median"
        )
    )
    assert medians["kerb_weight"] == pytest.approx(cars["Kerb weight"].median())

    result = any_table.compare_groups(
        spark, cars_dir, "cars", "value", "origin", "north", "west"
    ).first()
    t, _, _ = brute_force.welch_t_test(
        cars.Value[cars.Origin == "north"], cars.Value[cars.Origin == "west"]
    )
    assert (result.test_name, result.statistic) == ("welch", pytest.approx(t))

    correlations = dict(
        collect_sorted_rows(
            any_table.correlate_with(spark, cars_dir, "cars", "value"), "feature", "r"
        )
    )
    assert correlations["origin"] == pytest.approx(
        cars.Value.corr(cars.Origin.astype("category").cat.codes)
    )


def test_model_comparisons(spark, cars_dir):
    regressor_metrics = any_table.compare_regressors_for(
        spark, cars_dir, "cars", "value"
    ).toPandas()
    assert len(regressor_metrics) == 5 and regressor_metrics.r2.min() > 0.85
    classifier_metrics = any_table.compare_classifiers_for(
        spark, cars_dir, "cars", "thirsty", key="id"
    ).toPandas()
    assert len(classifier_metrics) == 3 and classifier_metrics.accuracy.min() > 0.9


def test_saved_best_model_scores_table(spark, cars, cars_dir, store):
    any_table.compare_regressors_for(
        spark, cars_dir, "cars", "value", out_dir=store.root
    )
    predictions_pdf = (
        any_table.predict_for(spark, cars_dir, "cars", store.root)
        .toPandas()
        .sort_values("line_no")
    )
    assert np.abs(predictions_pdf.predicted.to_numpy() - cars.Value).mean() < 0.3
