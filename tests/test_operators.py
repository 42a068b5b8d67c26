import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    current_date,
    desc,
    expr,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from fieldlens.operators import vectors
from fieldlens.operators.features import FeaturePreprocessor
from fieldlens.operators.joins import join_lookup
from fieldlens.operators.ordering import number_rows, add_running_totals, top_k_distinct
from fieldlens.operators.profiling import compute_histograms, measurement_scales
from fieldlens.operators.quantiles import compute_exact_quantiles, compute_medians
from fieldlens.runtime import (
    collect_bounded,
    materialize,
    get_checkpoint_dir,
    create_local_df,
    get_training_partition_count,
)
from fieldlens.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id"))
    return spark.range(0, 8000, numPartitions=8).select(key.cast("int").alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, at_scale, how):
    lookup_df = spark.range(0, 8000, 3).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, skewed, at_scale):
    lookup_df = spark.range(8000).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(join_lookup(skewed, lookup_df, "key")) < 0.3


def test_lookup_does_not_salt_uniformly_distributed_keys(spark, at_scale):
    df = spark.range(400_000).selectExpr("id % 200 AS key")
    assert "_salt" not in get_physical_plan(
        join_lookup(df, spark.range(200).toDF("key"), "key")
    )


def test_broadcast_check_measures_size_when_statistics_overestimate(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(100_000).filter("id % 10000 = 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(df, lookup_df, "id")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            join_lookup(df, lookup_df.withColumn("text", lit("x" * 5000)), "id")
        )


@pytest.mark.parametrize("n_scored", [0, 3, 400])
def test_top_k_distinct_ranks_duplicates_once(spark, at_scale, n_scored):
    scores = {key: key % 53 if key < n_scored else None for key in range(500)}
    top_keys = sorted(
        scores, key=lambda key: (scores[key] is None, -(scores[key] or 0), key)
    )[:10]
    df = create_local_df(
        spark,
        [*scores.items(), *[(top_keys[0], scores[top_keys[0]])] * 250],
        "key int, score int",
    )
    expected = [(rank, key, scores[key]) for rank, key in enumerate(top_keys, 1)]
    assert collect_sorted_rows(top_k_distinct(df, "score", "key", 10)) == expected


def test_training_partition_count_scales_with_bounded_partition_size():
    assert [
        get_training_partition_count(n) for n in (0, 10**6, 10**9, 10**11)
    ] == [2, 10, 512, 25_000]


def test_row_numbers_continue_across_partitions_and_restart_per_group(spark, at_scale):
    df = (
        spark.range(3000)
        .repartition(5)
        .withColumn("group", when(col("id") % 10 > 0, "large"))
    )
    numbered_df = number_rows(df, [desc("id")], "place", by=["group"])
    expected_df = df.withColumn(
        "place", expr("bigint(row_number() OVER (PARTITION BY group ORDER BY id DESC))")
    )
    assert_same_rows(numbered_df, expected_df)


def test_running_totals_continue_across_partitions(spark, at_scale):
    df = spark.range(500).repartition(3).withColumn("n", col("id") % 7)
    prefix_sums = [0, *accumulate(i % 7 for i in range(500))]
    expected = [(i, prefix_sums[i], prefix_sums[-1]) for i in range(500)]
    assert (
        collect_sorted_rows(
            add_running_totals(df, ["id"], ["n"]), "id", "n_before", "n_total"
        )
        == expected
    )


def test_quantiles_interpolate_across_ties_and_partitions(spark, at_scale):
    values = np.concatenate(
        [np.random.default_rng(1).normal(size=700).round(1), np.zeros(300)]
    )
    probabilities = {
        "low": 0.0,
        "some": 0.0137,
        "middle": 0.5,
        "most": 0.9991,
        "high": 1.0,
    }
    df = create_local_df(spark, [*zip(values), (None,)], "x double")
    assert list(
        compute_exact_quantiles(df, "x", probabilities).first()
    ) == pytest.approx(np.quantile(values, list(probabilities.values())))
    assert compute_medians(
        create_local_df(spark, [(2, None), (3, None)], "a int, b int"), ["a", "b"]
    ) == {"a": 2.5, "b": None}


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = spark.range(11).select(
        (col("id") / 10).cast("decimal(3,1)").alias("x"), lit(4).alias("constant")
    )
    assert collect_sorted_rows(compute_histograms(df, {"x": 10}), "bin", "n") == [
        *((i, 1) for i in range(1, 10)),
        (10, 2),
    ]
    assert collect_sorted_rows(compute_histograms(df, {"constant": 5})) == [
        ("constant", 1, 4.0, 4.0, 11)
    ]
    assert compute_histograms(df.limit(0), {"x": 10}).count() == 0


def test_measurement_scale_is_nominal_at_ten_distinct_values_including_empty_string(
    spark,
):
    def build_string_column(n_distinct: int):
        return when(
            col("id") > 0, repeat(lit("x"), (col("id") % n_distinct).cast("int"))
        )

    columns = {
        "nine": build_string_column(9),
        "ten": build_string_column(10),
        "flag": lit(True),
        "day": current_date(),
        "blob": lit(b"x"),
    }
    assert dict(
        collect_sorted_rows(
            measurement_scales(spark.range(100).withColumns(columns)),
            "column_name",
            "scale",
        )
    ) == {
        "id": "quantitative",
        "nine": "categorical",
        "ten": "nominal",
        "flag": "binary",
        "day": "quantitative",
        "blob": "undefined",
    }


def test_saved_preprocessor_transforms_training_and_unseen_rows_consistently(
    spark, store
):
    schema = "id int, size int, kind string, y double"
    train_df = create_local_df(
        spark, [(1, 1, "b", 1.0), (2, 4, "", None), (3, None, "a", 2.0)], schema
    )
    FeaturePreprocessor.fit(train_df, "id", "y").save(store)
    preprocessor = FeaturePreprocessor.load(store)
    z = math.sqrt(1.5)
    np.testing.assert_allclose(
        collect_sorted_rows(preprocessor.transform(train_df)),
        [(1, -z, 0, 1), (2, z, z, 1.5), (3, 0, -z, 2)],
    )
    unseen_df = create_local_df(spark, [(4, None, "new", None)], schema).drop("y")
    np.testing.assert_allclose(
        collect_sorted_rows(preprocessor.transform(unseen_df)), [(4, 0, -z)]
    )


def test_partial_sums_merge_in_stages(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FAN_IN", 3)
    df = spark.range(0, 10, numPartitions=14)
    total, count = vectors.sum_over_batches(
        df, lambda batch: [batch["id"].to_numpy().sum(), batch.num_rows]
    )
    assert (total, count) == (45, 10)


def test_checkpoints_and_default_output_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert Store.open(spark, None).root.startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_result_survives_loss_of_shuffle_files_and_cached_blocks(
    spark, skewed, at_scale
):
    numbered_df = number_rows(spark.range(8000).toDF("key"), [desc("key")], "place")
    result_df = join_lookup(skewed, numbered_df, "key", "inner")
    expected = collect_sorted_rows(result_df)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(result_df) == expected
    assert all(key + row_number == 8000 for key, row_number in expected)


def test_output_store_rejects_directory_with_unrelated_files(spark, tmp_path):
    Store.open(spark, str(tmp_path / "ours")).write("table", spark.range(1))
    assert Store.open(spark, str(tmp_path / "ours")).has("table")
    with pytest.raises(FileExistsError):
        Store.open(spark, str(tmp_path))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")
