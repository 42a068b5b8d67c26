"""Top-k, row numbering and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from fieldlens.operators.joins import join_lookup
from fieldlens.runtime import materialize, get_shuffle_partition_count

# Hash buckets per requested row, enough to make collisions among the top rows rare.
BUCKETS_PER_RANK = 32


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a 1-based ``rank`` prepended. Each task emits only its top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_distinct(
    df: DataFrame, score_column: str, key_column: str, k: int
) -> DataFrame:
    """Return the :func:`top_k` distinct rows, ordered by ``score_column`` descending and then ``key_column``.

    A scan of just those two columns first finds the maximum score in each hash bucket of keys. At least ``k`` distinct
    keys reach the ``k``-th highest maximum, so only rows at or above that threshold are shuffled for deduplication.
    """
    bucket_max_df = df.groupBy(
        pmod(xxhash64(key_column), lit(BUCKETS_PER_RANK * k))
    ).agg(F.max(score_column).alias("peak"))
    top_buckets = bucket_max_df.dropna().orderBy(desc("peak")).limit(k).collect()
    candidates_df = (
        df.filter(col(score_column) >= top_buckets[-1].peak)
        if len(top_buckets) == k
        else df
    )
    return top_k(
        candidates_df.distinct(), [desc_nulls_last(score_column), key_column], k
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive bigint row numbers within each ``by`` group. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the row counts of
    the preceding partitions, so only one count per partition and group is aggregated centrally.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": _slice_key(by), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy("_slice").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_size").over(
        _group_slice_window(by).orderBy("_slice._no")
    ) - col("_size")
    offsets_df = partition_stats_df.select(
        "_slice", (preceding_rows - col("_first") + start).alias("_shift")
    )
    return join_lookup(partitioned_df, offsets_df, "_slice", "inner").select(
        *df.columns, (col("_place") + col("_shift")).alias(output_column)
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the sum over preceding rows in the ``by`` group, and ``<column>_total``.

    ``order_by`` must have no ties and ``sum_columns`` no nulls; aggregate by value first. Cumulative sums are
    computed within range partitions, then offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", _slice_key(by))
    )
    partition_sums_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(c).alias(c) for c in sum_columns)
    )
    group_window = _group_slice_window(by)
    offsets_df = partition_sums_df.select(
        "_slice",
        *(
            (F.sum(c).over(group_window.orderBy("_slice._no")) - col(c)).alias(
                f"_{c}_offset"
            )
            for c in sum_columns
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_columns),
    )
    # One range partition per task. Hashing the partition ids would overload some tasks and leave others idle.
    joined_df = join_lookup(partitioned_df, offsets_df, "_slice", "inner").withColumn(
        "_no", col("_slice._no")
    )
    running_window = (
        Window.partitionBy("_no", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined_df.repartitionById(
        get_shuffle_partition_count(df.sparkSession), "_no"
    ).select(
        *df.columns,
        *(
            (col(f"_{c}_offset") + F.sum(c).over(running_window) - col(c)).alias(
                f"{c}_before"
            )
            for c in sum_columns
        ),
        *(f"{c}_total" for c in sum_columns),
    )


def _slice_key(by: Sequence[str]) -> Column:
    return struct(spark_partition_id().alias("_no"), *by)


def _group_slice_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(col("_slice")[name] for name in by))
