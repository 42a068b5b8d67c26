"""Column profiling for any table: shape, missing values, moments, quantiles, modes and histograms."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fieldlens.functions.values import exact_mean, finite_or_null
from fieldlens.operators.cleaning import normalize_missing
from fieldlens.operators.joins import union_all
from fieldlens.operators.ordering import number_rows, add_running_totals
from fieldlens.operators.quantiles import quantile_from_runs
from fieldlens.operators.shaping import (
    create_names_df,
    get_numeric_columns,
    unpivot_columns,
    get_string_columns,
)
from fieldlens.runtime import get_shuffle_partition_count

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
PROFILE_QUANTILES = {"q10": 0.1, **QUARTILES, "q90": 0.9}
# String columns with fewer distinct values than this are classified as categorical.
CATEGORY_LIMIT = 10
# A theta sketch with 2^14 entries is exact up to that cardinality and has a 0.8% standard error above it.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, labelled with ``table_name``."""
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def missing_values(df: DataFrame) -> DataFrame:
    """Count the null, NaN or empty values in each column."""
    return _aggregate_per_column(normalize_missing(df), count, "n_present").selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "try_divide(100 * n_missing, n_rows) AS missing_pct",
    )


def numeric_profile(
    df: DataFrame, shares: Mapping[str, float] = PROFILE_QUANTILES
) -> DataFrame:
    """Compute the moments and exact quantiles of the finite values in each numeric column.

    ``df`` is scanned once to count the rows per distinct value. All statistics are derived from those counts.
    """
    columns = get_numeric_columns(df)
    value = col("value")
    n = col("n")
    long_df = unpivot_columns(df, {name: col(name).cast("double") for name in columns})
    counts_df = (
        long_df.withColumn("value", finite_or_null("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"), count(value).alias("n"))
    )
    runs_df = add_running_totals(
        counts_df.withColumn("mass", zeroifnull(n * value)),
        ["value"],
        ["n", "mass"],
        ["column_name"],
    )

    # Use a constant column's value as its mean; dividing the sum by the count could introduce rounding error.
    mean = when(n == col("n_total"), value).when(
        n > 0, col("mass_total") / col("n_total")
    )
    variance = when(
        F.sum(n) > 1, try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    )
    profile_df = runs_df.groupBy("column_name").agg(
        F.sum(n).alias("n"),
        expr("sum(n_rows - n) / sum(n_rows) AS missing_share"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean"),
        variance.alias("variance"),
        sqrt(variance).alias("std_dev"),
        *(
            quantile_from_runs("value", probability).alias(label)
            for label, probability in shares.items()
        ),
    )
    return (
        create_names_df(df.sparkSession, "column_name", columns)
        .join(profile_df, "column_name", "left")
        .fillna(0, ["n"])
    )


def approximate_numeric_profile(
    df: DataFrame, shares: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Approximate :func:`numeric_profile` without shuffling the values. Quantile rank error is at most 0.01%."""
    quantiles = percentile_approx("value", list(shares.values()), QUANTILE_ACCURACY)
    aggregations = {
        "n": count("value"),
        "missing_share": try_divide(count_if(isnull("value")), count("*")),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean": avg("value"),
        "variance": var_samp("value"),
        "std_dev": sqrt(var_samp("value")),
        **{label: get(quantiles, index) for index, label in enumerate(shares)},
    }
    value_exprs = {name: finite_or_null(name) for name in get_numeric_columns(df)}
    return _sketch_per_column(df, value_exprs, aggregations).fillna(0, ["n"])


def text_profile(df: DataFrame) -> DataFrame:
    """Compute each string column's missing rate, exact distinct count and mode (the smallest value on a tie)."""
    columns = get_string_columns(df)
    long_df = unpivot_columns(
        normalize_missing(df), {name: col(name) for name in columns}
    )
    value, n = col("value"), col("count")
    mode = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    profile_df = (
        long_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            (F.sum(when(value.isNull(), n).otherwise(0)) / F.sum(n)).alias(
                "missing_share"
            ),
            count(value).alias("n_distinct"),
            mode["value"].alias("mode_value"),
            (-mode["rarity"]).alias("mode_count"),
        )
    )
    all_columns_df = create_names_df(df.sparkSession, "column_name", columns).join(
        profile_df, "column_name", "left"
    )
    return all_columns_df.fillna(0, ["n_distinct", "mode_count"])


def approximate_text_profile(df: DataFrame) -> DataFrame:
    """Compute each string column's non-missing count and a distinct count estimate that is independent of row order."""
    aggregations = {
        "n_values": count("value"),
        "approx_distinct": _estimate_distinct_count("value", SKETCH_BITS),
    }
    value_exprs = {name: col(name) for name in get_string_columns(df)}
    return _sketch_per_column(normalize_missing(df), value_exprs, aggregations).fillna(
        0
    )


def measurement_scales(df: DataFrame) -> DataFrame:
    """Return each column's scale (quantitative, binary, categorical, nominal or undefined) and the table's row count."""

    def infer_scale(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            # A 16-entry sketch is exact around CATEGORY_LIMIT and avoids shuffling the values.
            return when(
                _estimate_distinct_count(name, 4) < CATEGORY_LIMIT, "categorical"
            ).otherwise("nominal")
        if isinstance(
            data_type, NumericType | DateType | TimestampType | TimestampNTZType
        ):
            return lit("quantitative")
        return lit("binary" if isinstance(data_type, BooleanType) else "undefined")

    return _aggregate_per_column(df, infer_scale, "scale")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` and relative frequency ``share`` of each non-null value."""
    counts_df = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    return counts_df.withColumn(
        "share", col("n") / counts_df.select(F.sum("n")).scalar()
    )


def compute_group_statistics(
    df: DataFrame, dimensions: Sequence[str], value_column: str
) -> DataFrame:
    """Compute count, mean and sample standard deviation per category of each dimension, ranked by descending mean."""
    long_df = unpivot_columns(
        df.withColumn("_amount", col(value_column)),
        {d: col(d) for d in dimensions},
        ["_amount"],
        "dimension",
    )
    data_type = df.schema[value_column].dataType
    amount = col("_amount")
    mean = (
        avg(amount)
        if isinstance(data_type, DoubleType | FloatType)
        else exact_mean(amount, getattr(data_type, "scale", 0))
    )
    stats_df = (
        long_df.dropna()
        .groupBy("dimension", col("value").alias("category"))
        .agg(
            count("*").alias("n"),
            mean.cast("double").alias("mean"),
            stddev_samp(amount).alias("std_dev"),
        )
    )
    return number_rows(stats_df, [desc("mean"), "category"], "rank", by=["dimension"])


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over the range of each column in ``bins``, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A constant column has one bin. Unless
    any column is floating-point, binning uses exact arithmetic, so rounding cannot move a value into an adjacent bin.
    """
    long_df = unpivot_columns(df, _cast_to_common_type(df, list(bins))).filter(
        col("value").isNotNull()
    )
    value = col("value")
    low = col("low")
    high = col("high")
    n_bins = col("n_bins")
    requested_bins = create_map(*(lit(part) for item in bins.items() for part in item))[
        col("column_name")
    ]
    ranges_df = long_df.groupBy("column_name").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    ranges_df = ranges_df.withColumn(
        "n_bins", when(low < high, requested_bins).otherwise(1)
    )

    position = (value - low).cast("double") * n_bins / (high - low).cast("double")
    bin_index = floor(position)
    if isinstance(long_df.schema["value"].dataType, DecimalType):
        # Decimal division is slow, so use it only for values on or very close to a bin edge.
        exact_index = expr("((value - low) * n_bins) div (high - low)")
        bin_index = when(
            F.abs(position - rint(position)) < 1e-6, exact_index
        ).otherwise(bin_index)
    bin_number = (
        when(value < high, least(bin_index + 1, n_bins)).otherwise(n_bins).cast("int")
    )
    # Safe to broadcast: one row per column, regardless of table size.
    counts_df = (
        long_df.join(broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_number.alias("bin"))
        .count()
    )

    def bin_edge(edge_index: Column) -> Column:
        interior_edge = (
            low.cast("double") + (high - low).cast("double") * edge_index / n_bins
        )
        return when(edge_index < n_bins, interior_edge).otherwise(high.cast("double"))

    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(1), n_bins)))
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        bin_edge(col("bin") - 1).alias("lower_edge"),
        bin_edge(col("bin")).alias("upper_edge"),
        coalesce("count", lit(0)).alias("n"),
    )


def _cast_to_common_type(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    data_types = [df.schema[name].dataType for name in columns]
    if any(isinstance(data_type, DoubleType | FloatType) for data_type in data_types):
        return {name: finite_or_null(name) for name in columns}
    scale = max(getattr(data_type, "scale", 0) for data_type in data_types)
    precision = min(max(map(_count_integer_digits, data_types)) + scale, 38)
    return {name: col(name).cast(DecimalType(precision, scale)) for name in columns}


def _count_integer_digits(kind: NumericType) -> int:
    if isinstance(kind, DecimalType):
        return kind.precision - kind.scale
    return 19 if isinstance(kind, LongType) else 10


def _aggregate_per_column(
    df: DataFrame, agg_fn: Callable[[str], Column], output_column: str
) -> DataFrame:
    """Aggregate all columns in one pass and return a ``(column_name, <output_column>, n_rows)`` row for each."""
    totals_df = df.agg(
        array(*map(agg_fn, df.columns)).alias("measures"), count("*").alias("n_rows")
    )
    results_by_column = map_from_arrays(lit(df.columns), "measures")
    return totals_df.select(
        explode(results_by_column).alias("column_name", output_column), "n_rows"
    )


def _sketch_per_column(
    df: DataFrame, value_exprs: Mapping[str, Column], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Run aggregations with large partial buffers. Coalescing limits their number, and each column is merged separately."""
    spark = df.sparkSession
    grouped = unpivot_columns(
        df.coalesce(get_shuffle_partition_count(spark)), value_exprs
    ).groupBy("column_name")
    aggregated_df = grouped.agg(
        *(agg_expr.alias(label) for label, agg_expr in aggregations.items())
    )
    return create_names_df(spark, "column_name", value_exprs).join(
        aggregated_df, "column_name", "left"
    )


def _estimate_distinct_count(column: str, lg_nom_entries: int) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_estimate(theta_sketch_agg(hashed, lg_nom_entries))
