"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from fieldlens.runtime import SEED, materialize, get_shuffle_partition_count

# Any key outside the top 1000 by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this fraction of an average task's load are not salted.
HOT_KEY_LOAD_THRESHOLD = 0.25


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class LookupTable:
    """A table that is unique on ``keys``, with a flag for whether it is small enough to broadcast.

    ``narrow`` is a projection applied right after the join, so that later joins do not shuffle unneeded columns.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool
    narrow: Callable[[DataFrame], DataFrame] = lambda joined_df: joined_df

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> LookupTable:
        """Check ``df`` against the broadcast threshold. If plan statistics are inconclusive, materialize and measure it."""
        broadcast_threshold = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        is_small = (
            int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
            <= broadcast_threshold
        )
        if not is_small and broadcast_threshold >= 0:
            df = materialize(df)
            row_bytes = sum(
                (_estimate_value_bytes(field) for field in df.schema), lit(8)
            )
            is_small = (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_threshold
        return cls(df, list(keys), is_small)

    @classmethod
    def of_keys(cls, distinct_keys_df: DataFrame, flag_col: str) -> LookupTable:
        """Build a lookup that sets ``flag_col`` to true on matched rows and leaves it null on unmatched rows."""
        return cls.of(
            distinct_keys_df.withColumn(flag_col, lit(True)), *distinct_keys_df.columns
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    A lookup table within the broadcast threshold is broadcast. Otherwise hot keys are salted across all tasks,
    and only their lookup rows are replicated. Detecting hot keys takes an extra scan of the keys of ``df``,
    so call this before expensive transformations. ``how`` is inner, left, left_semi or left_anti.
    """
    return join_lookups(df, [LookupTable.of(lookup_df, on)], how)


def join_lookups(
    df: DataFrame, lookups: Sequence[LookupTable], how: str = "left"
) -> DataFrame:
    """Join several tables as in :func:`join_lookup`, detecting hot keys for all large ones in one pass over ``df``."""
    joined_df = df
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    for lookup in lookups:
        if lookup.is_small:
            joined_df = lookup.narrow(
                joined_df.join(broadcast(lookup.rows), lookup.keys, how)
            )

    key_hashes = [
        xxhash64(*(col(key).cast(df.schema[key].dataType) for key in lookup.keys))
        for lookup in large_lookups
    ]
    hot_key_hashes = _find_hot_key_hashes(df, key_hashes) if large_lookups else []
    for lookup, key_hash in zip(large_lookups, key_hashes, strict=True):
        if hot_key_hashes:
            joined_df = _salted_join(
                joined_df, lookup, key_hash.isin(hot_key_hashes), how
            )
        else:
            joined_df = joined_df.join(lookup.rows, lookup.keys, how)
        joined_df = lookup.narrow(joined_df)
    return joined_df


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_cols), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_values(
    df: DataFrame, key: str, value_col: str, order_by: str
) -> DataFrame:
    """Return ``value_col`` from the row with the highest ``order_by`` per non-null key, even if that value is null."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(max_by(value_col, order_by).alias(value_col))
    )


def _salted_join(
    df: DataFrame, lookup: LookupTable, is_hot_key: Column, how: str
) -> DataFrame:
    n_salts = when(is_hot_key, get_shuffle_partition_count(df.sparkSession)).otherwise(
        1
    )
    # Salt by input partition ID: it spreads out identical rows and is deterministic across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_df = lookup.rows.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*lookup.keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(df: DataFrame, key_hashes: Sequence[Column]) -> list[int]:
    counts_df = (
        df.sample(HOT_KEY_SAMPLE_FRACTION, SEED)
        .select(explode(array(*key_hashes)).alias("key"))
        .groupBy("key")
        .count()
    )
    top_key_counts = dict(
        counts_df.filter("count >= 10")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS * len(key_hashes))
        .collect()
    )
    # Summing only the frequent keys underestimates the task load, which errs on the side of salting.
    rows_per_task = (
        sum(top_key_counts.values())
        / len(key_hashes)
        / get_shuffle_partition_count(df.sparkSession)
    )
    return [
        key
        for key, count in top_key_counts.items()
        if count >= HOT_KEY_LOAD_THRESHOLD * rows_per_task
    ]


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, AtomicType):
        payload_bytes = lit(0)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * array_size(value)
    else:
        payload_bytes = octet_length(to_json(value))
    return 8 + coalesce(payload_bytes, lit(0)).cast("bigint")
