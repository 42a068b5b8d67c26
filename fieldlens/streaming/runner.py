"""Run streaming queries with idempotent writes to an output store, so that micro-batches can be replayed safely."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, sha2
from pyspark.sql.types import StructType

from fieldlens.operators.cleaning import normalize_missing
from fieldlens.runtime import create_local_df, get_shuffle_partition_count
from fieldlens.sources.store import Store
from fieldlens.sources.tables import stream_table

# Limit the micro-batch size so that a backlog is committed incrementally and progress survives a restart.
BATCH_BYTES_PER_CORE = 32 << 20

# Duplicates can arrive arbitrarily late, so keys are never evicted. RocksDB keeps that state on disk, off the heap.
STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream with its declared schema, converting empty strings to null."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return normalize_missing(stream_table(spark, data_dir, table, batch_bytes))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key.

    Streaming deduplication has no partial aggregation and would send all duplicates of a key to one task, so
    duplicates within each Arrow batch are dropped before the shuffle.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(
            pc.index_in(keys, keys), pa.array(np.arange(len(keys), dtype=np.int32))
        )

    # Only the key is sent to Python. The result depends on the batch, so the optimizer must not move the filter.
    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream.filter(is_first_udf(key)).dropDuplicates([key])


def write_bucketed_keys(keys: DataFrame) -> DataFrame:
    """Write a single key column as a sorted, bucketed table, so that micro-batch joins do not reshuffle it."""
    spark, (key,), table = (
        keys.sparkSession,
        keys.columns,
        f"fieldlens_{uuid.uuid4().hex}",
    )
    n_buckets = get_shuffle_partition_count(spark)
    writer = (
        keys.distinct()
        .repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table, format="parquet", path=Store.open(spark, None).path("keys")
    )
    # Bucketing requires a catalog table. The scan retains the bucket spec, and dropping an external table keeps its files.
    bucketed_keys = spark.table(table)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
    return bucketed_keys


def find_unmatched_keys(batch: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Return the batch's distinct non-null keys that are missing from ``reference_keys``.

    ``reference_keys`` comes from :func:`write_bucketed_keys`. Deduplicating before the join avoids skew from hot keys.
    """
    return (
        batch.select(reference_keys.columns)
        .dropna()
        .distinct()
        .join(reference_keys, reference_keys.columns, "left_anti")
    )


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all input that has arrived since the last run to ``batch_handler``, one micro-batch at a time."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    with _start_lock, _state_store_config(store.spark):
        query = writer.start(checkpointLocation=store.path(f"checkpoints/{name}"))
    query.awaitTermination()


def append_batch(store: Store, name: str, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a table as its own partition, which is overwritten if the batch is replayed."""
    store.write(f"{name}/batch={batch_id}", rows)


def upsert(store: Store, name: str, rows: DataFrame, key: str) -> None:
    """Upsert rows by dynamic partition overwrite, with one partition per key hash. Intended for low-cardinality keys."""
    writer = rows.withColumn("key_hash", sha2(key, 256)).write.partitionBy("key_hash")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        store.path(name)
    )


def read_stream_output(store: Store, name: str, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if nothing has been written yet."""
    return (
        store.read(name, schema).select(schema.names)
        if store.exists(name)
        else create_local_df(store.spark, [], schema)
    )


@contextmanager
def _state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults while a query starts, without overriding session settings."""
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in STATE_STORE_CONFIG.items()
    }
    missing_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    try:
        for name in missing_keys:
            spark.conf.set(name, defaults[name])
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)
