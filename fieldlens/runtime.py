"""Execution utilities shared by all jobs: reliable checkpoints, bounded collects and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEED = 42
MAX_PARALLEL_ACTIONS = 12
MIN_TRAINING_ROWS = 100_000
MAX_TRAINING_ROWS = 4_000_000
TRAINING_PARTITIONS_SOFT_LIMIT = 512

T = TypeVar("T")

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fieldlens-"))
        return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffle_files(dataset: DataFrame | RDD) -> None:
    """Delete the shuffle files of an already collected or checkpointed dataset. Reusing it reruns the shuffles.

    Spark otherwise keeps these files until garbage collection, so disk usage would accumulate across a job's steps.
    """
    rdd = dataset.rdd if isinstance(dataset, DataFrame) else dataset
    # Traverse the full lineage first: Spark only cleans up dependencies that have already been visited.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Call :func:`materialize`, then delete the upstream shuffle files so that only the checkpoint stays on disk."""
    checkpointed_df = materialize(df)
    release_shuffle_files(df)
    return checkpointed_df


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context. Partitions lost with an executor are recomputed."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a small shuffle that feeds compute-heavy work and so must not be coalesced."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_training_partition_count(n_rows: int) -> int:
    """Return the partition count for training an MLlib model.

    Each partition sends all its statistics on every iteration, and for a deep forest these are larger than a small
    partition's data. Once ``TRAINING_PARTITIONS_SOFT_LIMIT`` is reached, partitions therefore grow to
    ``MAX_TRAINING_ROWS`` rows before more are added.
    """
    capped_count = min(
        math.ceil(n_rows / MIN_TRAINING_ROWS), TRAINING_PARTITIONS_SOFT_LIMIT
    )
    return max(capped_count, math.ceil(n_rows / MAX_TRAINING_ROWS), 2)


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer splits than cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, *keys)
    )


def materialize_repartitioned(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` with at least one partition per core, for data read by many compute-heavy passes.

    Shuffle files are deleted as in :func:`materialize_and_release_shuffles`.
    """
    checkpointed_df = materialize_and_release_shuffles(df)
    repartitioned_df = repartition_small_scan(checkpointed_df, key)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else materialize_and_release_shuffles(repartitioned_df)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of parameters or summary rows as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
