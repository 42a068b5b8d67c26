"""Materialize intermediate tables in the cluster's shared storage.

Writing a table truncates its lineage, makes it survive executor loss and gives the planner its actual size. A join
therefore broadcasts it only if it is known to be small. Otherwise both sides are plain shuffles, which is the plan
shape that adaptive query execution needs to split skewed partitions.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fieldlens.sources.store import Store

# Broadcast up to this many ids (about 100 MB as a hash table) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

_conf_lock = threading.Lock()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back. The tables are deleted on exit."""
    step_ids = count()
    with Store.scratch(spark) as store:
        yield lambda df: _write_and_release_shuffle(store, f"step-{next(step_ids)}", df)


def materialize(df: DataFrame) -> DataFrame:
    """Write and read back a DataFrame that a returned result depends on. The files are deleted when the application exits."""
    store = Store.open(df.sparkSession, None)
    fs, path = store.locate(".")
    fs.deleteOnExit(path)
    return _write_and_release_shuffle(store, "result", df)


def broadcast_ids_if_small(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` from a materialized table, with a broadcast hint if it has at most ``MAX_BROADCAST_IDS`` rows."""
    ids = df.select("doc_id")
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _write_and_release_shuffle(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write a table and delete its shuffle files immediately, so that disk usage does not accumulate across steps."""
    conf = store.spark.conf
    # With concurrent writes, only the one that enabled the setting restores it.
    with _conf_lock:
        was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return store.write(name, df)
    finally:
        if was_disabled:
            with _conf_lock:
                conf.set(_SHUFFLE_CLEANUP_CONF, False)
