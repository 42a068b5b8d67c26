"""Helpers for applying vectorized functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from fieldlens.llm.columns import named, text_or_empty

SLICE_BYTES = 1 << 19
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts and return the ``keep`` columns followed by those in ``output_ddl``.

    Null text is passed as an empty string, and malformed UTF-8 as replacement characters.
    """
    return map_column(
        docs, make_valid_utf8(text_or_empty()), batch_fn, output_ddl, keep
    )


def map_column(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like :func:`map_texts`, but for any input column. An output column replaces a ``keep`` column of the same name."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in map(str.lower, output_schema.names)
    ]
    input_df = df.select(
        *(named(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
        input_col.alias("source"),
    )
    result_schema = StructType(input_df.schema.fields[:-1] + output_schema.fields)
    field_names = result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, "source"):
                yield pa.record_batch(
                    [*batch_slice.columns[:-1], *batch_fn(batch_slice["source"])],
                    field_names,
                )

    return input_df.mapInArrow(process_batches, result_schema).toDF(
        *passthrough_cols, *output_schema.names
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent between the JVM and Python workers, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def iter_batch_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield consecutive row slices, each with about ``SLICE_BYTES`` of ``column`` (or its first field, for a struct)."""
    values = (
        batch[column].field(0)
        if pa.types.is_struct(batch[column].type)
        else batch[column]
    )
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
        yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, including the end offset of the last value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the raw bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(data.ravel())],
    )
    return large_array.cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every element of the run."""
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values)), axis=0
    )


class WorkerSingleton:
    """An object built lazily, once per Python worker, from size-bounded broadcast inputs and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *inputs: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"inputs": inputs})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["inputs"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast inputs. Only call this once nothing that depends on them can be recomputed."""
        self._shared.destroy()


class BoundedCache(dict):
    """A memoization cache for ``compute_fn`` that is cleared when an insert would exceed ``capacity`` entries."""

    def __init__(
        self, compute_fn: Callable[[Any], Any], capacity: int, max_key_length: int = 64
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Sequence) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
