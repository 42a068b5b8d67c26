"""Matrix operations on a ``vector`` column of equal-length double arrays, processed in Arrow batches."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from fieldlens.operators.joins import LookupTable, join_lookups
from fieldlens.runtime import SEED, materialize_repartitioned

# Number of partial sums merged per task at each level of the tree aggregation.
FAN_IN = 16
# Small enough that a matrix of this many rows by a few hundred landmarks fits in the CPU cache.
CHUNK_ROWS = 1024

Sums = list[np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
Sliceable = TypeVar("Sliceable", np.ndarray, pa.Array, pa.RecordBatch)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. The first axis indexes rows; other axes become nested lists."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.reshape(-1, *values.shape[2:]))
    )


def map_vectors(
    vector: Column | str, func: Callable[[np.ndarray], np.ndarray], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a matrix of vectors and returns one result per row."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_arrow(
            np.concatenate([func(to_matrix(chunk)) for chunk in iter_chunks(batch)])
        )

    return arrow_udf(apply, result_type)(vector)


def iter_chunks(rows: Sliceable, size: int = CHUNK_ROWS) -> Iterator[Sliceable]:
    """Yield consecutive non-empty slices of an array or record batch."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices with one matrix product."""
    left_terms = np.column_stack([-2 * left, np.vecdot(left, left), np.ones(len(left))])
    right_terms = np.column_stack([right, np.ones(len(right)), np.vecdot(right, right)])
    distances = left_terms @ right_terms.T
    # Rounding can leave the distance between equal vectors slightly negative.
    return np.abs(distances, out=distances)


def squared_norm(vector: Column | str) -> Column:
    """Return the sum of a vector's squared elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return squared_norm(zip_with(left, right, lambda a, b: a - b))


def fingerprint() -> dict[str, Column]:
    """Return two hash columns that identify a vector. They are much cheaper sort and join keys than the array."""
    return {f"_print_{salt}": xxhash64(lit(salt), "vector") for salt in range(2)}


def join_by_vector(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results``, computed once per distinct ``vector``, back to every row with that vector."""
    rows, results = (
        df.withColumns(fingerprint()).drop("vector") for df in (rows, results)
    )
    return join_lookups(rows, [LookupTable.of(results, *fingerprint())]).drop(
        *fingerprint()
    )


def sum_over_batches(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], Sums], add: MergeFn = np.add
) -> Sums:
    """Tree-aggregate in one pass: ``summarize`` maps each batch to bounded-size arrays, and ``add`` merges them."""
    partials = df.mapInArrow(partial(_sum_partition, summarize, add), "sums binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        merge = partial(_sum_partition, partial(_sum_partials, add), add)
        partials = partials.repartition(n_partitions).mapInArrow(merge, "sums binary")
    return _merge_sums((pickle.loads(row.sums) for row in partials.collect()), add)


def seeded_uniform(key: Column | str, seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on ``key`` and ``seed``."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), lit("draw"), key), 12) + 0.5
    ) / float(2**52)


def sample_vectors(
    df: DataFrame, n_rows: int, size: int, seed: int, boost: Column | float = 0.0
) -> np.ndarray:
    """Sample at most ``size`` of the ``n_rows`` vectors, deterministically by ``id`` and with weight ``1 + boost``."""
    candidates = df.select(
        "vector", (-log(seeded_uniform("id", seed)) / (1 + boost)).alias("arrival")
    )
    if n_rows > 8 * size:
        # Several times `size` rows are expected below this threshold, so drop the rest before they leave their tasks.
        candidates = candidates.filter(col("arrival") < 4 * size / n_rows)
    return to_matrix(candidates.orderBy("arrival").limit(size).toArrow()["vector"])


@dataclass(frozen=True)
class DistinctVectors:
    """A table's distinct vectors as ``(id, vector, weight)``, with the lowest id and the row count of each.

    Deduplicating means that a frequent vector is processed once per pass rather than once per row.
    """

    frame: DataFrame
    n_distinct: int
    n_rows: int
    dimension: int

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str] = ()) -> DistinctVectors:
        """Deduplicate ``(id, vector)`` rows on ``vector`` and the ``by`` columns."""
        deduplicated = df.groupBy("vector", *by).agg(
            F.min("id").alias("id"), count("*").alias("weight")
        )
        frame = materialize_repartitioned(deduplicated, "id")
        n_distinct, n_rows, dimension = frame.agg(
            count("*"), F.sum("weight"), F.max(F.size("vector"))
        ).first()
        return cls(frame, n_distinct, n_rows or 0, dimension or 0)

    def landmarks(self, size: int, seed: int = SEED) -> np.ndarray:
        """Sample at most ``size`` landmarks from the z-scored vectors, favouring frequent vectors and outliers."""
        boost = (
            col("weight") * (self.n_distinct / self.n_rows)
            + squared_norm("vector") / self.dimension
        )
        return sample_vectors(self.frame, self.n_distinct, size, seed, boost)


def _merge_sums(parts: Iterable[Sums], add: MergeFn) -> Sums:
    total: Sums = []
    for part in parts:
        total = [add(a, b) for a, b in zip(total, part, strict=True)] if total else part
    return total


def _sum_partials(add: MergeFn, batch: pa.RecordBatch) -> Sums:
    return _merge_sums((pickle.loads(part.as_py()) for part in batch["sums"]), add)


def _sum_partition(
    summarize: Callable[[pa.RecordBatch], Sums],
    add: MergeFn,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = _merge_sums(
        (summarize(chunk) for batch in batches for chunk in iter_chunks(batch)), add
    )
    if total:
        yield pa.record_batch({"sums": [pickle.dumps(total)]})
