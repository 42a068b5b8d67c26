"""Exact k-nearest-neighbour join that avoids a cross join of queries and candidates.

The vector space is partitioned into cells with roughly equal candidate counts. The first pass finds each query's
k-th distance within its own cell, an upper bound on the distance to its true neighbours. The second pass replicates
the query only to the cells within that radius, once per group of adjacent cells. Both passes are equi-joins on blocks
of bounded size, and skewed cells are split across multiple tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    lit,
    nanvl,
    row_number,
    size,
    sqrt,
    try_divide,
    zip_with,
)
from pyspark.sql.types import StructType

from fieldlens.functions.values import is_finite
from fieldlens.operators.cells import (
    CellIndex,
    ConePartitioner,
    KdTreePartitioner,
    join_cells,
    iter_cell_matches,
    choose_cell_size,
)
from fieldlens.operators.vectors import (
    to_matrix,
    fingerprint,
    iter_chunks,
    squared_distances,
    squared_norm,
)
from fieldlens.runtime import SEED, materialize, run_concurrently, create_local_df

# Small cells prune best. In high dimensions pruning is ineffective, and large cells reduce query replication.
CELL_ROWS = 1024
WIDE_CELL_ROWS = 8192
HIGH_DIMENSION_THRESHOLD = 24
MIN_CELL_ROWS = 256
# Maximum number of queries serialized into the task closure of a brute-force scan.
MAX_SCAN_QUERIES = 16_384
# Decimal places used to compare and report cosine similarities. Further digits change when a vector is rescaled.
COSINE_DECIMALS = 12

_CHUNK_ROWS, _RANKED_AT_ONCE = 256, 8192
# Relative error tolerance for distances from a matrix product; shortlisted pairs have their distances recomputed.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Metric:
    """Distance metric for shortlisted pairs. Filtering and ranking use the same value, so rounding never breaks a tie.

    If ``deviations`` is set, both sides also need a ``raw`` column with the values before standardization. These are
    subtracted before scaling, so equal differences stay equal. ``is_angular`` is for unit vectors.
    """

    deviations: Sequence[float] | None = None
    is_angular: bool = False

    @property
    def column(self) -> str:
        """Name of the input column for :meth:`distances`."""
        return "vector" if self.deviations is None else "raw"

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Euclidean distances between corresponding rows of ``left`` and ``right``."""
        squared = np.square(
            (left - right) / (1.0 if self.deviations is None else self.deviations)
        ).sum(axis=1)
        return np.sqrt(
            2 * np.round(squared / 2, COSINE_DECIMALS) if self.is_angular else squared
        )


EUCLIDEAN = Metric()
ANGULAR = Metric(is_angular=True)


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    reach: float = 1.0,
    metric: Metric = EUCLIDEAN,
) -> DataFrame:
    """Find the ``k`` nearest candidates to each query by Euclidean distance, breaking ties by lowest id.

    Both inputs need a unique ``id`` and a finite ``vector``. Returns ``(id, rank, neighbor_id, distance)`` and the
    remaining candidate columns. ``exclude_self`` drops self-matches. A ``reach`` below 1 makes the search
    approximate: only cells within that fraction of the radius are searched.
    """
    search_k = k + exclude_self
    query_columns = list(dict.fromkeys(["id", "vector", metric.column]))
    # Among duplicate vectors, only the lowest ids can reach the top k. Spark also applies this limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy(*fingerprint().values()).orderBy("id")
    )
    pruned_df = materialize(
        candidates.withColumn("_copy", duplicate_rank)
        .filter(col("_copy") <= search_k)
        .drop("_copy")
    )
    queries, schema = queries.select(query_columns), _build_pair_schema(
        queries, pruned_df
    )
    n_rows, dimension = pruned_df.agg(count("*"), F.max(size("vector"))).first()
    if not n_rows:
        return _rank_neighbors(
            create_local_df(pruned_df.sparkSession, [], schema), k, exclude_self
        )

    max_cell_rows = (
        WIDE_CELL_ROWS if dimension >= HIGH_DIMENSION_THRESHOLD else CELL_ROWS
    )
    cell_rows = max(
        choose_cell_size(n_rows, MIN_CELL_ROWS, max_cell_rows), 8 * search_k
    )
    cell_index = CellIndex.fit(
        pruned_df,
        n_rows,
        dimension,
        cell_rows,
        SEED,
        ConePartitioner if metric.is_angular else KdTreePartitioner,
    )
    unbounded_df = queries.withColumn("radius", lit(math.inf))
    split_rows = 2 * cell_rows
    blocks_df, query_cells_df = run_concurrently(
        pruned_df.sparkSession,
        [partial(cell_index.place, df) for df in (pruned_df, unbounded_df)],
    )
    if cell_index.is_single:
        pairs_df = join_cells(
            query_cells_df,
            blocks_df,
            partial(_nearest_in_block, search_k, metric),
            schema,
            split_rows,
        )
    else:
        bounded_df = join_cells(
            query_cells_df,
            blocks_df,
            partial(_bound_radius, search_k),
            unbounded_df.schema.toNullable(),
            split_rows,
        )
        probes_df = bounded_df.withColumn(
            "reach", nanvl(reach * col("radius"), col("radius"))
        )
        search_fn = partial(_nearest_in_cell_group, search_k, metric)
        pairs_df = cell_index.join_within_reach(
            probes_df, blocks_df, search_fn, schema, (cell_rows, dimension)
        )
    return _rank_neighbors(pairs_df, k, exclude_self)


def find_cosine_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dimension: int,
    method: str = "cells",
) -> DataFrame:
    """Return ``(id, rank, neighbor_id, cosine)`` for each query's ``k`` most similar vectors, excluding itself.

    Ties are broken by lowest id. A query without a valid vector (``dimension`` finite elements, not all zero) gets one
    row with rank 0. Both methods are exact. 'scan' ships the queries to every task for a single pass over the
    candidates, and raises above ``MAX_SCAN_QUERIES``. 'cells' accepts any number of queries and prunes distant
    clusters. Unclustered high-dimensional data cannot be pruned, so its shuffle and compute costs become quadratic.
    """
    unit_queries, unit_candidates = (
        normalize_vectors(df, dimension) for df in (queries, candidates)
    )
    valid_queries, valid_candidates = (
        df.filter("is_usable").drop("is_usable")
        for df in (unit_queries, unit_candidates)
    )
    if method == "scan":
        neighbors_df = _rank_neighbors(
            _brute_force_search(valid_queries, valid_candidates, k + 1, ANGULAR),
            k,
            exclude_self=True,
        )
    elif method == "cells":
        neighbors_df = find_nearest_neighbors(
            valid_queries, valid_candidates, k, exclude_self=True, metric=ANGULAR
        )
    else:
        raise ValueError(f"method must be 'scan' or 'cells', not {method!r}")
    cosine = F.round(1 - col("distance") ** 2 / 2, COSINE_DECIMALS).alias("cosine")
    invalid_queries = unit_queries.filter("NOT is_usable").select(
        "id", lit(0).alias("rank")
    )
    return neighbors_df.select("id", "rank", "neighbor_id", cosine).unionByName(
        invalid_queries, allowMissingColumns=True
    )


def normalize_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """L2-normalize the vectors, so that a smaller distance means a higher cosine similarity."""
    cast_df = df.select("id", col("vector").cast("array<double>").alias("vector"))
    with_norm_df = cast_df.withColumn("length", sqrt(squared_norm("vector")))
    norm = col("length")
    is_usable = (
        (size("vector") == dimension) & is_finite("length") & (norm > 0)
    ).eqNullSafe(True)
    # If referenced inside a lambda, the norm would be inlined and recomputed for every element.
    unit_vector = zip_with("vector", array_repeat(norm, dimension), try_divide)
    return with_norm_df.select(
        "id", unit_vector.alias("vector"), is_usable.alias("is_usable")
    )


def _build_pair_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    id_schema = (
        StructType()
        .add("id", queries.schema["id"].dataType)
        .add("neighbor_id", candidates.schema["id"].dataType)
    )
    return StructType(
        [
            *id_schema.add("distance", "double"),
            *candidates.drop("id", "vector", "raw").schema,
        ]
    ).toNullable()


def _rank_neighbors(pairs_df: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    filtered_df = pairs_df.filter("id != neighbor_id") if exclude_self else pairs_df
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    return filtered_df.select("id", rank.alias("rank"), *pairs_df.columns[1:]).filter(
        col("rank") <= k
    )


def _brute_force_search(
    queries_df: DataFrame, candidates: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Return a superset of each query's ``k`` nearest pairs from one scan of the candidates. For small query sets."""
    collected = queries_df.limit(MAX_SCAN_QUERIES + 1).toArrow()
    schema = _build_pair_schema(queries_df, candidates)
    if len(collected) > MAX_SCAN_QUERIES:
        raise ValueError(
            f"a scan takes at most {MAX_SCAN_QUERIES} queries; search by cells instead"
        )
    queries = collected.append_column(
        "radius", pa.array(np.full(len(collected), np.inf))
    )
    output_columns = schema.names

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_block(k, metric, queries, pa.table(batch)).select(
                output_columns
            ).to_batches()

    return candidates.mapInArrow(search_batches, schema)


def _bound_radius(k: int, queries: pa.Table, block: pa.Table) -> pa.Table:
    if block.num_rows < k:
        return queries
    query_vectors = to_matrix(queries["vector"])
    block_vectors = to_matrix(block["vector"])
    bounds = [
        _kth_distance_bound(squared_distances(chunk, block_vectors), chunk, k)
        for chunk in iter_chunks(query_vectors, _CHUNK_ROWS)
    ]
    return queries.drop_columns("radius").append_column(
        "radius", pa.array(np.sqrt(np.concatenate(bounds)))
    )


def _nearest_in_block(
    k: int, metric: Metric, queries: pa.Table, block: pa.Table
) -> pa.Table:
    return _nearest_in_matched_cells(
        k,
        metric,
        queries,
        block.sort_by("id"),
        [(np.arange(len(queries)), np.arange(len(block)))],
    )


def _nearest_in_cell_group(
    k: int, metric: Metric, queries: pa.Table, block: pa.Table
) -> pa.Table:
    block, chunks = block.sort_by("id"), list(
        iter_chunks(queries, _RANKED_AT_ONCE)
    ) or [queries]
    return pa.concat_tables(
        _nearest_in_matched_cells(
            k, metric, chunk, block, iter_cell_matches(chunk, block)
        )
        for chunk in chunks
    )


def _nearest_in_matched_cells(
    k: int,
    metric: Metric,
    queries: pa.Table,
    block: pa.Table,
    cell_matches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Find each query's ``k`` nearest in a block sorted by id. ``cell_matches`` yields the row indices to compare."""
    partial_results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]

    def select_top_k(
        rows: np.ndarray, columns: np.ndarray, distances: np.ndarray
    ) -> list[np.ndarray]:
        order = np.lexsort((columns, distances, rows))
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
        return [values[order[in_top_k]] for values in (rows, columns, distances)]

    if block.num_rows and queries.num_rows:
        query_vectors = to_matrix(queries["vector"])
        block_vectors = to_matrix(block["vector"])
        radius = queries["radius"].to_numpy()
        query_values = to_matrix(queries[metric.column])
        block_values = to_matrix(block[metric.column])
        for query_indices, block_indices in cell_matches:
            for chunk in iter_chunks(query_indices, _CHUNK_ROWS):
                rows, columns = _shortlist_candidates(
                    query_vectors[chunk], radius[chunk], block_vectors[block_indices], k
                )
                rows, columns = chunk[rows], block_indices[columns]
                partial_results.append(
                    select_top_k(
                        rows,
                        columns,
                        metric.distances(query_values[rows], block_values[columns]),
                    )
                )
    rows, columns, distances = select_top_k(
        *(np.concatenate(arrays) for arrays in zip(*partial_results, strict=True))
    )
    pairs = (
        block.drop_columns({"vector", metric.column})
        .take(columns)
        .rename_columns({"id": "neighbor_id"})
    )
    return pairs.append_column("id", queries["id"].take(rows)).append_column(
        "distance", pa.array(distances)
    )


def _shortlist_candidates(
    queries: np.ndarray, radius: np.ndarray, block: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, block) row indices for a small superset of each query's ``k`` nearest within its radius."""
    approx_sq_distances = squared_distances(queries, block)
    mask = approx_sq_distances <= np.square(radius)[:, None]
    dense_rows = np.flatnonzero(mask.sum(axis=1, dtype=np.int32) > 3 * k)
    mask[dense_rows] &= (
        approx_sq_distances[dense_rows]
        <= _kth_distance_bound(
            approx_sq_distances[dense_rows], queries[dense_rows], min(k, len(block))
        )[:, None]
    )
    return np.divmod(np.flatnonzero(mask), len(block))


def _kth_distance_bound(
    approx_sq_distances: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on each query's ``k``-th smallest squared distance, allowing for rounding error."""
    kth = np.partition(approx_sq_distances, k - 1, axis=1)[:, k - 1]
    return kth + _ROUNDING_TOLERANCE * (kth + np.vecdot(queries, queries))
