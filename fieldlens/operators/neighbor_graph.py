"""Approximate k-nearest-neighbour graph using NN-descent (Dong, Charikar and Li, 2011), with measured recall.

Each vector keeps a short list of its best neighbours so far, initialized from overlapping cone partitions.
Each iteration runs a local join over every vector's forward and reverse neighbours, since a neighbour's neighbour
is likely to be close. The number of comparisons per vector in an iteration is independent of the dataset size.

Recall is measured against an exact search on a sample, and iteration stops once it reaches the target. If the graph
converges below the target, the lists are extended and refilled from new cones. The same algorithm is used at any scale.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    every,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from fieldlens.operators.cells import CellIndex, ConePartitioner
from fieldlens.operators.joins import join_lookup
from fieldlens.operators.neighbors import (
    COSINE_DECIMALS,
    find_cosine_neighbors,
    normalize_vectors,
)
from fieldlens.operators.ordering import number_rows
from fieldlens.operators.vectors import to_matrix, iter_chunks
from fieldlens.runtime import (
    SEED,
    materialize,
    create_local_df,
    get_shuffle_partition_count,
)
from fieldlens.sources.store import Store

DEGREE = 16
# Initialization: the target number of vectors nearest to each cone, and the minimum number of cones per vector.
CONE_ROWS, CONES_JOINED = 128, 3
# Cones with more vectors than this are hash-partitioned into blocks of about this size.
PART_ROWS = 1024
# Random candidates added to each neighbourhood after the lists are initialized or extended, to keep the graph connected.
RANDOM_CANDIDATES = 2
# Maximum number of vectors sent to a task for one block of local joins.
BLOCK_VECTORS = 65_536
SAMPLE_ROWS = 1000
# The graph has converged once an iteration updates less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.05

_PAIR_BATCH_SIZE = 1 << 18
_NO_MIN_COSINE = -2.0
_EDGE_SCHEMA = "node bigint, neighbor bigint, cosine double, compared bigint"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighborGraph:
    """Result ``rows`` of ``(id, rank, neighbor_id, cosine)``, with the sample recall and comparisons per vector."""

    rows: DataFrame
    recall: float
    comparisons_per_vector: float


class _OverlappingCones(ConePartitioner):
    """Cone partitioner that treats ``reach`` as the number of additional cones to assign a vector to."""

    def boxes_within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(row, cone)`` index arrays for each row's nearest centroids."""
        n_probes = min(int(reach.max()) + 1, self.count)
        cone_ids = np.argpartition(-(vectors @ self.centres.T).round(9), n_probes - 1)[
            :, :n_probes
        ]
        return np.repeat(np.arange(len(vectors)), n_probes), cone_ids.ravel()


def run_nn_descent(
    vectors: DataFrame, k: int, dimension: int, recall: float, degree: int = DEGREE
) -> NeighborGraph:
    """Find the approximate ``k`` nearest neighbours of each row with a unique ``id`` and a usable ``vector``.

    Cosine similarities are exact, and ties go to the smaller id. On the sample, at least a ``recall`` fraction of the
    results are no less similar than the true ``k``-th neighbour. A larger ``degree`` needs fewer, costlier iterations.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"the recall must be above 0 and at most 1, not {recall}")
    spark = vectors.sparkSession
    degree = max(degree, k)
    with Store.scratch(spark) as scratch:
        normalized_df = scratch.write(
            "units",
            normalize_vectors(vectors, dimension).filter("is_usable").drop("is_usable"),
        )
        n_nodes = normalized_df.count()
        if n_nodes < 2:
            empty_df = normalized_df.limit(0).selectExpr(
                "id", "1 AS rank", "id AS neighbor_id", "1D AS cosine"
            )
            return NeighborGraph(create_local_df(spark, [], empty_df.schema), 1.0, 0.0)

        fit_cone_index = partial(
            CellIndex.fit,
            normalized_df,
            n_nodes,
            dimension,
            CONE_ROWS,
            shape=_OverlappingCones,
        )
        cone_index = fit_cone_index(SEED)
        numbered_df = number_rows(
            cone_index.place(normalized_df), ["cell", "id"], "node", start=0
        )
        nodes_df = scratch.write(
            "nodes",
            numbered_df.withColumn(
                "packed", arrow_udf(_pack_vectors, "binary")("vector")
            ),
        )
        k = min(k, n_nodes - 1)
        initial_dfs = scratch.write_all(
            {
                "bars": _sample_recall_thresholds(nodes_df, k, dimension),
                "found": _find_edges_in_cones(nodes_df, cone_index, degree),
            }
        )

        edges_df, candidates_df, total_comparisons, add_random = (
            None,
            initial_dfs["found"],
            0,
            True,
        )
        for iteration in count():
            edges_df = scratch.write(
                f"links-{iteration % 2}",
                _keep_best_edges(edges_df, candidates_df, degree),
            )
            n_comparisons, update_rate, n_complete, sample_recall = _measure_progress(
                candidates_df, edges_df, initial_dfs["bars"], k
            )
            total_comparisons += n_comparisons
            log.info(
                "round %d renews %.3f of the links and reaches a recall of %.3f",
                iteration,
                update_rate,
                sample_recall,
            )
            if sample_recall >= recall and n_complete == n_nodes:
                return NeighborGraph(
                    materialize(_map_nodes_to_ids(edges_df, nodes_df, k)),
                    sample_recall,
                    total_comparisons / n_nodes,
                )
            if update_rate < CONVERGENCE_THRESHOLD:
                degree = min(math.ceil(1.5 * degree), n_nodes)
                candidates_df = _find_edges_in_cones(
                    nodes_df, fit_cone_index(SEED + 1 + iteration), degree
                )
            else:
                candidates_df = _run_local_joins(
                    _build_neighborhoods(
                        edges_df, n_nodes, degree, iteration, add_random
                    ),
                    nodes_df,
                    edges_df,
                    degree,
                )
            candidates_df, add_random = (
                scratch.write("found", candidates_df),
                update_rate < CONVERGENCE_THRESHOLD,
            )


def _sample_recall_thresholds(nodes_df: DataFrame, k: int, dimension: int) -> DataFrame:
    """Return the exact ``k``-th highest cosine similarity for a sample of nodes."""
    vectors_df = nodes_df.select(col("node").alias("id"), "vector")
    sample_df = materialize(vectors_df.orderBy(xxhash64("id")).limit(SAMPLE_ROWS))
    exact_neighbors_df = find_cosine_neighbors(
        sample_df, vectors_df, k, dimension, method="scan"
    )
    return exact_neighbors_df.filter(col("rank") == k).selectExpr(
        "id AS node", "cosine AS bar"
    )


def _measure_progress(
    candidates_df: DataFrame, edges_df: DataFrame, thresholds_df: DataFrame, k: int
) -> tuple[int, float, int, float]:
    """Return an iteration's comparison count, edge update rate, number of nodes with ``k`` edges, and sample recall."""
    sample_edges_df = edges_df.filter(col("rank") <= k).join(
        broadcast(thresholds_df), "node"
    )
    n_hits = sample_edges_df.agg(count_if(col("cosine") >= col("bar") - 1e-9)).scalar()
    stats_df = edges_df.agg(
        zeroifnull(avg(col("is_new").cast("int"))), count_if(col("rank") == k)
    )
    return stats_df.select(
        candidates_df.agg(F.sum("compared")).scalar(),
        "*",
        n_hits / k / thresholds_df.agg(F.count("*")).scalar(),
    ).first()


def _find_edges_in_cones(
    nodes_df: DataFrame, cone_index: CellIndex, degree: int
) -> DataFrame:
    def compare_block(block: pa.Table) -> pa.Table:
        member_indices = np.arange(len(block))[None]
        return _compare_candidates(
            member_indices, np.array([len(block)]), block.sort_by("node"), degree
        )

    cones_per_level = math.ceil(
        CONES_JOINED ** (1 / (1 + len(cone_index.inner_levels)))
    )
    assignments_df = cone_index.visits(
        nodes_df.select(
            "id", "node", "vector", lit(cones_per_level - 1.0).alias("reach")
        )
    )
    block_counts_df = assignments_df.groupBy("cell").agg(
        ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    block_id = xxhash64("cell", pmod(xxhash64("cell", "node"), "parts")).alias("block")
    members_df = join_lookup(
        assignments_df.select("cell", "node"), block_counts_df, "cell", "inner"
    ).join(nodes_df.select("node", "packed"), "node")
    blocked_df = members_df.select(
        "node", "packed", lit(_NO_MIN_COSINE).alias("floor"), block_id
    )
    return _group_by_block(blocked_df).applyInArrow(compare_block, _EDGE_SCHEMA)


def _build_neighborhoods(
    edges_df: DataFrame, n_nodes: int, degree: int, iteration: int, add_random: bool
) -> DataFrame:
    """Return ``(pivot, node, is_new)`` for each pivot itself, its neighbours and up to ``degree`` reverse neighbours."""
    # Spark also applies this window limit before the shuffle, so a node with high in-degree does not become a hot key.
    reverse_rank = row_number().over(
        Window.partitionBy("neighbor").orderBy(
            desc("is_new"), F.hash("node", lit(iteration))
        )
    )
    reverse_edges_df = (
        edges_df.withColumn("turn", reverse_rank)
        .filter(col("turn") <= degree)
        .select("neighbor", "node", "is_new")
    )
    random_nodes = (
        pmod(xxhash64("node", lit(iteration), lit(i)), lit(n_nodes))
        for i in range(RANDOM_CANDIDATES)
    )
    extra_nodes = explode(array("node", *(random_nodes if add_random else ())))
    extra_edges_df = (
        edges_df.sparkSession.range(n_nodes)
        .toDF("node")
        .withColumn("other", extra_nodes)
        .selectExpr("*", "node != other")
    )
    return (
        edges_df.select("node", "neighbor", "is_new")
        .union(reverse_edges_df)
        .union(extra_edges_df)
        .toDF("pivot", "node", "is_new")
    )


def _run_local_joins(
    neighborhoods_df: DataFrame, nodes_df: DataFrame, edges_df: DataFrame, degree: int
) -> DataFrame:
    """Find better edges within each neighbourhood. Nearby pivots share a block, so they reuse many of its vectors."""

    def compare_block(members: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("node")
        members = members.group_by(["pivot", "node"]).aggregate([("is_new", "any")])
        members = members.sort_by(
            [
                ("pivot", "ascending"),
                ("is_new_any", "descending"),
                ("node", "ascending"),
            ]
        )
        _, pivot_offsets, row_indices = np.unique(
            members["pivot"].to_numpy(), return_index=True, return_inverse=True
        )
        col_indices = np.arange(len(row_indices)) - pivot_offsets[row_indices]
        member_indices = np.full((len(pivot_offsets), col_indices.max() + 1), -1)
        member_indices[row_indices, col_indices] = np.searchsorted(
            vectors["node"].to_numpy(), members["node"].to_numpy()
        )
        return _compare_candidates(
            member_indices,
            np.add.reduceat(members["is_new_any"].to_numpy(), pivot_offsets),
            vectors,
            degree,
        )

    blocked_df = neighborhoods_df.withColumn(
        "block",
        expr(
            f"pivot div {max(BLOCK_VECTORS // (2 * degree + 1 + RANDOM_CANDIDATES), 1)}"
        ),
    )
    min_cosines_df = edges_df.filter(col("rank") == degree).selectExpr(
        "node", "cosine AS floor"
    )
    node_vectors_df = nodes_df.select("node", "packed").join(
        min_cosines_df, "node", "left"
    )
    block_vectors_df = (
        blocked_df.select("block", "node").distinct().join(node_vectors_df, "node")
    )
    return (
        _group_by_block(blocked_df)
        .cogroup(_group_by_block(block_vectors_df))
        .applyInArrow(compare_block, _EDGE_SCHEMA)
    )


def _keep_best_edges(
    edges_df: DataFrame | None, candidates_df: DataFrame, degree: int
) -> DataFrame:
    all_edges_df = candidates_df.select(
        "node", "neighbor", "cosine", lit(True).alias("is_new")
    ).filter("node IS NOT NULL")
    if edges_df is not None:
        all_edges_df = all_edges_df.union(
            edges_df.select("node", "neighbor", "cosine", lit(False))
        )
    deduplicated_df = (
        all_edges_df.groupBy("node", "neighbor")
        .agg(F.max("cosine"), every("is_new"))
        .toDF(*all_edges_df.columns)
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbor")
    )
    return deduplicated_df.withColumn("rank", rank).filter(col("rank") <= degree)


def _map_nodes_to_ids(edges_df: DataFrame, nodes_df: DataFrame, k: int) -> DataFrame:
    ids_df = nodes_df.select("node", "id")
    joined_df = join_lookup(
        edges_df, ids_df.toDF("neighbor", "neighbor_id"), "neighbor", "inner"
    ).join(ids_df, "node")
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbor_id")
    )
    return joined_df.select("id", rank.alias("rank"), "neighbor_id", "cosine").filter(
        col("rank") <= k
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup derive from the same DataFrame.
    return (
        df.toDF(*df.columns)
        .repartition(get_shuffle_partition_count(df.sparkSession), "block")
        .groupBy("block")
    )


def _pack_vectors(vectors: pa.Array) -> pa.Array:
    """Serialize vectors to raw bytes, which Spark transfers many times faster than arrays."""
    return pa.array(map(np.ndarray.tobytes, to_matrix(vectors)), pa.binary())


def _unpack_vectors(packed: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of packed vectors."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ].tolist()
    return np.frombuffer(data[start:end]).reshape(len(packed), -1)


def _compare_candidates(
    member_indices: np.ndarray, n_new: np.ndarray, vectors: pa.Table, degree: int
) -> pa.Table:
    """Return each node's top ``degree`` edges with a cosine similarity above its ``floor`` threshold.

    Each row of ``member_indices`` is a neighbourhood of row indices into ``vectors``, padded with -1. Its first
    ``n_new`` members are compared with all members. A final row with a null node holds the ``compared`` pair count.
    """
    unit_vectors = _unpack_vectors(vectors.combine_chunks()["packed"].chunk(0))
    min_cosines = vectors["floor"].fill_null(_NO_MIN_COSINE).to_numpy()
    node_ids = vectors["node"].to_numpy()
    pair_keys = [np.empty(0, np.int64)]
    cosines = [np.empty(0)]
    active_rows = np.argsort(-n_new)[: np.count_nonzero(n_new)]
    for chunk in iter_chunks(
        active_rows, max(_PAIR_BATCH_SIZE // member_indices.shape[1] ** 2, 1)
    ):
        max_new = n_new[chunk[0]]
        member_vectors = unit_vectors[member_indices[chunk]]
        src = member_indices[chunk, :max_new, None]
        dst = member_indices[chunk, None, :]
        similarities = (member_vectors[:, :max_new] @ member_vectors.mT).round(
            COSINE_DECIMALS
        )
        similarities[(src < 0) | (dst < 0) | (src == dst)] = _NO_MIN_COSINE
        # Only a node's top `degree` candidates within a neighbourhood can enter its neighbour list.
        kth = -min(degree, member_indices.shape[1])
        forward_mask = (similarities > min_cosines[src]) & (
            similarities >= np.partition(similarities, kth)[:, :, [kth]]
        )
        reverse_mask = (similarities > min_cosines[dst]) & (
            np.arange(member_indices.shape[1]) >= max_new
        )
        pair_keys += [(src << 32 | dst)[forward_mask], (dst << 32 | src)[reverse_mask]]
        cosines += [similarities[forward_mask], similarities[reverse_mask]]

    unique_keys, first_indices = np.unique(np.concatenate(pair_keys), return_index=True)
    (src, dst), edge_cosines = (
        np.divmod(unique_keys, 1 << 32),
        np.concatenate(cosines)[first_indices],
    )
    top_indices = np.lexsort((-edge_cosines, src))[
        np.arange(len(src)) - np.searchsorted(src, src) < degree
    ]
    edges = pa.table(
        {
            "node": node_ids[src[top_indices]],
            "neighbor": node_ids[dst[top_indices]],
            "cosine": edge_cosines[top_indices],
        }
    )
    n_comparisons = n_new @ (2 * (member_indices >= 0).sum(axis=1) - n_new - 1) // 2
    return pa.concat_tables(
        [edges, pa.table({"compared": [n_comparisons]})], promote_options="default"
    )
