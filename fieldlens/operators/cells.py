"""Range partitioning for vectors: split the vector space into cells with roughly equal row counts.

Like Spark's own range partitioner, it derives its boundaries from a bounded sample. If one sample cannot make the
cells small enough, each cell is split again in a task using its own sample, for as many levels as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from fieldlens.operators.joins import LookupTable, join_lookups
from fieldlens.operators.vectors import (
    to_matrix,
    sample_vectors,
    iter_chunks,
    squared_distances,
    seeded_uniform,
)
from fieldlens.runtime import materialize, get_shuffle_partition_count

MIN_CELLS = 8
SAMPLE_PER_CELL = 32
# Maximum number of values in a sample, which bounds the depth of a level.
MAX_SAMPLE_NUMBERS = 1 << 23
MAX_INNER_DEPTH = 10
CENTROID_ITERATIONS = 4
# Adjacent cells form a cell group, whose vectors hold at most roughly this many values in total.
MAX_VALUES_PER_CELL_GROUP = 1 << 19
MIN_CELL_GROUPS = 16

# A probe is packed into one integer: the cell group ID, followed by a bitmask of the probed cells in that group.
_MAX_CELLS_PER_GROUP = 32
_ROUTING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class KdTreePartitioner:
    """A k-d tree that recursively splits space into boxes at the medians along the principal axes of a sample.

    Row ``i`` of ``table`` is a split ``(axis, low, cut, high)`` with the children ``2i`` and ``2i + 1``.
    """

    rotation: np.ndarray
    table: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> KdTreePartitioner:
        """Build ``2 ** depth`` boxes, splitting each node on the axis where its sample points vary most."""
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1]
        table = np.zeros((1 << depth, 4))
        unbounded = np.full(sample.shape[1], np.inf)
        boxes = {1: (sample @ rotation, -unbounded, unbounded)}
        for node in range(1, len(table)):
            points, lows, highs = boxes.pop(node)
            axis = points.var(axis=0).argmax() if len(points) else 0
            cut = np.clip(
                np.median(points[:, axis]) if len(points) else 0.0,
                lows[axis],
                highs[axis],
            )
            table[node] = axis, lows[axis], cut, highs[axis]
            is_above = points[:, axis] > cut
            is_axis = np.arange(len(lows)) == axis
            boxes[2 * node] = points[~is_above], lows, np.where(is_axis, cut, highs)
            boxes[2 * node + 1] = points[is_above], np.where(is_axis, cut, lows), highs
        return cls(rotation, table)

    @property
    def count(self) -> int:
        """The number of boxes."""
        return len(self.table)

    def boxes_within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, box)`` pairs where the box contains the vector or is within its radius ``reach``."""
        # Sum in a fixed order, unlike a matrix product, so that a retried task assigns every row to the same box.
        rotated = sum(
            np.outer(column, direction)
            for column, direction in zip(vectors.T, self.rotation, strict=True)
        )
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.int64)
        sq_dist = np.zeros(len(vectors))
        while nodes[0] < len(self.table):
            axis, low, cut, high = self.table[nodes].T
            x = rotated[rows, axis.astype(int)]
            near_child = 2 * nodes + (x > cut)
            far_sq_dist = sq_dist - (x - np.clip(x, low, high)) ** 2 + (x - cut) ** 2
            crosses_split = np.maximum(far_sq_dist, 0) < reach[rows] ** 2
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_dist = np.concatenate([sq_dist, far_sq_dist[crosses_split]])
        return rows, nodes - len(self.table)


@dataclass(frozen=True)
class ConePartitioner:
    """Partitions unit vectors into cones by assigning each to the nearest of the ``centres`` by angle.

    A box is bounded along only a few axes, so it prunes nothing in high dimensions. A cone is bounded towards every
    other centre, so a whole cluster of vectors can be pruned at once.
    """

    centres: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> ConePartitioner:
        """Fit at most ``2 ** depth`` cones with a few iterations of spherical k-means on a sample."""
        centres = sample[:: math.ceil(len(sample) / (1 << depth))]
        for _ in range(CENTROID_ITERATIONS if depth else 0):
            assignments = np.concatenate(
                [(chunk @ centres.T).argmax(axis=1) for chunk in iter_chunks(sample)]
            )
            sums = np.column_stack(
                [np.bincount(assignments, column) for column in sample.T]
            )
            norms = np.linalg.norm(sums, axis=1)
            centres = (
                sums[norms > 0] / norms[norms > 0, None] if norms.any() else centres
            )
        return cls(centres)

    @property
    def count(self) -> int:
        """The number of cones."""
        return len(self.centres)

    def boxes_within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, cone)`` pairs where the cone contains the vector or may be within its radius ``reach``."""
        cosines = vectors @ self.centres.T
        cosine_gaps = np.maximum(
            cosines.max(axis=1, keepdims=True) - cosines - 1e-12, 0
        )
        # Break ties within rounding error by taking the first centre, so that a retried task makes the same assignment.
        assignments = (cosine_gaps == 0).argmax(axis=1)
        # A cone lies beyond the hyperplane that bisects the angle between its centre and the row's assigned centre.
        is_near = cosine_gaps < reach[:, None] * np.sqrt(
            squared_distances(self.centres[assignments], self.centres) + 1e-12
        )
        is_near[np.arange(len(vectors)), assignments] = True
        return np.nonzero(is_near)


PartitionerType = type[KdTreePartitioner] | type[ConePartitioner]
CombineFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellIndex:
    """A multi-level index: the ``top`` partitioner and, per inner level, its depth and each parent cell's splits."""

    top: KdTreePartitioner | ConePartitioner
    inner_levels: Sequence[tuple[int, DataFrame]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_rows: int,
        dimension: int,
        cell_rows: int,
        seed: int,
        shape: PartitionerType = KdTreePartitioner,
    ) -> CellIndex:
        """Fit cells of at most about ``cell_rows`` to ``n_rows`` rows ``(id, vector)``, assuming few duplicates."""
        target_depth = math.ceil(math.log2(math.ceil(n_rows / cell_rows)))
        max_level_depth = int(
            math.log2(MAX_SAMPLE_NUMBERS / (SAMPLE_PER_CELL * dimension))
        )
        current_depth = min(
            target_depth,
            max_level_depth,
            target_depth if shape is KdTreePartitioner else MAX_INNER_DEPTH,
        )
        sample = (
            sample_vectors(df, n_rows, SAMPLE_PER_CELL << current_depth, seed)
            if current_depth
            else np.zeros((1, dimension))
        )
        index = cls(shape.from_sample(sample, current_depth))
        while current_depth < target_depth:
            depth = min(target_depth - current_depth, max_level_depth, MAX_INNER_DEPTH)
            current_depth += depth
            sample_df = df.where(
                seeded_uniform("id", seed) < (SAMPLE_PER_CELL << current_depth) / n_rows
            ).select("id", "vector")
            by_cell = index.place(sample_df).groupBy("cell")
            schema = "cell bigint, matrices array<array<array<double>>>"
            level_df = materialize(
                by_cell.applyInArrow(_make_cell_splitter(shape, depth), schema)
            )
            index = cls(index.top, [*index.inner_levels, (depth, level_df)])
        return index

    @property
    def is_single(self) -> bool:
        """Whether the index has only one cell."""
        return self.top.count == 1

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each ``vector``."""
        return self.visits(df.withColumn("reach", lit(0.0)))

    def visits(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``cell`` within its search radius ``reach``, and drop the ``reach`` column."""
        return self._routed(df, _build_cell_lists)

    def join_within_reach(
        self,
        queries_df: DataFrame,
        points_df: DataFrame,
        combine: CombineFn,
        schema: StructType,
        cell_size: Sequence[int],
    ) -> DataFrame:
        """Join queries to the points of all cells within their ``reach``. ``points_df`` must already have a ``cell``.

        The more cells there are, the more of them a query probes. These cells are adjacent, so it is shuffled only once
        per cell group. ``combine(probes, points)`` is called per group and can use :func:`iter_cell_matches` to match
        rows by cell. ``cell_size`` is the row count and the dimension of a cell.
        """
        n_cells = self.top.count << sum(depth for depth, _ in self.inner_levels)
        max_group_size = min(
            _MAX_CELLS_PER_GROUP,
            MAX_VALUES_PER_CELL_GROUP // math.prod(cell_size),
            n_cells // MIN_CELL_GROUPS,
        )
        bits = max(max_group_size, 1).bit_length() - 1
        cell = col("cell")
        probes_df = self._routed(
            queries_df, partial(_build_cell_group_lists, bits)
        ).withColumns(
            {
                "cell": shiftright(cell, _MAX_CELLS_PER_GROUP),
                "_members": cell % (1 << _MAX_CELLS_PER_GROUP),
            }
        )
        points_df = points_df.withColumns(
            {"cell": shiftright(cell, bits), "_member": cell % (1 << bits)}
        )
        return join_cells(
            probes_df, points_df, combine, schema, 2 * cell_size[0] << bits
        )

    def _routed(
        self, df: DataFrame, leaf_builder: Callable[..., pa.Array]
    ) -> DataFrame:
        """Route rows through all levels, exploding the lists that ``leaf_builder`` makes at the last into ``cell``."""
        schema = (
            StructType(list(df.schema)).add("cells", ArrayType(LongType())).toNullable()
        )

        def explode_cells(routed_df: DataFrame) -> DataFrame:
            # Probes are read several times. Materializing before the explode routes them once and keeps storage small.
            return materialize(routed_df).select(
                *df.columns, explode("cells").alias("cell")
            )

        top_builder, *inner_builders = (
            *[_build_cell_lists] * len(self.inner_levels),
            leaf_builder,
        )
        probes_df = explode_cells(
            df.mapInArrow(partial(_route_batches, top_builder, self.top), schema)
        )
        for builder, (depth, level_df) in zip(
            inner_builders, self.inner_levels, strict=True
        ):
            route = partial(_route_within_cell, builder, type(self.top), depth)
            probes_df = explode_cells(
                join_cells(probes_df, level_df, route, schema, _ROUTING_BATCH_SIZE)
            )
        return probes_df.drop("reach")


def iter_cell_matches(
    probes: pa.Table, points: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the probes and of the points for each cell in a cell group that has both."""
    probe_masks = probes["_members"].to_numpy()
    point_cells = points["_member"].to_numpy()
    for cell in np.flatnonzero(np.bincount(point_cells)):
        if len(rows := np.flatnonzero(probe_masks >> cell & 1)):
            yield rows, np.flatnonzero(point_cells == cell)


def choose_cell_size(n_rows: int, min_rows: int, most: int) -> int:
    """Choose a cell size from ``min_rows`` to ``most``, preferring the largest unless that leaves too few tasks."""
    return min(most, max(math.ceil(n_rows / MIN_CELLS), min_rows))


def join_cells(
    probes_df: DataFrame,
    points_df: DataFrame,
    combine: CombineFn,
    schema: StructType,
    part_rows: int,
) -> DataFrame:
    """Cogroup by cell and call ``combine(probes, points)``, assuming that each cell has few points.

    A cell may receive any number of probes. To handle skew, they are salted into parts of about ``part_rows`` and the
    points are replicated to each part, so a hot cell is spread across many tasks.
    """
    part_counts_df = probes_df.groupBy("cell").agg(
        ceil(F.count("*") / part_rows).alias("parts")
    )
    lookups = [LookupTable.of(part_counts_df, "cell")]
    left_df = join_lookups(probes_df, lookups, "inner").withColumn(
        "part", pmod(xxhash64("id"), "parts") + 1
    )
    right_df = join_lookups(points_df, lookups, "inner").withColumn(
        "part", explode(expr("sequence(1L, parts)"))
    )

    def group_by_part(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        aliased_df = df.toDF(*df.columns).drop("parts")
        return aliased_df.repartition(
            get_shuffle_partition_count(df.sparkSession), "cell", "part"
        ).groupBy("cell", "part")

    arrow_schema = to_arrow_schema(schema)
    cogrouped = group_by_part(left_df).cogroup(group_by_part(right_df))
    return cogrouped.applyInArrow(
        lambda left, right: combine(left, right)
        .select(arrow_schema.names)
        .cast(arrow_schema),
        schema,
    )


def _make_cell_splitter(
    shape: PartitionerType, depth: int
) -> Callable[[pa.Table], pa.Table]:
    def split_cell(sample: pa.Table) -> pa.Table:
        splits = shape.from_sample(to_matrix(sample.sort_by("id")["vector"]), depth)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "matrices": [[matrix.tolist() for matrix in astuple(splits)]],
            }
        )

    return split_cell


def _build_cell_lists(
    splits: KdTreePartitioner | ConePartitioner,
    rows: pa.Table | pa.RecordBatch,
    first_cell: int = 0,
) -> pa.Array:
    row_indices, boxes = splits.boxes_within(
        to_matrix(rows["vector"]), rows["reach"].to_numpy()
    )
    offsets = np.append(0, np.bincount(row_indices).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, first_cell + boxes[np.argsort(row_indices, kind="stable")]
    )


def _build_cell_group_lists(
    bits: int,
    splits: KdTreePartitioner | ConePartitioner,
    rows: pa.Table | pa.RecordBatch,
    first: int = 0,
) -> pa.Array:
    row_indices, boxes = splits.boxes_within(
        to_matrix(rows["vector"]), rows["reach"].to_numpy()
    )
    row_indices, boxes = np.divmod(
        np.sort(row_indices * splits.count + boxes), splits.count
    )
    group_ids, bit_positions = np.divmod(first + boxes, 1 << bits)
    starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(group_ids, prepend=-1)
    )
    probes = group_ids[starts] << _MAX_CELLS_PER_GROUP | np.bitwise_or.reduceat(
        1 << bit_positions, starts
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.bincount(row_indices[starts]).cumsum()).astype(np.int32), probes
    )


def _route_batches(
    lists: Callable,
    top: KdTreePartitioner | ConePartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch, _ROUTING_BATCH_SIZE):
            yield chunk.append_column("cells", lists(top, chunk))


def _route_within_cell(
    lists: Callable,
    shape: PartitionerType,
    depth: int,
    rows: pa.Table,
    stored: pa.Table,
) -> pa.Table:
    if stored.num_rows:
        splits = shape(
            *(to_matrix(matrix.values) for matrix in stored["matrices"][0].values)
        )
    else:
        # A cell with no sampled rows is small enough to leave unsplit.
        splits = shape.from_sample(to_matrix(rows["vector"][:1]), 0)
    return rows.append_column(
        "cells", lists(splits, rows, rows["cell"][0].as_py() << depth)
    )
