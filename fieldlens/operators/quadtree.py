"""Summarize 2D points as a bounded number of point masses: the leaves of a quadtree that subdivides dense regions."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
)

# The finest cells are one grid step wide. The grid spans +/-2,048 units per axis; points outside are clamped to its edge.
STEPS_PER_UNIT = 64
LEVELS = 18

_ORIGIN = 1 << (LEVELS - 1)


@dataclass(frozen=True)
class PointMasses:
    """Point count, centroid and spread around the centroid for each quadtree leaf, ordered by ``keys``."""

    keys: np.ndarray
    counts: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, positions_df: DataFrame, leaf_points: int) -> PointMasses:
        """Build the quadtree from a 2D ``vector`` column, splitting every cell with more than ``leaf_points`` points.

        Each level splits fewer than ``n_points / leaf_points`` cells, which bounds the number of leaves. Points are first
        quantized to integer grid coordinates and counted per finest cell, so the result is independent of row order.
        """
        grid_coords = (
            floor(col("vector")[axis] * STEPS_PER_UNIT) + _ORIGIN for axis in range(2)
        )
        clamped_coords = (
            least(greatest(coord, lit(0)), lit(2 * _ORIGIN - 1))
            for coord in grid_coords
        )
        grid_counts_df = (
            positions_df.select(*clamped_coords)
            .toDF("x", "y")
            .groupBy("x", "y")
            .count()
        )
        ancestors_df = grid_counts_df.withColumn(
            "level", explode(sequence(lit(0), lit(LEVELS)))
        )
        cell_key = [
            "level",
            *(expr(f"shiftright({axis}, level) AS cell_{axis}") for axis in "xy"),
        ]
        extents = [
            expr(f"{name}({axis}) AS {name}_{axis}")
            for name in ("min", "max")
            for axis in "xy"
        ]
        sums = [F.sum(col(axis) * col("count")).alias(f"sum_{axis}") for axis in "xy"]
        cells_df = ancestors_df.groupBy(cell_key).agg(
            F.sum("count").alias("n"), *sums, *extents
        )

        sibling_window = Window.partitionBy(
            "level", shiftright("cell_x", 1), shiftright("cell_y", 1)
        )
        is_tree_node = (F.sum("n").over(sibling_window) > leaf_points) | (
            col("level") == LEVELS
        )
        is_leaf = is_tree_node & ((col("n") <= leaf_points) | (col("level") == 0))
        leaves = cells_df.withColumn("is_leaf", is_leaf).filter("is_leaf").toArrow()
        leaves = leaves.sort_by(
            [(name, "ascending") for name in ("level", "cell_x", "cell_y")]
        )

        def stack_xy(prefix: str) -> np.ndarray:
            return np.column_stack([leaves[f"{prefix}_{axis}"] for axis in "xy"])

        counts = leaves["n"].to_numpy()
        centroids = stack_xy("sum") / counts[:, None]
        spreads = (
            np.minimum(centroids - stack_xy("min"), stack_xy("max") - centroids) + 0.5
        )
        keys = _keys(leaves["level"].to_numpy(), stack_xy("cell"))
        return cls(
            keys,
            counts,
            (centroids + 0.5 - _ORIGIN) / STEPS_PER_UNIT,
            spreads / STEPS_PER_UNIT,
        )

    def without(self, points: np.ndarray) -> PointMasses:
        """Return a copy with ``points`` subtracted from the leaf counts. They must be a subset of the original points."""
        grid_coords = np.clip(
            np.floor(points * STEPS_PER_UNIT) + _ORIGIN, 0, 2 * _ORIGIN - 1
        ).astype(np.int64)
        keys = np.concatenate(
            [_keys(level, grid_coords >> level) for level in range(LEVELS + 1)]
        )
        leaf_indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return replace(
            self,
            counts=self.counts
            - np.bincount(
                leaf_indices[self.keys[leaf_indices] == keys], None, len(self.keys)
            ),
        )

    def draw(self, size: int, rng: np.random.Generator) -> np.ndarray:
        """Draw positions by systematic sampling of the leaves, weighted by count so that all points are equally likely."""
        cumulative_counts = np.cumsum(self.counts)
        leaf_indices = np.searchsorted(
            cumulative_counts[:-1],
            (np.arange(size) + rng.random()) * cumulative_counts[-1] / size,
            "right",
        )
        return self.centres[leaf_indices] + self.spreads[leaf_indices] * rng.uniform(
            -1, 1, (size, 2)
        )


def _keys(level: int | np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (np.int64(level) << LEVELS | cells[:, 0]) << LEVELS | cells[:, 1]
