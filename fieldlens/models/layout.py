"""A two-dimensional layout that keeps neighbours together, with the objective of UMAP (McInnes et al., 2018).

The layout is relaxed as a graph job. Each sweep cuts the plane into tiles of bounded size. A tile gets the edge lists
of its points, and once each the positions of their neighbours in other tiles. Tiles then move their own points for many
epochs while all other points stand still, and push on the tile as the masses of a quadtree that each sweep sums up
afresh. The tiles differ from sweep to sweep, so their borders leave no seams.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    nvl,
    product,
    sort_array,
    stack,
    struct,
)

from fieldlens.models.moments import Moments
from fieldlens.models.projection import fit_pca
from fieldlens.operators.bundles import bundled, bundles_by, packed, unbundled
from fieldlens.operators.cells import CellIndex, choose_cell_size
from fieldlens.operators.neighbors import find_nearest_neighbors
from fieldlens.operators.quadtree import PointMasses
from fieldlens.operators.vectors import (
    DistinctVectors,
    to_arrow,
    to_matrix,
    map_vectors,
    seeded_uniform,
)
from fieldlens.runtime import SEED, cached, materialize, get_shuffle_partition_count
from fieldlens.sources.store import Store

# The layout has settled once a sweep lowers the strain on its edges by less than this share.
CONVERGENCE_TOLERANCE = 0.01
MAX_SWEEPS, COOLING_SWEEPS = 50, 4
EPOCHS_PER_SWEEP = 30
# The larger a tile, the more of its points' neighbours move with them. One of this size takes about 100 MB.
TILE_ROWS = 32_768
MIN_TILE_ROWS = 1024
# Tiles exchange positions through shards of about this many points.
SHARD_ROWS = 65_536
# A cell of the quadtree is split if it holds more than one in this many of all points.
MAX_POINT_MASSES = 8192
NEGATIVE_SAMPLE_RATE = 5
INIT_SCALE = 2.5
GRADIENT_CLIP = 4.0

_MESSAGE_SCHEMA = "shard int, bundle binary, asker int"

log = logging.getLogger(__name__)


def compute_neighbor_layout(
    points: DistinctVectors,
    graph: DataFrame,
    min_dist: float = 0.1,
    tolerance: float = CONVERGENCE_TOLERANCE,
    tile_rows: int = TILE_ROWS,
    masses: int = MAX_POINT_MASSES,
    seed: int = SEED,
) -> DataFrame:
    """``(id, x, y)`` for the ``points``, given their ``graph`` of rows ``(id, neighbor_id, distance)``.

    Sweeps take full steps until one lowers the strain on the edges by less than the share ``tolerance``. The step
    size then falls to zero over a few more, so the layout always comes to rest. A task moves at most about
    ``tile_rows`` points. With as many ``masses`` as points, every point pushes from its own place.
    """
    positions = materialize(_initialize_positions(points, seed))
    coordinates = ["id", col("vector")[0].alias("x"), col("vector")[1].alias("y")]
    if points.n_distinct <= 1:
        return positions.select(coordinates)

    curve = _fit_ab_params(min_dist)
    tile_rows = choose_cell_size(points.n_distinct, MIN_TILE_ROWS, tile_rows)
    # Two tables take turns. A checkpoint would hand on its size estimate, which the joins square in every sweep.
    with Store.scratch(graph.sparkSession) as store, cached(
        _build_adjacency_lists(build_fuzzy_edges(graph))
    ) as edges:
        # A filled cache is known to be partitioned by id, so positions come to the lists and not both to each other.
        edges.count()

        def swept(
            earlier: DataFrame, sweep: int, rates: tuple[float, float]
        ) -> DataFrame:
            earlier = earlier.select("id", "vector")
            tiles = CellIndex.fit(
                earlier, points.n_distinct, 2, tile_rows, seed + sweep
            )
            field = PointMasses.of(earlier, math.ceil(points.n_distinct / masses))
            relaxation = _TileOptimizer(
                sweep, rates, seed, points.n_distinct, *curve, field
            )
            with _run_sweep(earlier, edges, tiles, relaxation) as moved:
                return store.write(f"positions-{sweep % 2}", moved)

        strain = math.inf
        for sweep in range(MAX_SWEEPS):
            positions = swept(positions, sweep, (1.0, 1.0))
            before, strain = strain, positions.agg(avg("strain")).first()[0]
            log.info("sweep %d leaves a strain of %.4f per point", sweep + 1, strain)
            if strain >= (1 - tolerance) * before:
                break
        else:
            log.warning("the layout had not settled after %d sweeps", MAX_SWEEPS)
        for cooling, rates in enumerate(
            pairwise(np.linspace(1, 0, COOLING_SWEEPS + 1)), sweep + 1
        ):
            positions = swept(positions, cooling, rates)
        return materialize(positions.select(coordinates))


def project_onto_layout(
    new: DataFrame, layout: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Rows ``(id, vector, x, y)`` for ``new`` vectors in a finished ``layout`` of such rows, which does not move.

    Each goes, regardless of the other new ones, to where most of its ``k`` nearest lie. Their mean could be anywhere
    between two islands of the layout.
    """
    new = materialize(new.select("id", "vector"))
    nearest = find_nearest_neighbors(new, layout, k, reach=reach)
    lists = nearest.groupBy("id").agg(
        sort_array(collect_list(array("rank", "x", "y"))).alias("near")
    )
    placed = lists.select(
        "id",
        map_vectors(flatten("near"), _find_density_peaks, "array<double>").alias(
            "spot"
        ),
    )
    return new.join(placed, "id").select(
        "id", "vector", col("spot")[0].alias("x"), col("spot")[1].alias("y")
    )


def build_fuzzy_edges(graph: DataFrame) -> DataFrame:
    """Both directions of each edge, with the ``strength`` that at least one end counts the other as close."""
    lists = graph.groupBy("id").agg(
        sort_array(collect_list(struct("distance", "neighbor_id"))).alias("nearest")
    )
    strengths = map_vectors(
        col("nearest.distance"), _compute_membership_strengths, "array<double>"
    )
    scored = lists.select(
        "id",
        col("nearest.neighbor_id").alias("neighbor_id"),
        strengths.alias("strength"),
    )
    directed = scored.select("id", inline(arrays_zip("neighbor_id", "strength")))
    both_ways = stack(lit(2), "id", "neighbor_id", "neighbor_id", "id").alias(
        "id", "neighbor_id"
    )
    either = 1 - product(1 - col("strength"))
    by_start = directed.select(both_ways, "strength").repartition(
        get_shuffle_partition_count(graph.sparkSession), "id"
    )
    return by_start.groupBy("id", "neighbor_id").agg(either.alias("strength"))


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """One row per ``id``, with the ``neighbor_id`` and the ``strength`` of its edges as arrays."""
    lists = edges.groupBy("id").agg(
        sort_array(collect_list(struct("neighbor_id", "strength"))).alias("edges")
    )
    return lists.select(
        "id", "edges.neighbor_id", "edges.strength"
    ).sortWithinPartitions("id")


def _initialize_positions(points: DistinctVectors, seed: int) -> DataFrame:
    """The first two principal components, slightly shaken so that no two points coincide."""
    names = [f"x{i}" for i in range(points.dimension)]
    columns = points.frame.select(
        "id", *(col("vector")[i].alias(name) for i, name in enumerate(names))
    )
    moments = Moments.of(columns, names)
    projection = fit_pca(moments)
    scale = INIT_SCALE / (
        math.sqrt(projection.shares[0] * np.trace(moments.covariance)) or 1.0
    )
    # Rounding removes the last bits, which depend on the order of addition and which relaxation would magnify.
    axes = [
        F.round(nvl(projection.coordinate(i, names), lit(0.0)) * scale, 4)
        for i in range(2)
    ]
    shaken = [
        axis + 1e-3 * seeded_uniform("id", seed - number)
        for number, axis in enumerate(axes, 1)
    ]
    return columns.select("id", array(*shaken).alias("vector"))


@contextmanager
def _run_sweep(
    positions: DataFrame, edges: DataFrame, tiles: CellIndex, relaxation: _TileOptimizer
) -> Iterator[DataFrame]:
    """Yield the next positions. Until the block ends, the edge lists stay at the tiles that they were sent to."""
    starts = tiles.place(positions).withColumn("cell", col("cell").cast("int"))
    n_shards = math.ceil(relaxation.n_points / SHARD_ROWS)
    n_tasks = get_shuffle_partition_count(positions.sparkSession)
    with cached(
        bundled(edges.join(starts, "id"), "cell").repartitionById(n_tasks, "cell")
    ) as members:
        letters = members.groupBy("cell").applyInArrow(
            lambda tile: _route_to_shards(tile, n_shards), _MESSAGE_SCHEMA
        )
        by_shard = letters.repartitionById(n_tasks, "shard").groupBy("shard")
        ends = by_shard.applyInArrow(
            _route_to_tiles, "cell int, bundle binary"
        ).repartitionById(n_tasks, "cell")
        paired = members.groupBy("cell").cogroup(ends.groupBy("cell"))
        schema = positions.schema.toNullable()
        yield paired.applyInArrow(
            lambda a, b: relaxation.relax(_build_tile_edges(a, b)),
            schema.add("strain", "double"),
        )


def _route_to_shards(members: pa.Table, n_shards: int) -> pa.Table:
    """Per shard, a bundle of a tile's positions, and one of the outside points that it needs, with it as ``asker``."""

    def letters(rows: pa.Table, asker: int | None) -> pa.Table:
        # Ids in order compress to about a byte each.
        rows = rows.sort_by("id")
        shards = pd.util.hash_array(rows["id"].to_numpy()) % n_shards
        bundles = pa.table(bundles_by(rows.append_column("shard", [shards]), "shard"))
        return bundles.append_column(
            "asker", pa.array([asker] * len(bundles), pa.int32())
        )

    points = unbundled(members["bundle"].to_pylist())
    ends = pc.unique(pc.list_flatten(points["neighbor_id"])).drop_null()
    ends = ends.filter(pc.invert(pc.is_in(ends, points["id"])))
    questions = (
        [letters(pa.table({"id": ends}), members["cell"][0].as_py())]
        if len(ends)
        else []
    )
    return pa.concat_tables(
        [letters(points.select(["id", "vector"]), None), *questions]
    )


def _route_to_tiles(letters: pa.Table) -> pa.Table:
    """Per tile that has asked a shard, a bundle of the positions that it needs from there."""
    known = unbundled(letters["bundle"].filter(letters["asker"].is_null()).to_pylist())
    ids = pd.Index(known["id"].to_numpy())
    questions = letters.drop_null()
    places = (
        ids.get_indexer_for(unbundled([asked.as_py()])["id"].to_numpy())
        for asked in questions["bundle"]
    )
    answers = [packed(known.take(rows[rows >= 0])) for rows in places]
    return pa.table(
        {"cell": questions["asker"], "bundle": pa.array(answers, pa.binary())}
    )


def _build_tile_edges(members: pa.Table, ends: pa.Table) -> pa.Table:
    """The edges that start in a tile, with the positions of both ends, from the bundles of its members and ends."""
    points = unbundled(members["bundle"].to_pylist())
    others = [unbundled(ends["bundle"].to_pylist())] if len(ends) else []
    known = pa.concat_tables(
        [points.select(["id", "vector"]), *others], promote_options="permissive"
    )
    edges = points.select(["id", "vector"]).take(
        pc.list_parent_indices(points["neighbor_id"])
    )
    for name in ("neighbor_id", "strength"):
        edges = edges.append_column(name, pc.list_flatten(points[name]))
    edges = edges.append_column(
        "neighbor_vector",
        known["vector"].take(pc.index_in(edges["neighbor_id"], known["id"])),
    )
    return edges.append_column(
        "cell", pa.repeat(members["cell"][0], len(edges))
    ).drop_null()


def _compute_membership_strengths(distances: np.ndarray) -> np.ndarray:
    """Strengths that fall from 1 at the nearest neighbour and add up to log2 of the number of neighbours."""
    excess = distances - distances[:, :1]
    low = np.full((len(excess), 1), -20.0)
    high = np.full((len(excess), 1), 20.0)
    for _ in range(24):
        log_scale = (low + high) / 2
        strengths = np.exp(-excess / np.exp(log_scale))
        too_wide = strengths.sum(axis=1, keepdims=True) > math.log2(excess.shape[1] + 1)
        low = np.where(too_wide, low, log_scale)
        high = np.where(too_wide, log_scale, high)
    return strengths


def _find_density_peaks(neighbors: np.ndarray) -> np.ndarray:
    """Per row of repeated ``(rank, x, y)``: the mean position around the neighbour with most others close."""
    places = neighbors.reshape(len(neighbors), -1, 3)[:, :, 1:]
    apart = np.square(places[:, :, None] - places[:, None]).sum(axis=3)
    # What counts as close is the usual gap between these neighbours, so it follows the density of the layout.
    gap = np.median(np.sort(apart)[:, :, :2].max(axis=2), axis=1)
    support = np.exp(-apart / (2 * gap[:, None, None] + 1e-12))
    weights = support[
        np.arange(len(support)), support.sum(axis=2).argmax(axis=1), :, None
    ]
    return (weights * places).sum(axis=1) / weights.sum(axis=1)


def _fit_ab_params(min_dist: float) -> tuple[float, float]:
    """The a and b for which ``1 / (1 + a * d^2b)`` best follows 1 up to ``min_dist`` and exponential decay beyond."""
    d = np.linspace(0, 3, 100)[:, None, None]
    a, b = np.meshgrid(np.geomspace(0.1, 3, 120), np.linspace(0.7, 2, 131))
    errors = np.square(
        1 / (1 + a * d ** (2 * b)) - np.exp(-np.maximum(d - min_dist, 0))
    ).sum(axis=0)
    return float(a.flat[errors.argmin()]), float(b.flat[errors.argmin()])


def _to_complex(vectors: np.ndarray) -> np.ndarray:
    """Positions as complex numbers, so that one array operation moves both coordinates."""
    return vectors[:, 0] + 1j * vectors[:, 1]


def _sum_moves_per_point(
    points: np.ndarray, moves: np.ndarray, count: int
) -> np.ndarray:
    return np.bincount(points, moves.real, count) + 1j * np.bincount(
        points, moves.imag, count
    )


@dataclass(frozen=True)
class _TileOptimizer:
    """One sweep's work on a tile: sampled edges pull their ends together, and random points push them apart."""

    sweep: int
    rates: tuple[float, float]
    seed: int
    n_points: int
    a: float
    b: float
    masses: PointMasses

    def relax(self, edges: pa.Table) -> pa.Table:
        """The new ``(id, vector, strain)`` of the tile's points, given all edges that start at them.

        The step size runs from the first of the ``rates`` to the second. Strain is the loss that pulling lowers.
        """
        edges = edges.sort_by([("id", "ascending"), ("neighbor_id", "ascending")])
        ids, first_edges, sources = np.unique(
            edges["id"].to_numpy(), return_index=True, return_inverse=True
        )
        neighbors = edges["neighbor_id"].to_numpy()
        strengths = edges["strength"].to_numpy()
        n_own = len(ids)

        # One array holds the tile's moving points, then the other ends of its edges, then places in the masses outside.
        own = to_matrix(edges["vector"])[first_edges]
        outside = self.masses.without(own)
        n_outside = len(self.masses.keys)
        places = np.concatenate(
            [
                _to_complex(own),
                _to_complex(to_matrix(edges["neighbor_vector"])),
                np.zeros(n_outside),
            ]
        )
        targets = np.where(
            np.isin(neighbors, ids),
            np.searchsorted(ids, neighbors),
            n_own + np.arange(len(edges)),
        )
        random = np.random.default_rng(
            [self.seed, self.sweep, edges["cell"][0].as_py()]
        )

        for rate in np.linspace(*self.rates, EPOCHS_PER_SWEEP, endpoint=False):
            drawn = np.flatnonzero(random.random(len(edges)) < strengths)
            pulled = sources[drawn]
            pushed = np.repeat(sources[drawn], NEGATIVE_SAMPLE_RATE)
            # A pusher is any point of the whole layout. One outside the tile pushes from a place within its mass.
            places[-n_outside:] = random.permutation(
                _to_complex(outside.draw(n_outside, random))
            )
            pushers = random.integers(self.n_points, size=len(pushed))
            pushers = np.where(
                pushers < n_own, pushers, len(places) - 1 - pushers % n_outside
            )

            pulls = _sum_moves_per_point(
                pulled, self._pull(places[pulled] - places[targets[drawn]]), n_own
            )
            pushes = _sum_moves_per_point(
                pushed, self._push(places[pushed] - places[pushers]), n_own
            )
            places[:n_own] += rate * (pulls + pushes)

        moved = np.column_stack([places[:n_own].real, places[:n_own].imag])
        lengths = np.abs(places[sources] - places[targets])
        strain = np.bincount(
            sources, strengths * np.log1p(self.a * lengths ** (2 * self.b)), n_own
        )
        return pa.table(
            {
                "id": edges["id"].take(first_edges),
                "vector": to_arrow(moved),
                "strain": strain,
            }
        )

    def _pull(self, offset: np.ndarray) -> np.ndarray:
        square = offset.real**2 + offset.imag**2 + 1e-12
        power = self.a * square.astype(np.float32) ** self.b
        return offset * (-2 * self.b * power / (square * (1 + power)))

    def _push(self, offset: np.ndarray) -> np.ndarray:
        square = (offset.real**2 + offset.imag**2).astype(np.float32) + 1e-3
        return offset * np.minimum(
            2 * self.b / (square * (1 + self.a * square**self.b)),
            GRADIENT_CLIP / np.sqrt(square),
        )
