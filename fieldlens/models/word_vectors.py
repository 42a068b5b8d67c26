"""Skip-gram word vectors with negative sampling, from a corpus with an array of ``terms`` per document.

The model is never in one place. Terms are hashed into blocks, and the counted ``(term, context)`` pairs into the tiles
of two blocks. The tiles of one diagonal share no vector, so they train side by side without any averaging, and an epoch
takes all diagonals in turn (Gemulla et al., 2011). The number of blocks follows from the corpus alone, so the vectors
do not depend on the session.

A block's term vectors never leave their partition, and its tiles are shuffled there once. A round shuffles only the
context rows that its tiles have touched, each straight to its next use (after Yun et al., "NOMAD", 2014). The rounds
run on co-partitioned RDDs, because a DataFrame forgets its partitioning in a Python step and would move everything.
"""

from __future__ import annotations

import io
import logging
import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    stack,
    transform,
    xxhash64,
)

from fieldlens.models.skip_gram import (
    PAIRS,
    TERMS,
    Item,
    SkipGram,
    build_tile,
    departures,
)
from fieldlens.models.snapshots import CheckpointStore
from fieldlens.operators.corpus import count_terms
from fieldlens.operators.vectors import to_arrow
from fieldlens.runtime import SEED, materialize, create_local_df
from fieldlens.sources.store import Store

DIMENSION = 100
WINDOW = 5
EPOCHS = 10
MIN_COUNT = 2
# What one task holds: two blocks of 40 MB at 100 dimensions, and one tile of at most 96 MB.
BLOCK_TERMS = 100_000
TILE_PAIRS = 8_000_000
# Short of those limits, this many pairs times the cube of the blocks balances idle cores against further rounds.
ROUND_PAIRS = 40_000

_ROUNDS_PER_CHECKPOINT = 10
_ITEM_SCHEMA = "seat int, item binary"

log = logging.getLogger(__name__)


def build_vocabulary(corpus: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(term, n)`` for the terms that recur in documents long enough to give a term any context."""
    return count_terms(corpus.filter(size("terms") > 1)).filter(col("n") >= min_count)


def train_word_vectors(
    corpus: DataFrame,
    dimension: int = DIMENSION,
    window: int = WINDOW,
    epochs: int = EPOCHS,
    min_count: int = MIN_COUNT,
    block_terms: int = BLOCK_TERMS,
    seed: int = SEED,
    store: Store | None = None,
) -> DataFrame:
    """``(term, n, vector)`` for the whole :func:`vocabulary`. Contexts never cross documents.

    A ``store`` keeps the vectors, and the state at most once an epoch. For the same documents and settings, a later
    call reads the vectors from there or goes on from that state, with the very result of an unbroken run.
    """
    settings = {"settings": [dimension, window, epochs, min_count, block_terms, seed]}
    snapshots = store and CheckpointStore(
        store, settings | {"corpus": _compute_checksum(corpus)}
    )
    if snapshots and (finished := snapshots.result()) is not None:
        return finished

    terms = materialize(
        build_vocabulary(corpus, min_count).withColumn("key", xxhash64("term"))
    )
    n_terms, n_words = terms.agg(count("*"), F.sum("n")).first()
    if not n_terms:
        return create_local_df(
            corpus.sparkSession, [], "term string, n bigint, vector array<float>"
        )

    with Store.scratch(corpus.sparkSession) as scratch:
        counted = scratch.write("pairs", _count_cooccurrences(corpus, window))
        n_pairs = 2 * counted.count()
        needs = (
            2,
            n_terms / block_terms,
            math.sqrt(n_pairs / TILE_PAIRS),
            min(math.cbrt(n_pairs / ROUND_PAIRS), 64),
        )
        model = SkipGram(math.ceil(max(needs)), n_words, dimension, seed)
        log.info(
            "training %d terms on %d pairs in %d blocks",
            n_terms,
            n_pairs,
            model.n_blocks,
        )

        pairs = _assign_pairs_to_tiles(counted, model.n_blocks)
        n_done, state = snapshots.latest() if snapshots else (0, None)
        seats = (
            _restore_state(state, model.n_blocks)
            if n_done
            else _initialize_state(terms, pairs, model)
        )
        rounds = range(n_done, epochs * model.n_blocks)
        seats = _train(
            model,
            seats,
            _build_tiles(pairs, model.n_blocks, scratch),
            rounds,
            snapshots,
        )
        blocks = seats.flatMap(
            lambda item: [(pickle.dumps(item[1][1]),)] if item[1][0] == TERMS else []
        )
        vectors = blocks.toDF("block binary").mapInArrow(
            _to_vector_batches, "key bigint, vector array<float>"
        )
        named = terms.join(vectors, "key").select("term", "n", "vector")
        return snapshots.finish(named) if snapshots else materialize(named)


def _compute_checksum(corpus: DataFrame) -> str:
    """A sum over the documents, so that their order does not count and their repeats do."""
    return str(corpus.agg(F.sum(xxhash64("terms").cast("decimal(28)"))).first()[0])


def _count_cooccurrences(corpus: DataFrame, window: int) -> DataFrame:
    """Unordered pairs of keys with a ``weight`` that falls with distance, as under a window of random width."""
    keys = corpus.select(transform("terms", lambda term: xxhash64(term)).alias("keys"))
    gapped = keys.select("keys", explode(sequence(lit(1), lit(window))).alias("gap"))
    later = F.slice("keys", col("gap") + 1, size("keys"))
    forward = gapped.select(
        "gap", inline(arrays_zip("keys", later)).alias("first", "second")
    ).dropna()
    return forward.groupBy(
        least("first", "second").alias("a"), greatest("first", "second").alias("b")
    ).agg((F.sum(window + 1 - col("gap")) / window).cast("float").alias("weight"))


def _block_id(key: str, n_blocks: int) -> Column:
    return pmod(key, lit(n_blocks)).cast("int")


def _assign_pairs_to_tiles(counted: DataFrame, n_blocks: int) -> DataFrame:
    """Both directions of each pair, with the ``seat`` and the ``diagonal`` of their tile."""
    pairs = counted.select(
        stack(lit(2), "a", "b", "b", "a").alias("term", "context"), "weight"
    )
    seat = _block_id("term", n_blocks)
    return pairs.withColumns(
        {
            "seat": seat,
            "diagonal": pmod(_block_id("context", n_blocks) - seat, lit(n_blocks)),
        }
    )


def _build_tiles(pairs: DataFrame, n_blocks: int, scratch: Store) -> list[RDD[Item]]:
    """Per diagonal, its tiles at their seats. Later epochs read the first one's shuffle again."""

    def pack(tile: pa.Table) -> pa.Table:
        item = PAIRS, build_tile(
            *(tile[name].to_numpy() for name in ("term", "context", "weight"))
        )
        return tile.select(["seat", "diagonal"])[:1].append_column(
            "item", [[pickle.dumps(item)]]
        )

    packed = pairs.groupBy("seat", "diagonal").applyInArrow(
        pack, f"{_ITEM_SCHEMA}, diagonal int"
    )
    packed.write.partitionBy("diagonal").parquet(scratch.path("tiles"))
    stored = scratch.read("tiles", packed.schema)
    return [
        _to_partitioned_rdd(stored.filter(col("diagonal") == diagonal), n_blocks)
        for diagonal in range(n_blocks)
    ]


def _initialize_state(terms: DataFrame, pairs: DataFrame, model: SkipGram) -> RDD[Item]:
    """The untrained blocks. A context's itinerary has at most one entry per block, however frequent the term."""

    def start(members: pa.Table) -> pa.Table:
        seats, items = zip(
            *model.start(members["seat"][0].as_py(), members), strict=True
        )
        return pa.table(
            {"seat": np.int32(seats), "item": list(map(pickle.dumps, items))}
        )

    itineraries = pairs.groupBy(col("context").alias("key")).agg(
        collect_set("diagonal").alias("diagonals")
    )
    members = (
        terms.drop("term")
        .join(itineraries, "key", "left")
        .withColumn("seat", _block_id("key", model.n_blocks))
    )
    return _to_partitioned_rdd(
        members.groupBy("seat").applyInArrow(start, _ITEM_SCHEMA), model.n_blocks
    )


def _to_partitioned_rdd(items: DataFrame, n_blocks: int) -> RDD[Item]:
    return items.rdd.map(lambda row: (row.seat, pickle.loads(row.item))).partitionBy(
        n_blocks
    )


def _train(
    model: SkipGram,
    seats: RDD[Item],
    tiles: Sequence[RDD[Item]],
    rounds: range,
    snapshots: CheckpointStore | None,
) -> RDD[Item]:
    """The seats after the rounds. A lost seat is replayed from the last checkpoint and the rows sent to it since."""
    for numbers in batched(rounds, _ROUNDS_PER_CHECKPOINT):
        kept = []
        for number in numbers:
            arrivals = seats.mapPartitions(departures).partitionBy(model.n_blocks)
            # A union of equally partitioned RDDs puts their partitions side by side without a shuffle.
            present = seats.union(arrivals.union(tiles[number % model.n_blocks]))
            seats = present.mapPartitionsWithIndex(
                partial(model.train, number), preservesPartitioning=True
            )
            kept.append(seats.persist(StorageLevel.MEMORY_AND_DISK))
        try:
            seats.checkpoint()
            seats.count()
        finally:
            for state in kept:
                state.unpersist()
        n_done = numbers[-1] + 1
        log.info("finished round %d of %d", n_done, rounds.stop)
        if (
            snapshots
            and n_done < rounds.stop
            and n_done // model.n_blocks > numbers[0] // model.n_blocks
        ):
            snapshots.keep(
                n_done,
                seats.map(_serialize_item).toDF(
                    "seat int, kind string, diagonal int, rows binary"
                ),
            )
    return seats


def _serialize_item(item: Item) -> tuple[int, str, int | None, bytes]:
    """An item in NumPy's file format. Unlike a pickle, that is safe to load from a folder that others can write to."""
    seat, (kind, thing) = item
    diagonal, rows = (None, thing) if kind == TERMS else thing
    np.save(file := io.BytesIO(), rows)
    return seat, kind, diagonal, file.getvalue()


def _restore_state(state: DataFrame, n_blocks: int) -> RDD[Item]:
    def as_item(row: Row) -> Item:
        rows = np.load(io.BytesIO(row.rows))
        return row.seat, (row.kind, rows if row.kind == TERMS else (row.diagonal, rows))

    return state.rdd.map(as_item).partitionBy(n_blocks)


def _to_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(pickle.loads, batch["block"].to_pylist()):
            yield pa.record_batch(
                {"key": block["key"].copy(), "vector": to_arrow(block["vector"].copy())}
            )
