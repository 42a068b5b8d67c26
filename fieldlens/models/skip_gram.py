"""Per-task logic for word vector training: run gradient descent on one tile and route its context rows.

Partition ``i`` always holds term block ``i``. On diagonal ``d`` it trains the tile of that block and context block
``i + d``. Each context row has a schedule bitmask (``itinerary``), one bit per diagonal on which a tile needs it. After
use, it is sent directly to the partition that needs it next, so a row that few tiles use is rarely shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlens.operators.vectors import iter_chunks

NEGATIVE_SAMPLES = 5
LEARNING_RATE = 0.1
# Terms above roughly this relative frequency are downweighted, as in word2vec's subsampling.
SUBSAMPLING_THRESHOLD = 1e-3
# Rows are emitted in chunks of this size, so a whole block is never read, copied or serialised at once in transit.
CHUNK_ROWS = 2048

# Item kinds in a partition: its term block, a tile's pairs, pending context rows and outgoing context rows.
TERMS = "terms"
PAIRS = "pairs"
WAITING = "waiting"
LEAVING = "leaving"

_STEP_PAIRS, _SHARED_NEGATIVES = 512, 32

# (partition ID, (kind, payload)). The payload for context rows includes the diagonal on which they are next needed.
Item = tuple[int, tuple[str, Any]]
# A tile's dictionary-encoded terms (distinct keys, index per pair), its contexts encoded likewise, and pair weights.
Tile = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram with negative sampling and AdaGrad, on a vocabulary partitioned into ``n_blocks``."""

    n_blocks: int
    n_words: int
    dimension: int
    seed: int

    def start(self, block_id: int, vocabulary: pa.Table) -> Iterator[Item]:
        """Initialise small random term vectors and zero context vectors for a block's ``(key, n, diagonals)``."""
        vocabulary = vocabulary.sort_by("key").combine_chunks()
        fields = [
            ("key", "i8"),
            ("n", "i8"),
            ("squares", "f8"),
            ("vector", "f4", (self.dimension,)),
        ]
        terms = np.zeros(len(vocabulary), fields)
        contexts = np.zeros(
            len(vocabulary), [*fields, ("itinerary", "u1", ((self.n_blocks + 7) // 8,))]
        )
        for name in ("key", "n"):
            terms[name] = contexts[name] = vocabulary[name].to_numpy()
        noise = np.random.default_rng([self.seed, block_id]).random(
            terms["vector"].shape, np.float32
        )
        terms["vector"] = (noise - 0.5) / self.dimension

        is_needed = np.zeros((len(vocabulary), self.n_blocks), bool)
        diagonals = vocabulary["diagonals"]
        is_needed[pc.list_parent_indices(diagonals), pc.list_flatten(diagonals)] = True
        contexts["itinerary"] = np.packbits(is_needed, axis=1)
        yield from (
            (block_id, (TERMS, chunk)) for chunk in iter_chunks(terms, CHUNK_ROWS)
        )
        yield from self._dispatch(contexts[is_needed.any(axis=1)], block_id, after=-1)

    def train(
        self, round_index: int, partition_id: int, items: Iterable[Item]
    ) -> Iterator[Item]:
        """Run one round on a partition and yield its new state, dropping rows sent out in the previous round."""
        diagonal = round_index % self.n_blocks
        payloads_by_kind = {TERMS: [], PAIRS: []}
        context_chunks = []
        for _, (kind, payload) in items:
            if kind == WAITING and payload[0] == diagonal:
                context_chunks.append(payload[1])
            elif kind == WAITING:
                yield partition_id, (WAITING, payload)
            elif kind != LEAVING:
                payloads_by_kind[kind].append(payload)
        terms = (
            _merge_chunks(payloads_by_kind[TERMS])
            if payloads_by_kind[TERMS]
            else np.empty(0)
        )
        if context_chunks:
            contexts = _merge_chunks(context_chunks)
            if len(terms):
                self._descend(
                    payloads_by_kind[PAIRS].pop(),
                    terms,
                    contexts,
                    np.random.default_rng([self.seed, round_index, partition_id]),
                )
            yield from self._dispatch(
                contexts, (partition_id + diagonal) % self.n_blocks, after=diagonal
            )
        yield from (
            (partition_id, (TERMS, chunk)) for chunk in iter_chunks(terms, CHUNK_ROWS)
        )

    def _dispatch(
        self, contexts: np.ndarray, block_id: int, after: int
    ) -> Iterator[Item]:
        """Route each row of a context block to the partition of the next diagonal that needs it."""
        is_needed = np.unpackbits(contexts["itinerary"], axis=1, count=self.n_blocks)
        next_diagonals = (
            after + 1 + np.roll(is_needed, -after - 1, axis=1).argmax(axis=1)
        ) % self.n_blocks
        for diagonal in np.unique(next_diagonals).tolist():
            for rows in iter_chunks(
                np.flatnonzero(next_diagonals == diagonal), CHUNK_ROWS
            ):
                yield (block_id - diagonal) % self.n_blocks, (
                    LEAVING,
                    (diagonal, contexts.take(rows)),
                )

    def _descend(
        self,
        pairs: Tile,
        terms: np.ndarray,
        contexts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train on a tile's pairs once in random order. Other per-pair arrays are computed per mini-batch."""
        term_keys, term_codes, context_keys, context_codes, pair_weights = pairs
        term_row_lookup, term_weights = self._find(term_keys, terms)
        context_row_lookup, context_weights = self._find(context_keys, contexts)
        order = np.flatnonzero(
            (term_weights > 0)[term_codes] & (context_weights > 0)[context_codes]
        )
        rng.shuffle(order)
        # A context can only be a negative sample in tiles that use it, so its sampling weight is scaled to compensate.
        noise_cdf = np.cumsum(
            contexts["n"] ** 0.75 / np.bitwise_count(contexts["itinerary"]).sum(axis=1)
        )
        term_optimizer = _AdaGrad(terms)
        context_optimizer = _AdaGrad(contexts)
        for batch in iter_chunks(order, _STEP_PAIRS):
            batch_terms = term_codes.take(batch)
            batch_contexts = context_codes.take(batch)
            term_rows = term_row_lookup.take(batch_terms)
            context_rows = context_row_lookup.take(batch_contexts)
            weights = (
                pair_weights.take(batch)
                * term_weights.take(batch_terms)
                * context_weights.take(batch_contexts)
            ).astype(np.float32)
            # Pairs in a mini-batch share their negative samples, which turns most of the work into matrix products.
            context_rows = np.append(
                context_rows,
                np.searchsorted(
                    noise_cdf, rng.random(_SHARED_NEGATIVES) * noise_cdf[-1]
                ),
            )
            term_vectors = term_optimizer.vectors.take(term_rows, axis=0)
            context_vectors = context_optimizer.vectors.take(context_rows, axis=0)
            positives = context_vectors[: len(batch)]
            negatives = context_vectors[len(batch) :]
            positive_coeffs = (weights * _sigmoid(-np.vecdot(term_vectors, positives)))[
                :, None
            ]
            negative_coeffs = _sigmoid(term_vectors @ negatives.T) * (
                weights[:, None] * (-NEGATIVE_SAMPLES / _SHARED_NEGATIVES)
            )
            # Reuse the copied context vectors as a buffer, first for the term gradients and then the context gradients.
            positives *= positive_coeffs
            positives += negative_coeffs @ negatives
            term_optimizer.move(term_rows, positives)
            np.multiply(positive_coeffs, term_vectors, out=positives)
            np.matmul(negative_coeffs.T, term_vectors, out=negatives)
            context_optimizer.move(context_rows, context_vectors)
        for block, optimizer in (
            (terms, term_optimizer),
            (contexts, context_optimizer),
        ):
            block["vector"], block["squares"] = optimizer.vectors, optimizer.squares

    def _find(
        self, keys: np.ndarray, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and weights of ``keys``. Weights are lower if frequent and 0 if out of vocabulary."""
        block_keys = block["key"].copy()
        rows = np.minimum(np.searchsorted(block_keys, keys), len(block_keys) - 1)
        threshold_ratio = SUBSAMPLING_THRESHOLD * self.n_words / block["n"]
        return rows, np.minimum(np.sqrt(threshold_ratio) + threshold_ratio, 1)[rows] * (
            block_keys[rows] == keys
        )


def build_tile(terms: np.ndarray, contexts: np.ndarray, weights: np.ndarray) -> Tile:
    """Dictionary-encode distinct key pairs and sort them by term and context."""
    encoded = []
    for keys in (terms, contexts):
        distinct = np.unique(keys)
        encoded += [
            distinct,
            pc.index_in(keys, pa.array(distinct))
            .to_numpy()
            .astype(np.min_scalar_type(len(distinct))),
        ]
    term_keys, term_codes, context_keys, context_codes = encoded
    order = np.lexsort((context_codes, term_codes))
    return (
        term_keys,
        term_codes[order],
        context_keys,
        context_codes[order],
        weights[order],
    )


def departures(items: Iterable[Item]) -> Iterator[Item]:
    """Return the outgoing context rows, relabelled as ``WAITING`` for their destination partition."""
    return (
        (partition_id, (WAITING, payload))
        for partition_id, (kind, payload) in items
        if kind == LEAVING
    )


def _merge_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    """Merge ``chunks`` into one array sorted by key. Empties the list to avoid holding rows in memory twice."""
    positions = np.argsort(
        np.argsort(np.concatenate([chunk["key"] for chunk in chunks]), kind="stable")
    )
    rows = np.empty(len(positions), chunks[0].dtype)
    # Copying records as raw bytes is much faster than copying them field by field.
    raw_dtype = np.dtype((np.void, rows.itemsize))
    while chunks:
        positions, chunk_positions = np.split(
            positions, [len(positions) - len(chunks[-1])]
        )
        rows.view(raw_dtype)[chunk_positions] = chunks.pop().view(raw_dtype)
    return rows


class _AdaGrad:
    """A working copy of a block's vectors, each with a learning rate that decays with its summed squared gradients."""

    def __init__(self, block: np.ndarray) -> None:
        # Unpickled arrays have their own dtype instance, which sends add.at down a path that is ten times slower.
        self.vectors = block["vector"].astype(np.float32, order="C")
        self.squares = block["squares"].astype(np.float64)
        # Adding two adjacent floats as one complex number gives the same result in half the operations.
        self._flat = self.vectors.reshape(-1).view(
            np.float32 if self.vectors.shape[1] % 2 else np.complex64
        )
        self._columns = np.arange(len(self._flat) // len(block))
        self._first_turns = np.empty(len(block), int)

    def move(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Update ``rows``, which may contain duplicates, in the direction of their ``gradients``."""
        np.add.at(
            self.squares,
            rows,
            np.vecdot(gradients, gradients).astype(np.float64) / gradients.shape[1],
        )
        gradients *= (LEARNING_RATE / np.sqrt(self.squares[rows] + 1e-12)).astype(
            np.float32
        )[:, None]
        # A row's first update is added as a whole vector. Only duplicates need the slower element-wise addition.
        positions = np.arange(len(rows))
        self._first_turns[rows] = len(rows)
        np.minimum.at(self._first_turns, rows, positions)
        first_positions = self._first_turns.take(rows)
        updated = gradients.take(first_positions, axis=0)
        updated += self.vectors.take(rows, axis=0)
        self.vectors[rows] = updated
        duplicates = np.flatnonzero(first_positions != positions)
        flat_indices = (
            rows.take(duplicates)[:, None] * len(self._columns) + self._columns
        )
        np.add.at(
            self._flat,
            flat_indices.ravel(),
            gradients.take(duplicates, axis=0).ravel().view(self._flat.dtype),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
