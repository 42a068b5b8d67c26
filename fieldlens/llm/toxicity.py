"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Labelled rows are hash-partitioned into shards of bounded size, which train in parallel from a common state and are
averaged after each epoch (iterative parameter mixing, McDonald et al., 2010). The L1 penalty keeps the weights sparse
and the number of hash buckets bounds their count, so the model is broadcast and scoring needs no shuffle.

Word matching ignores case and punctuation. Each feature counts once per text, regardless of its frequency.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fieldlens.llm.batches import (
    WorkerSingleton,
    limit_arrow_batch_size,
    map_texts,
    run_starts,
    iter_batch_slices,
)
from fieldlens.llm.columns import named, text_or_empty
from fieldlens.llm.ftrl import FtrlState, FtrlParams, FtrlLearner
from fieldlens.llm.scratch import scratch
from fieldlens.llm.shingles import GOLDEN_RATIO_64, hash_normalized_words, mix64
from fieldlens.operators.vectors import seeded_uniform
from fieldlens.runtime import SEED, cached
from fieldlens.sources.store import Store

EPOCHS = 5
FOLDS = 5
# Cap on training labels. They are broadcast (about 50 MB as a hash table) to avoid shuffling unlabelled text.
MAX_LABELS = 1_000_000
# Bytes of training text per shard. A word must be discriminative within a shard to get a non-zero weight.
SHARD_BYTES = 32 << 20
# A shard emits only the coordinates that have reached this fraction of the L1 threshold.
ADMITTED_FRACTION = 0.1

_SUM_SCALE = float(1 << 20)

log = logging.getLogger(__name__)


class SparseExamples(NamedTuple):
    """A CSR matrix with one row per text: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``max_n`` words, and skip-bigrams with a gap of 1 to ``max_skip`` words.

    Unigrams and multi-word features each get ``2 ** bits`` buckets, so the many rare bigrams never collide with an
    informative unigram. In a text of ``usual_words`` words, a unigram has value 1 and a multi-word feature has
    ``phrase_value``. Values scale with the inverse square root of the text length, so that length alone does not make
    a text score as toxic. The last bucket is the bias term.
    """

    bits: int = 22
    max_n: int = 2
    max_skip: int = 2
    phrase_value: float = 0.25
    usual_words: int = 100

    @property
    def n_buckets(self) -> int:
        """The dimension of the feature space, including the bias term."""
        return (2 << self.bits) + 1

    def of(self, texts: pa.Array) -> SparseExamples:
        """Return the distinct features of each text, sorted by bucket."""
        words = hash_normalized_words(texts)
        row_keys = np.arange(len(texts) + 1) << 32
        word_row_keys = np.repeat(row_keys[:-1], words.sizes)

        def pack_keys(hashes: np.ndarray, span: int) -> np.ndarray:
            """Pack row and bucket into one integer, for features whose first and last words are ``span`` apart."""
            first_word_rows = word_row_keys[: len(hashes)]
            bucket = (hashes >> (64 - self.bits)).view(np.int64) + (
                min(span, 1) << self.bits
            )
            return (first_word_rows | bucket)[first_word_rows == word_row_keys[span:]]

        ngram_hashes = words.values
        key_arrays = [row_keys[:-1] | self.n_buckets - 1, pack_keys(words.values, 0)]
        for span in range(1, self.max_n):
            ngram_hashes = mix64(
                ngram_hashes[:-1] * GOLDEN_RATIO_64 + words.values[span:]
            )
            key_arrays.append(pack_keys(ngram_hashes, span))
        first_word_hashes = mix64(words.values)
        key_arrays += [
            pack_keys(mix64(first_word_hashes[:-span] + words.values[span:]), span)
            for span in range(2, self.max_skip + 2)
        ]

        feature_keys = np.sort(np.concatenate(key_arrays))
        feature_keys = feature_keys[run_starts(feature_keys)]
        buckets = feature_keys.astype(np.int32)
        offsets = np.searchsorted(feature_keys, row_keys)
        scale = np.sqrt(
            self.usual_words / np.maximum(words.sizes, self.usual_words / 5)
        ).astype(np.float32)
        values = np.repeat(scale, np.diff(offsets))
        values[buckets >> self.bits == 1] *= self.phrase_value
        values[offsets[1:] - 1] = 1
        return SparseExamples(buckets, values, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model, stored as its non-zero ``weights`` and their ``buckets``."""

    features: FeatureHasher
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label: str = "toxic",
        features: FeatureHasher = FeatureHasher(),
        ftrl: FtrlParams = FtrlParams(),
        epochs: int = EPOCHS,
        shard_bytes: int = SHARD_BYTES,
    ) -> ToxicityModel:
        """Train on the full ``text`` of every row whose ``label`` is 0 or 1. Other columns are ignored.

        Null text is treated as empty. Rows are deduplicated by text and label, so a large group of duplicates neither
        skews a shard nor dominates training. The model does not depend on row order or partitioning. With no
        labelled rows, it has no weights and scores every text 0.5.
        """
        train_df = labelled_df.filter(col(label).isin(0, 1))
        train_df = train_df.select(
            make_valid_utf8(text_or_empty()).alias("text"),
            col(label).cast("int").alias("label"),
        )
        state = FtrlState.none()
        example_hash = xxhash64(lit(SEED), "text", "label")
        limit_arrow_batch_size(labelled_df.sparkSession)
        with scratch(labelled_df.sparkSession) as materialize:
            examples_df = materialize(
                train_df.distinct().withColumns(
                    {"lot": example_hash, "n_bytes": octet_length("text")}
                )
            )
            n_shards = math.ceil(
                (examples_df.agg(F.sum("n_bytes")).first()[0] or 1) / shard_bytes
            )
            sharded_df = examples_df.drop("n_bytes").withColumn(
                "shard", pmod("lot", lit(n_shards)).cast("int")
            )
            with cached(sharded_df.repartitionById(n_shards, "shard")) as shards_df:
                for epoch in range(1, epochs + 1):
                    state = _train_averaged_epoch(shards_df, features, ftrl, state)
                    log.info(
                        "epoch %d leaves %d weights",
                        epoch,
                        np.count_nonzero(ftrl.weights(state.z, state.n)),
                    )
        weights = ftrl.weights(state.z, state.n)
        return cls(features, state.bucket[weights != 0], weights[weights != 0])

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, a ``score`` in [0, 1] per ``text``, and ``predicted`` (1 if score >= 0.5).

        The score depends only on the text, so duplicate rows get the same score. Null texts and texts with no words
        are scored by the bias alone. Each text is one example, regardless of length. Columns in ``keep`` that share a
        name with an output column are replaced.
        """
        features = self.features
        dense_weights = WorkerSingleton(
            docs.sparkSession,
            _to_dense_weights,
            features.n_buckets,
            self.buckets,
            self.weights,
        )

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            buckets, values, offsets = features.of(texts)
            margins = np.add.reduceat(
                dense_weights.get()[buckets] * values, offsets[:-1], dtype=float
            )
            return [pa.array(np.exp(-np.logaddexp(0, -margins)))]

        scored_df = map_texts(docs, score_batch, "score double", keep)
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, with all columns and without a shuffle."""
        packed_df = docs.select(struct(*map(named, docs.columns)).alias("row"), "text")
        return (
            self.score(packed_df, keep=["row"])
            .filter(col("score") < threshold)
            .select("row.*")
        )

    def save(self, store: Store, name: str = "toxicity_model") -> None:
        """Save the model as a single small parameters document."""
        store.write_parameters(name, asdict(self))

    @classmethod
    def load(cls, store: Store, name: str = "toxicity_model") -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        params = store.read_parameters(name)
        return cls(
            FeatureHasher(**params["features"]),
            np.int32(params["buckets"]),
            np.float32(params["weights"]),
        )


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1, taking the maximum label per document.

    If more than ``max_labels`` ids are labelled, approximately that many are sampled by id hash.
    """
    valid_labels_df = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )
    sampled_labels_df = valid_labels_df.filter(
        seeded_uniform("doc_id", SEED) < max_labels / max(valid_labels_df.count(), 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .drop("doc_id")
    )


def is_held_out(folds: int = FOLDS) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is a multiple of ``folds``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def _train_averaged_epoch(
    shards_df: DataFrame,
    features: FeatureHasher,
    ftrl: FtrlParams,
    initial_state: FtrlState,
) -> FtrlState:
    """Train each non-empty shard for one epoch from ``initial_state`` and return the mean of the resulting states."""
    broadcast_state = shards_df.sparkSession.sparkContext.broadcast(
        tuple(initial_state)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        learner = FtrlLearner(
            ftrl, features.n_buckets, FtrlState(*broadcast_state.value)
        )
        for chunk in (
            chunk
            for batch in shard.sort_by("lot").to_batches()
            for chunk in iter_batch_slices(batch, "text")
        ):
            buckets, values, offsets = features.of(chunk["text"])
            for (start, end), label in zip(
                pairwise(offsets.tolist()), chunk["label"].to_pylist(), strict=True
            ):
                learner.learn(buckets[start:end], values[start:end], label)
        # Bucket -1 is a sentinel whose n sums to the number of shards.
        sentinel = FtrlState(np.int32([-1]), np.float32([0]), np.float32([1]))
        state = map(
            np.append, sentinel, learner.coordinates(ADMITTED_FRACTION * ftrl.l1)
        )
        return pa.table(list(state), FtrlState._fields)

    states_df = shards_df.groupBy("shard").applyInArrow(
        train_shard, "bucket int, z float, n float"
    )
    # Sum as fixed-point integers so that the result does not depend on aggregation order.
    sum_exprs = [
        F.sum((col(name) * _SUM_SCALE).cast("bigint")).alias(name)
        for name in ("z", "n")
    ]
    totals = states_df.groupBy("bucket").agg(*sum_exprs).toArrow().sort_by("bucket")
    broadcast_state.destroy()
    bucket, z, n = (totals[name].to_numpy() for name in FtrlState._fields)
    return (
        FtrlState(bucket[1:], *(np.float32(total[1:] / n[0]) for total in (z, n)))
        if len(totals)
        else initial_state
    )


def _to_dense_weights(
    n_buckets: int, buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    dense_weights = np.zeros(n_buckets, np.float32)
    dense_weights[buckets] = weights
    return dense_weights
