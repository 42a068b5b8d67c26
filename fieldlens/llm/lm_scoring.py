"""Document scoring by cross-entropy difference between a target and a background n-gram model.

This is the selection criterion of Moore and Lewis, "Intelligent selection of language model training data", 2010. The
target model is trained on known high-quality documents, and the background model on the full corpus. To keep them
comparable, both use the same order, smoothing and vocabulary (every word in the corpus), and the background counts are
scaled to the size of the target. Scoring is leave-one-out: a document's own counts are excluded from both models.

Both models stay distributed. Document batches send their n-gram counts to shards and receive the global totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldlens.llm.batches import reduce_runs, run_starts
from fieldlens.llm.columns import text_or_empty
from fieldlens.llm.parcels import (
    BATCH_BYTES,
    FAN_OUT,
    PACKED_RECORDS_SCHEMA,
    DocumentBatches,
    DistributedCounter,
)
from fieldlens.llm.scratch import materialize
from fieldlens.llm.shingles import GOLDEN_RATIO_64, hash_words, mix64

# Dirichlet smoothing strength: the number of context observations that carry the same weight as the next lower order.
PRIOR_WEIGHT = 500.0

_RESULT_SCHEMA = "doc_id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double, score double"
_SIZE_COLUMNS = ("n_target_tokens", "n_tokens", "n_words")
_BOUNDARY_TOKEN = GOLDEN_RATIO_64


def score_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior_weight: float = PRIOR_WEIGHT,
    batch_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's loss in bits per token under both models, with ``score`` as target minus background loss.

    Lower scores indicate greater similarity to the target set: the rows whose ``doc_id`` is in ``target_ids``. Text is
    split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Unigrams use add-one smoothing;
    each higher order uses the next lower order as a prior with weight ``prior_weight``.

    A null or blank text has no tokens and null losses. Rows with a null id are scored but never belong to the target
    set. Duplicate rows are all counted. With an empty target set, both models are uniform and all scores are 0. Other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("the order must be at least 1, and the prior weight positive")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty().cast("binary").alias("text"))
    # Add target ids to their documents' batches as null-text marker rows to avoid a join against the full corpus.
    target_markers = target_ids.select(doc_id).dropna().distinct()
    batches = DocumentBatches.of(
        texts.unionByName(target_markers, allowMissingColumns=True), batch_bytes
    )
    counter = DistributedCounter(batches.count, fan_out)

    def count_ngrams(batch_id: int, batch: pa.Table) -> pa.Table:
        ngrams = _NgramBatch.of(batch, order)
        target_counts = np.bincount(
            ngrams.slots[:, ngrams.is_target[ngrams.rows]].ravel(),
            minlength=len(ngrams.keys),
        )
        return counter.report(
            batch_id, ngrams.keys, target_counts, np.bincount(ngrams.slots.ravel())
        )

    def aggregate_shard(packed_records: pa.Table) -> pa.Table:
        records = counter.reports.unpack(packed_records)
        unigrams = records[records["key"] % 2 == 1]
        sizes = (
            *unigrams["counts"].sum(axis=0, dtype=np.int64),
            len(run_starts(np.sort(unigrams["key"]))),
        )
        summary = pa.table(
            [pa.array([size], pa.int64()) for size in sizes], list(_SIZE_COLUMNS)
        )
        return pa.concat_tables(
            [counter.reply(records), summary], promote_options="default"
        )

    partial_counts = batches.map(count_ngrams, PACKED_RECORDS_SCHEMA)
    shards = counter.gather(partial_counts)
    aggregated = materialize(
        shards.applyInArrow(
            aggregate_shard,
            ", ".join(
                [PACKED_RECORDS_SCHEMA, *(f"{name} bigint" for name in _SIZE_COLUMNS)]
            ),
        )
    )
    model_params = _ModelParams(
        order,
        prior_weight,
        *(size or 0 for size in aggregated.agg(*map(F.sum, _SIZE_COLUMNS)).first()),
    )
    replies = counter.hand_down(
        aggregated.filter(col("address").isNotNull()).select("address", "parcel"),
        partial_counts,
    )
    return batches.receive(counter.replies, replies, model_params.score, _RESULT_SCHEMA)


class _NgramBatch(NamedTuple):
    """A batch flattened into one token stream. Boundary tokens end each document and pad the next one's context."""

    doc_ids: pa.ChunkedArray
    is_target: np.ndarray
    rows: np.ndarray  # document index of each position
    is_scored: (
        np.ndarray
    )  # true for words and for the first boundary token of each document
    keys: (
        np.ndarray
    )  # sorted distinct n-gram keys of all orders; odd for unigrams, even for higher orders
    slots: (
        np.ndarray
    )  # for each order and position, the index into `keys` of the n-gram that ends there

    @classmethod
    def of(cls, batch: pa.Table, order: int) -> _NgramBatch:
        docs = batch.filter(batch["text"].is_valid())
        target_ids = batch.filter(batch["text"].is_null())["doc_id"].combine_chunks()
        words = hash_words(docs["text"])
        n_boundaries = np.where(words.sizes > 0, max(order - 1, 1), 0)
        tokens = np.insert(
            words.values, np.repeat(words.offsets[1:], n_boundaries), _BOUNDARY_TOKEN
        )
        hashes = [tokens]
        while len(hashes) < order:
            hashes.append(mix64(np.roll(hashes[-1], 1) * GOLDEN_RATIO_64 + tokens))
        tagged_hashes = np.stack(hashes) << 1
        tagged_hashes[0] |= 1
        keys, key_indices = np.unique(tagged_hashes, return_inverse=True)
        doc_indices = np.repeat(np.arange(len(docs)), words.sizes + n_boundaries)
        is_scored = (tokens != _BOUNDARY_TOKEN) | (
            np.roll(tokens, 1) != _BOUNDARY_TOKEN
        )
        is_target = pc.is_in(docs["doc_id"], target_ids).to_numpy().astype(bool)
        return cls(
            docs["doc_id"],
            is_target,
            doc_indices,
            is_scored,
            keys,
            key_indices.reshape(tagged_hashes.shape),
        )

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram at each position."""
        doc_ngram_keys = self.rows * len(self.keys) + key_indices
        sort_order = np.argsort(doc_ngram_keys)
        counts = np.ones(len(doc_ngram_keys), np.int64)
        counts[sort_order] = reduce_runs(
            np.add, counts, run_starts(doc_ngram_keys[sort_order])
        )
        return counts


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus statistics of both models, excluding the n-gram counts."""

    order: int
    prior_weight: float
    n_target_tokens: int
    n_tokens: int
    n_words: int

    def score(self, _: int, batch: pa.Table, replies: np.ndarray) -> pa.Table:
        """Score the documents in one batch using the corpus-wide counts of its n-grams."""
        ngrams = _NgramBatch.of(batch, self.order)
        target_counts, corpus_counts = DistributedCounter.totals(replies)
        doc_counts_by_order = [
            ngrams.own_counts(key_indices) for key_indices in ngrams.slots
        ]
        doc_indices = ngrams.rows[ngrams.is_scored]
        n_tokens = np.bincount(doc_indices, minlength=len(ngrams.doc_ids))

        def mean_loss(
            totals: np.ndarray, n_train_tokens: int, in_train_set: np.ndarray
        ) -> np.ndarray:
            scale = self.n_target_tokens / max(n_train_tokens, 1)
            context_counts = (
                n_train_tokens - in_train_set * np.bincount(ngrams.rows)[ngrams.rows]
            )
            prob = 1 / max(self.n_words, 1)
            weight = self.n_words
            for key_indices, doc_counts in zip(
                ngrams.slots, doc_counts_by_order, strict=True
            ):
                counts = totals[key_indices]
                prob = (
                    scale * (counts - in_train_set * doc_counts) + weight * prob
                ) / (scale * context_counts + weight)
                context_counts = np.roll(counts, 1) - in_train_set * np.roll(
                    doc_counts, 1
                )
                weight = self.prior_weight
            return np.bincount(
                doc_indices, -np.log2(prob[ngrams.is_scored]), len(n_tokens)
            ) / np.maximum(n_tokens, 1)

        target_loss = mean_loss(
            target_counts, self.n_target_tokens, ngrams.is_target[ngrams.rows]
        )
        background_loss = mean_loss(corpus_counts, self.n_tokens, np.True_)
        losses = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        masked_losses = {
            name: pa.array(values, mask=n_tokens == 0)
            for name, values in losses.items()
        }
        return pa.table(
            {
                "doc_id": ngrams.doc_ids,
                "is_target": ngrams.is_target,
                "n_tokens": n_tokens,
                **masked_losses,
            }
        )
