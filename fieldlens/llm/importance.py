"""Sample documents that resemble a target dataset using importance resampling on hashed n-grams (Xie et al., 2023).

The target and the corpus are each modelled as a smoothed distribution over hash buckets. A bucket's gain is the log
ratio of the two, and a document's weight is the sum of its features' gains. Adding Gumbel noise and taking the top
scores samples documents without replacement according to their weights. Gains and noise are fixed-point integers
(thousandths), so all sums are exact.

The texts are scanned twice and never shuffled. Arrow kernels tokenize and dictionary-encode them, so a checksum is
computed once per distinct word or n-gram in a batch slice rather than once per occurrence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    make_valid_utf8,
    sha2,
    substring,
    when,
)

from fieldlens.llm.batches import limit_arrow_batch_size, map_texts, iter_batch_slices
from fieldlens.llm.columns import named, text_or_empty
from fieldlens.llm.scratch import broadcast_ids_if_small, materialize
from fieldlens.operators.ordering import number_rows
from fieldlens.runtime import SEED, run_concurrently

MIN_WORDS = 20
# Fixed-point scale: gains and noise are log values multiplied by this factor and rounded down.
SCALE = 1000

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class HashedNgrams(NamedTuple):
    """Dictionary-encoded n-grams of a single length.

    ``buckets`` holds the hash bucket of each distinct n-gram, and ``indices`` maps each occurrence to an entry in
    ``buckets``. The occurrences in text ``i`` are ``indices[offsets[i]:offsets[i + 1]]``.
    """

    buckets: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes space-joined n-grams of 1 to ``max_n`` words into ``n_buckets`` buckets using CRC-32.

    Only A-Z are lowercased. A word is a sequence of ASCII letters, digits and non-ASCII characters.
    """

    max_n: int = 2
    n_buckets: int = 10_000

    def grams(self, texts: pa.Array) -> Iterator[HashedNgrams]:
        """Yield the hashed n-grams of ``texts`` for each length from 1 to ``max_n``."""
        # Separators are single bytes that never occur inside a multi-byte character, so splitting needs no decoding.
        token_lists = pc.split_pattern_regex(
            pc.ascii_lower(texts).cast(pa.large_binary()), _SEPARATORS
        )
        tokens = pc.list_flatten(token_lists)
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = pc.dictionary_encode(tokens.filter(is_word))
        row_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = encoded.indices.to_numpy()

        starts = np.arange(len(word_ids))
        indices = word_ids
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        for shift in range(self.max_n):
            if shift:
                # Encode each n-gram as a (prefix, last word) pair and compute its CRC incrementally from the prefix's.
                can_extend = (starts + shift < len(word_ids)) & (
                    row_ids.take(starts + shift, mode="clip") == row_ids[starts]
                )
                starts = starts[can_extend]
                pairs = pc.dictionary_encode(
                    indices[can_extend].astype(np.int64) << 32
                    | word_ids[starts + shift]
                )
                prefix_ids, last_word_ids = np.divmod(
                    pairs.dictionary.to_numpy(), 1 << 32
                )
                crc_inputs = zip(
                    vocabulary[last_word_ids],
                    checksums[prefix_ids].tolist(),
                    strict=True,
                )
                checksums = np.fromiter(
                    (zlib.crc32(b" " + word, crc) for word, crc in crc_inputs),
                    np.int64,
                    len(last_word_ids),
                )
                indices = pairs.indices.to_numpy()
            yield HashedNgrams(
                checksums % self.n_buckets,
                indices,
                np.searchsorted(row_ids[starts], np.arange(len(texts) + 1)),
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket across the ``text`` column, without truncating texts."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch_slice in (
                batch_slice
                for batch in batches
                for batch_slice in iter_batch_slices(batch, "text")
            ):
                for buckets, indices, _ in self.grams(batch_slice["text"]):
                    np.add.at(
                        counts, buckets, np.bincount(indices, minlength=len(buckets))
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        limit_arrow_batch_size(docs.sparkSession)
        partial_counts = docs.select(
            make_valid_utf8(text_or_empty()).alias("text")
        ).mapInArrow(count_partition, "bucket bigint, n bigint")
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, int)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model whose ``gains`` hold the scaled target-to-corpus log probability ratio of each bucket."""

    hashing: NgramHasher
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, hasher: NgramHasher = NgramHasher()
    ) -> ImportanceModel:
        """Fit the gains on all rows of ``target`` and ``docs`` with add-one smoothing. Either input may be empty."""
        source_counts, target_counts = run_concurrently(
            docs.sparkSession, [partial(hasher.count, df) for df in (docs, target)]
        )
        source_total, target_total = (
            float(counts.sum() + hasher.n_buckets)
            for counts in (source_counts, target_counts)
        )
        ratios = (
            (target_counts + 1.0)
            * source_total
            / ((source_counts + 1.0) * target_total)
        )
        return cls(hasher, np.floor(SCALE * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns plus ``n_words``, ``n_features`` and ``weight`` (0 for null or wordless text)."""

        def compute_weights(texts: pa.Array) -> list[pa.Array]:
            ngram_counts, weights = [], []
            for buckets, indices, offsets in self.hashing.grams(texts):
                cumulative_gains = np.cumulative_sum(
                    self.gains.take(buckets).take(indices), include_initial=True
                )
                ngram_counts.append(np.diff(offsets))
                weights.append(np.diff(cumulative_gains[offsets]))
            return [
                pa.array(ngram_counts[0]),
                pa.array(sum(ngram_counts)),
                pa.array(sum(weights)),
            ]

        return map_texts(
            docs,
            compute_weights,
            "n_words bigint, n_features bigint, weight bigint",
            keep,
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    hasher: NgramHasher = NgramHasher(),
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Among documents with at least ``min_words`` words, the top ``percent`` by score (count rounded down) are sampled and
    ranked from 1, with ties broken by the smaller id. All other rows have a null rank.

    Texts are never truncated, and a null text has no features. Duplicate rows are all counted, tie on score and get
    consecutive ranks. A row with a null id has a weight but null noise and score, so it is never sampled. Empty
    ``docs`` produce no rows; an empty ``target`` is treated as the uniform distribution. Other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    weighted = (
        ImportanceModel.fit(docs, target, hasher)
        .weigh(docs)
        .withColumn("doc_id", col("doc_id").cast("bigint"))
    )
    scored = materialize(
        weighted.withColumn("score", col("weight") + gumbel_noise(seed))
    )
    is_eligible = (col("n_words") >= min_words) & col("score").isNotNull()
    sample_size = percent * scored.filter(is_eligible).count() // 100
    ranked = number_rows(scored.filter(is_eligible), [desc("score"), "doc_id"], "place")
    rank = when(col("place") <= sample_size, col("place")).alias("rank")
    all_docs = ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    return all_docs.select("doc_id", "n_features", "weight", "score", rank)


def filter_sampled(docs: DataFrame, ranked_docs: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows with a non-null rank in ``ranked_docs``, the output of :func:`resample`.

    All columns are preserved. Rows that share an id are kept if any of them was sampled; null ids are dropped.
    """
    sampled_ids = materialize(
        ranked_docs.filter(col("rank").isNotNull()).select("doc_id")
    )
    return docs.join(broadcast_ids_if_small(sampled_ids), "doc_id", "left_semi").select(
        *map(named, docs.columns)
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-SCALE * log(-log(uniform)))
