"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

An item matches a document if the document contains at least a ``threshold`` fraction of the item's distinct word
shingles. MinHash estimates Jaccard similarity, which is low between a short item and a long document. Following Zhu et
al., "LSH Ensemble", 2016, items are therefore partitioned by size, and each partition is compared with document windows
as long as its largest items. Containment then implies a known probability that an item shares a MinHash value with some
window, and each partition uses enough hash functions to make false negatives negligible. Every candidate is verified
against the document's full shingle set.

Word matching ignores case and punctuation. In scripts written without spaces, each character is treated as a word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from fieldlens.llm.batches import (
    WorkerSingleton,
    list_array,
    map_texts,
    concat_ranges,
    run_starts,
)
from fieldlens.llm.columns import (
    threshold_to_fraction,
    unique_column_name,
    named,
    text_or_empty,
)
from fieldlens.llm.scratch import materialize
from fieldlens.llm.shingles import RaggedArray, hash_normalized_words, hash_shingles
from fieldlens.operators.joins import join_lookup, union_all
from fieldlens.runtime import SEED

FALSE_NEGATIVE_RATE = 1e-9
MIN_WINDOW_SIZE = 16
# Maximum bytes of benchmark text per index. Larger benchmarks are searched in multiple passes.
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<item_id:bigint,containment:double>>"
_UNSPACED_SCRIPTS_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    keep: Sequence[str] = ("doc_id",),
    output: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus ``output``, the sorted ``(item_id, containment)`` matches for each ``text``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Its index is broadcast one block at a time, with one scan
    of the documents per block. An item shorter than ``shingle_size`` words matches wherever all its words appear
    consecutively, so filter out items short enough to occur in any text. Texts and items that are null or have no words
    never match. Duplicate items are reported once, and items without an ID are reported with a null ID. Each row is
    matched on its own full text, regardless of length or other columns. Empty ``docs`` produce no rows, and an empty
    benchmark produces no matches.
    """
    min_containment = threshold_to_fraction(threshold)
    passthrough_cols = [name for name in keep if name.lower() != output.lower()]
    digest_col, prior_matches_col, block_matches_col = (
        unique_column_name(docs, name) for name in ("digest", "earlier", "found")
    )

    def build_index(block: DataFrame) -> WorkerSingleton:
        return WorkerSingleton(
            docs.sparkSession,
            _BenchmarkIndex,
            block.toArrow(),
            min_containment,
            shingle_size,
        )

    def search(
        df: DataFrame, index: WorkerSingleton, columns: Sequence[str]
    ) -> DataFrame:
        return map_texts(
            df,
            lambda texts: [index.get().search(texts)],
            f"{block_matches_col} {_MATCHES_TYPE}",
            columns,
        )

    # For every block except the last, materialize only the matches, keyed by the digest of the document text.
    *prior_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    keyed_df = docs.withColumn(digest_col, unhex(sha2(text_or_empty(), 256)))
    match_dfs = []
    for index in map(build_index, prior_blocks):
        match_dfs.append(
            materialize(
                search(keyed_df, index, [digest_col])
                .select(digest_col, explode(block_matches_col).alias(prior_matches_col))
                .distinct()
            )
        )
        index.release()
    if match_dfs:
        keyed_df = join_lookup(
            keyed_df,
            union_all(match_dfs)
            .groupBy(digest_col)
            .agg(collect_set(prior_matches_col).alias(prior_matches_col)),
            digest_col,
        )
    else:
        keyed_df = keyed_df.withColumn(prior_matches_col, F.array().cast(_MATCHES_TYPE))
    matches = sort_array(
        array_union(block_matches_col, coalesce(prior_matches_col, block_matches_col))
    )
    return search(
        keyed_df, build_index(last_block), [*passthrough_cols, prior_matches_col]
    ).select(*map(named, passthrough_cols), matches.alias(output))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Drop the rows for which :func:`find_benchmark_matches` finds a match and return the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    annotated_df = find_benchmark_matches(
        docs, benchmark, threshold, shingle_size, keep=docs.columns, output=matches_col
    )
    return annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into the fewest blocks of about ``block_bytes``, based on their measured size."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    items_df = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), text
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text").cast("bigint") + 16)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    ]


def _tokenize_and_hash(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    return hash_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS_PATTERN, r" \0 ")
    )


class _SizePartition:
    """MinHash index of the items that have at most ``window_size`` shingles and are not in a smaller partition."""

    def __init__(
        self,
        item_indices: np.ndarray,
        shingle_sets: RaggedArray,
        window_size: int,
        min_containment: Fraction,
    ) -> None:
        self._window = window_size
        # An item's minimum-hash shingle is in the document with probability `min_containment`. It is then also the
        # minimum of its window, unless another shingle in the window hashes lower than all of the item's shingles.
        min_set_size = int(shingle_sets.sizes.min())
        collision_prob = (
            float(min_containment) * min_set_size / (min_set_size + window_size)
        )
        # A single shingle is always the minimum of a window of size one, so one hash function is enough.
        n_hashes = (
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
            if window_size > 1
            else 1
        )
        self._hashes = (
            np.random.default_rng(SEED).integers(
                1 << 32, size=(n_hashes, 2), dtype=np.uint32
            )
            | 1
        )

        shingle_hashes = shingle_sets.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(a * shingle_hashes + b, shingle_sets.offsets[:-1])
                for a, b in self._hashes
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._members = item_indices[order % len(item_indices)].astype(np.int32)
        # Nearly all lookups miss, and one probe of this bitmap prefilter rejects them faster than a binary search.
        self._mask = np.uint32((1 << min((32 * len(keys)).bit_length(), 25)) - 1)
        self._maybe = np.zeros(self._mask + 1, bool)
        self._maybe[minhashes & self._mask] = True

    def candidates(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle positions and item indices where an item shares a MinHash value with the enclosing window."""
        n_windows = -(-len(shingles) // self._window)
        padded = np.pad(
            shingles.astype(np.uint32),
            (0, n_windows * self._window - len(shingles)),
            "edge",
        )
        windows = np.ascontiguousarray(padded.reshape(n_windows, self._window).T)
        minhashes = np.stack([(a * windows + b).min(axis=0) for a, b in self._hashes])

        hash_indices, window_indices = np.nonzero(
            self._maybe.take(minhashes & self._mask)
        )
        keys = hash_indices << 32 | minhashes[hash_indices, window_indices]
        starts = np.searchsorted(self._keys, keys)
        n_items = np.searchsorted(self._keys, keys, "right") - starts
        hash_indices, window_indices, starts, n_items = (
            array[n_items > 0]
            for array in (hash_indices, window_indices, starts, n_items)
        )
        a, b = self._hashes[hash_indices].T
        positions = window_indices * self._window + (
            a * windows[:, window_indices] + b
        ).argmin(axis=0)
        return (
            np.repeat(positions, n_items),
            self._members[concat_ranges(starts, n_items)],
        )


class _ShingleWidthIndex:
    """Containment index of the items whose shingles have ``shingle_size`` words."""

    def __init__(
        self,
        item_words: RaggedArray,
        item_indices: np.ndarray,
        shingle_size: int,
        min_containment: Fraction,
    ) -> None:
        self._members = item_indices
        self._width = shingle_size
        self._share = min_containment
        self._sets = hash_shingles(
            item_words.take(item_indices), shingle_size, keep_short=False
        ).distinct()
        set_sizes = self._sets.sizes
        window_sizes = np.where(
            set_sizes > 1,
            1
            << np.ceil(np.log2(np.maximum(set_sizes, MIN_WINDOW_SIZE))).astype(
                np.int64
            ),
            1,
        )
        indices_by_size = {
            size: np.flatnonzero(window_sizes == size)
            for size in np.unique(window_sizes).tolist()
        }
        self._partitions = [
            _SizePartition(indices, self._sets.take(indices), size, min_containment)
            for size, indices in indices_by_size.items()
        ]

    def search(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, item index and containment score of every match."""
        shingles = hash_shingles(words, self._width, keep_short=False)
        n_items = len(self._members)
        candidate_pairs = [np.empty(0, np.int64)]
        for partition in self._partitions if len(shingles.values) else ():
            positions, item_indices = partition.candidates(shingles.values)
            candidate_pairs.append(
                (np.searchsorted(shingles.offsets, positions, "right") - 1) * n_items
                + item_indices
            )
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(candidate_pairs)), n_items
        )

        overlap_counts, item_sizes = np.zeros((2, len(doc_indices)), np.int64)
        for start, end in pairwise([*run_starts(doc_indices), len(doc_indices)]):
            doc_shingles = np.sort(shingles.row(doc_indices[start]))
            item_shingles = self._sets.take(item_indices[start:end])
            is_shared = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles.values), mode="clip"
                )
                == item_shingles.values
            )
            overlap_counts[start:end], item_sizes[start:end] = (
                np.add.reduceat(is_shared, item_shingles.offsets[:-1]),
                item_shingles.sizes,
            )
        is_match = (
            overlap_counts * self._share.denominator
            >= item_sizes * self._share.numerator
        )
        return (
            doc_indices[is_match],
            self._members[item_indices[is_match]],
            overlap_counts[is_match] / item_sizes[is_match],
        )


class _BenchmarkIndex:
    """Containment index of one benchmark block. Items shorter than ``shingle_size`` words form a single shingle."""

    def __init__(
        self, items: pa.Table, min_containment: Fraction, shingle_size: int
    ) -> None:
        self._ids = items["item_id"].combine_chunks()
        words = _tokenize_and_hash(items["text"])
        widths = np.minimum(words.sizes, shingle_size)
        distinct_widths = np.unique(widths[widths > 0]).tolist()
        self._indexes = [
            _ShingleWidthIndex(
                words, np.flatnonzero(widths == width), width, min_containment
            )
            for width in distinct_widths
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching benchmark items for each text."""
        words = _tokenize_and_hash(texts)
        empty_result = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        results = zip(
            empty_result, *(index.search(words) for index in self._indexes), strict=True
        )
        doc_indices, item_indices, containments = map(np.concatenate, results)
        order = np.argsort(doc_indices)
        matches = pa.StructArray.from_arrays(
            [self._ids.take(item_indices[order]), containments[order]],
            ["item_id", "containment"],
        )
        return list_array(
            matches, np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
        )
