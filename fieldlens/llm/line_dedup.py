"""Near-duplicate line removal using an exact set-similarity join, implemented with Spark built-in functions only.

A line's tokens are its distinct words, without normalization. A line is removed if its Jaccard similarity to any
earlier line in the input meets the threshold. Lines are ordered by ``doc_id`` and then by line number.

Identical token sets are deduplicated with a single aggregation. The distinct sets are joined as in Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008: with tokens sorted by ascending frequency, similar
sets share a prefix token, and their sizes and that token's positions bound their overlap. A parity sketch of each set
provides another bound. Candidates that pass all filters are verified against the original words.

Short lines, such as log lines, may contain only frequent tokens. Similar sets also share a second token when the
prefix is extended by one, so a frequent token is combined with each later prefix token to form a composite join key.
This reduces skew by spreading its postings over many keys.

One earlier match is enough to remove a line. Lines are therefore compared with the earliest postings of their tokens
first, and only unmatched lines continue to progressively larger ranges. This avoids enumerating all pairs in a large
cluster of similar lines.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldlens.llm.columns import (
    threshold_to_fraction,
    unique_column_name,
    evaluate_once,
    split_lines,
    named,
    split_on_whitespace,
    text_or_empty,
    split_words,
)
from fieldlens.llm.scratch import (
    Materializer,
    broadcast_ids_if_small,
    scratch,
    materialize,
)
from fieldlens.operators.joins import union_all
from fieldlens.runtime import cached

# Count tokens in hash buckets so the frequency table has a fixed size. The join is exact under any token ordering.
FREQUENCY_BUCKETS = 1 << 18
# Pack 2 ** 3 bucket counters into each row. Fewer, wider rows fit in the CPU cache and are cheaper to shuffle.
COUNTER_BITS = 3
FIRST_PARTNERS, PARTNER_GROWTH = 1, 32
# Sets with at least this many tokens use a 128-bit sketch, because 64 bits no longer distinguish unrelated sets.
WIDE_SKETCH_TOKENS = 72
# A token is frequent if its bucket has this many times the mean count. Only sets under 2 ** 5 tokens use token pairs.
COMMON_FACTOR, PAIRED_CLASSES = 64, 5

# A line is keyed by its document and slot: the line number in the upper 32 bits, a hash of the line in the lower 32.
_LINE_KEY = ["doc_id", "slot"]
_TOKEN_SET_KEY = ["set_hash", "parity"]
_BIT_MASKS = [*(1 << bit for bit in range(63)), -1 << 63]

log = logging.getLogger(__name__)


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and zero-based ``removed_lines``.

    Lines are split on line feeds, and blank lines are always kept. A null text stays null and has no lines. Rows with
    the same id are interleaved by line number, so duplicate rows get the same result. Rows with a null id cannot be
    ordered, so they are left unchanged and never cause other lines to be removed. Other columns are ignored. Texts and
    lines are never truncated, and empty input returns no rows.
    """
    annotated = _with_removed_slots(docs.select("doc_id", "text"), "slots", threshold)
    lines, slots = col("lines"), col("slots")
    removed_slots = when(
        slots.isNotNull(), array_intersect(_encode_slots(lines), slots)
    )
    line_numbers = coalesce(
        transform(removed_slots, _line_number), array().cast("array<int>")
    )
    return (
        annotated.withColumn("lines", split_lines(col("text")))
        .withColumn("removed_lines", line_numbers)
        .select(
            "doc_id",
            _remove_lines(col("text"), lines, slots).alias("text"),
            coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
            F.size("removed_lines").cast("bigint").alias("n_removed"),
            "removed_lines",
        )
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Return all columns of ``docs``, with ``text`` deduplicated as in :func:`dedup_lines`.

    Documents that lose lines and are left with fewer than ``min_words`` words are dropped.
    """
    slots_col = unique_column_name(docs, "slots")
    text = col("text")
    annotated = _with_removed_slots(docs, slots_col, threshold)
    cleaned = annotated.withColumn(
        "text", _remove_lines(text, split_lines(text), col(slots_col))
    )
    has_min_words = text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    return cleaned.filter(col(slots_col).isNull() | has_min_words).select(
        *map(named, docs.columns)
    )


def _with_removed_slots(
    docs: DataFrame, output_col: str, threshold: float
) -> DataFrame:
    """Add ``output_col`` with the slots of the lines to remove from each document, or null if there are none."""
    min_jaccard = threshold_to_fraction(threshold)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )
    with scratch(docs.sparkSession) as materializer:
        # Tokenizing and hashing cost more than counting and sketching, so cache the token sets for both passes.
        with cached(_token_sets(texts), StorageLevel.DISK_ONLY) as token_sets:
            sketches = materializer(
                _build_sketches(
                    token_sets, *_build_frequency_table(token_sets), min_jaccard
                )
            )
        exact_dups = materializer(_find_exact_duplicates(sketches, materializer))
        near_dups = _find_near_duplicates(
            sketches.join(exact_dups, _LINE_KEY, "left_anti"),
            texts,
            min_jaccard,
            materializer,
        )
        slots = materialize(
            union_all([exact_dups, *near_dups])
            .groupBy("doc_id")
            .agg(collect_set("slot").alias(output_col))
        )
    return docs.join(slots, "doc_id", "left")


def _token_sets(texts: DataFrame) -> DataFrame:
    """Return each line's key and the hashes of its distinct words as ``tokens``."""
    lines = texts.select(
        "doc_id", posexplode_outer(split_lines(col("text"))).alias("number", "line")
    )
    hashes = transform(split_on_whitespace(col("line")), lambda word: xxhash64(word))
    tokens = array_except(hashes, array(xxhash64(lit(""))))
    return lines.select(
        "doc_id",
        _encode_slot(col("line"), col("number")).alias("slot"),
        tokens.alias("tokens"),
    )


def _build_frequency_table(token_sets: DataFrame) -> tuple[Column, int]:
    """Return a constant array of log-scaled bucket frequencies (0 to 127) and the minimum key of a frequent token."""
    counts = _bucket_counts(token_sets)
    level = least(ceil(2.5 * log2("count")), lit(127))
    levels = [0] * FREQUENCY_BUCKETS
    for packed in counts.agg(collect_list(128 * col("bucket") + level)).first()[0]:
        levels[packed // 128] = packed % 128
    mean_count = (
        sum(2 ** (level / 2.5) for level in levels if level) / FREQUENCY_BUCKETS
    )
    return (
        _constant_array(levels),
        min(math.ceil(2.5 * math.log2(COMMON_FACTOR * max(mean_count, 1))), 127) << 56,
    )


def _constant_array(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _bucket_counts(token_sets: DataFrame) -> DataFrame:
    """Return the token ``count`` of each non-empty ``bucket``."""
    bucket = _bucket(col("token"))
    width = 1 << COUNTER_BITS
    one_hot = call_function(
        "shiftleft", lit(1), bucket.bitwiseAND(width - 1).cast("int")
    )
    tokens = token_sets.select(explode("tokens").alias("token"))
    encoded = tokens.select(
        shiftright(bucket, COUNTER_BITS).alias("row"), one_hot.alias("mark")
    )
    counters = array(
        *(F.sum(shiftright("mark", column).bitwiseAND(1)) for column in range(width))
    )
    rows = encoded.groupBy("row").agg(counters.alias("counters"))
    cells = rows.select("row", posexplode("counters").alias("column", "count")).filter(
        "count > 0"
    )
    return cells.select((width * col("row") + col("column")).alias("bucket"), "count")


def _bucket(token_hash: Column) -> Column:
    return token_hash.bitwiseAND(FREQUENCY_BUCKETS - 1)


def _build_sketches(
    token_sets: DataFrame,
    frequency_levels: Column,
    min_frequent_key: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return the key, set size, set hash, parity sketches and prefix (rarest tokens) of each non-blank line.

    ``first_common`` is the position of the first frequent token, if the prefix contains one.
    """

    def sort_key(token: Column) -> Column:
        # Levels are never null, but making the expression non-nullable lets Spark sort the keys as primitives.
        level = coalesce(frequency_levels[_bucket(token)], lit(0))
        return shiftleft(level, 56).bitwiseOR(shiftrightunsigned(token, 8))

    def parity_sketch(min_suffix: int) -> Column:
        """Build a 64-bit sketch: each token whose low 7 bits are at least ``min_suffix`` flips bit ``key % 64``."""
        masks = _constant_array(
            [
                _BIT_MASKS[suffix % 64] if suffix >= min_suffix else 0
                for suffix in range(128)
            ]
        )

        def flip_bit(acc: Column, key: Column) -> Column:
            return acc.bitwiseXOR(masks[key.bitwiseAND(127)])

        return aggregate("keys", lit(0).cast("bigint"), flip_bit)

    non_empty = token_sets.filter(F.size("tokens") > 0)
    keyed = non_empty.select(
        *_LINE_KEY, sort_array(transform("tokens", sort_key)).alias("keys")
    )
    size = F.size("keys")
    # A similar set lacks at most max_missing of the line's tokens, so it shares two of the first max_missing + 2.
    max_missing = _floor_multiply(size, 1 - min_jaccard)
    n_rare = F.size(F.filter("keys", lambda key: key < min_frequent_key))
    return keyed.select(
        *_LINE_KEY,
        size.alias("size"),
        xxhash64("keys").alias("set_hash"),
        parity_sketch(0).alias("parity"),
        when(size >= WIDE_SKETCH_TOKENS, parity_sketch(64)).alias("half_parity"),
        transform(
            F.slice("keys", 1, (max_missing + 2).cast("int")), lambda key: F.hash(key)
        ).alias("prefix"),
        when(col("keys")[max_missing] >= min_frequent_key, n_rare).alias(
            "first_common"
        ),
    )


def _floor_multiply(count: Column, factor: Fraction) -> Column:
    return call_function(
        "div", count.cast("bigint") * factor.numerator, lit(factor.denominator)
    )


def _find_exact_duplicates(
    sketches: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the keys of lines whose token set is identical to that of an earlier line."""
    sets = sketches.groupBy(*_TOKEN_SET_KEY).agg(
        F.min(struct(*_LINE_KEY)).alias("first"), F.count("*").alias("n")
    )
    return (
        sketches.join(materializer(sets.filter("n > 1")), _TOKEN_SET_KEY)
        .filter(struct(*_LINE_KEY) != col("first"))
        .select(*_LINE_KEY)
    )


def _build_postings(sketches: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build an inverted index over each set's prefix tokens and the size classes in which it could find a match.

    Two sets are joined in the size class of the smaller one. The class is part of the join key, so most pairs that
    the length and positional filters would reject are never compared.
    """
    size, position = col("size"), col("position")
    min_match_size = size - _floor_multiply(size, 1 - min_jaccard)
    size_classes = sequence(floor(log2(min_match_size)), floor(log2(size)))
    by_size_class = sketches.withColumn("size_class", explode_outer(size_classes))
    # The smallest possible match in a class requires the least overlap, and therefore the longest prefix.
    size_sum = size + greatest(
        min_match_size,
        call_function("shiftleft", lit(1), col("size_class").cast("int")),
    )
    min_overlap = size_sum - _floor_multiply(size_sum, 1 / (1 + min_jaccard))
    class_prefix = F.slice("prefix", 1, (size - min_overlap + 1).cast("int"))
    tokens = by_size_class.select(
        "*", posexplode_outer(class_prefix).alias("position", "token")
    )
    # Do not use token pairs for sets small enough to match on a single shared token.
    uses_token_pairs = col("size_class").between(
        math.floor(math.log2(1 / min_jaccard)) + 1, PAIRED_CLASSES - 1
    )
    second_tokens = when(
        uses_token_pairs & (position >= col("first_common")),
        F.slice("prefix", position + 2, size),
    )
    # Unsigned keys vary in four bytes instead of eight, which halves the number of sort passes in the join.
    join_key = F.hash("token", "size_class", "second").bitwiseAND(0xFFFFFFFF)
    keyed = tokens.withColumn("second", explode_outer(second_tokens)).withColumn(
        "token", join_key
    )
    # Preserve the column order so both sides of the self-join have the same plan and reuse one shuffle.
    return keyed.drop("set_hash", "prefix", "first_common", "size_class", "second")


def _find_near_duplicates(
    sketches: DataFrame,
    texts: DataFrame,
    min_jaccard: Fraction,
    materializer: Materializer,
) -> list[DataFrame]:
    """Return one DataFrame per round with the line keys of distinct token sets that are similar to an earlier set."""
    postings = _build_postings(sketches, min_jaccard)
    is_candidate = _candidate_filter(min_jaccard)
    own_key, other_key = (
        struct(*(col(f"{side}.{name}") for name in _LINE_KEY))
        for side in ("own", "other")
    )
    is_different_line = (col("own.slot") != col("other.slot")) | (
        col("own.doc_id") != col("other.doc_id")
    )
    # A semi-join stops at the first match and emits no pairs. Few postings remain after it.
    with_candidates = postings.alias("own").join(
        postings.alias("other"), is_different_line & is_candidate, "left_semi"
    )
    # Any ranking of a token's postings is valid. Ranking within each stored partition splits up skewed tokens.
    token_window = Window.partitionBy("token", "split").orderBy(*_LINE_KEY)
    active = materializer(with_candidates).withColumn("split", spark_partition_id())
    active = materializer(
        active.withColumn("turn", row_number().over(token_window)).drop("split")
    )
    max_rank = active.agg(F.max("turn")).first()[0]
    if max_rank is None:
        return []

    lines = materializer(_lookup_lines(active.select(*_LINE_KEY), texts, materializer))
    split_counts = (
        active.filter("turn = 1").groupBy("token").agg(F.count("*").alias("n_splits"))
    )
    probes = active.join(
        materializer(split_counts.filter("n_splits > 1")), "token", "left"
    )
    matched = []
    unmatched = probes
    processed_rank = 0
    end_rank = FIRST_PARTNERS
    while processed_rank < max_rank:
        log.info(
            "comparing lines with holders %d to %d of their rarest tokens",
            processed_rank + 1,
            end_rank,
        )
        targets = active.filter(col("turn").between(processed_rank + 1, end_rank))
        # Once all lower ranks are processed, a posting has been compared with every earlier one, unless its token
        # spans multiple partitions.
        pending = unmatched.filter(
            (col("turn") > processed_rank + 1) | col("n_splits").isNotNull()
        )
        candidates = pending.alias("own").join(
            targets.alias("other"), is_candidate & (other_key < own_key)
        )
        size_sum = (col("own.size") + col("other.size")).alias("both_sizes")
        pairs = candidates.select(
            own_key.alias("later"), other_key.alias("earlier"), size_sum
        ).distinct()
        matched.append(materializer(_verify_candidates(pairs, lines, min_jaccard)))
        unmatched = probes.join(union_all(matched), _LINE_KEY, "left_anti")
        processed_rank = end_rank
        end_rank = end_rank * PARTNER_GROWTH
    return matched


def _candidate_filter(min_jaccard: Fraction) -> Column:
    """Build the join condition that applies the prefix, length, positional and sketch filters to ``own``/``other``."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"own.{name}"), col(f"other.{name}")

    # Integers in this range are exact as doubles, and the cast avoids overflow checks in every comparison.
    size, other_size = (column.cast("double") for column in column_pair("size"))
    position, other_position = column_pair("position")
    parity_diff, half_parity_diff = (
        left.bitwiseXOR(right)
        for left, right in (column_pair("parity"), column_pair("half_parity"))
    )

    def passes_sketch_filter(hamming_distance: Column) -> Column:
        """Check the overlap bound: each differing sketch bit implies a token that is in only one of the sets."""
        return _meets_jaccard_threshold(
            size + other_size - hamming_distance, 2 * (size + other_size), min_jaccard
        )

    return (
        (col("own.token") == col("other.token"))
        & passes_sketch_filter(bit_count(parity_diff))
        & passes_sketch_filter(
            coalesce(
                bit_count(half_parity_diff)
                + bit_count(parity_diff.bitwiseXOR(half_parity_diff)),
                lit(0),
            )
        )
        & _meets_jaccard_threshold(
            least(size, other_size), size + other_size, min_jaccard
        )
        & _meets_jaccard_threshold(
            least(size - position, other_size - other_position),
            size + other_size,
            min_jaccard,
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets with this overlap and combined size have a similarity of at least ``min_jaccard``."""
    return overlap * float(
        min_jaccard.numerator + min_jaccard.denominator
    ) >= size_sum * float(min_jaccard.numerator)


def _lookup_lines(
    line_keys: DataFrame, texts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Look up the text of each line key, returning the key as ``place`` and the text as ``line``."""
    slots_by_doc = materializer(
        line_keys.groupBy("doc_id").agg(collect_set("slot").alias("slots"))
    )
    matched_docs = texts.join(
        broadcast_ids_if_small(slots_by_doc), "doc_id", "left_semi"
    ).join(slots_by_doc, "doc_id")

    def select_lines(lines: Column) -> Column:
        slots = array_intersect(_encode_slots(lines), "slots")
        return transform(
            slots,
            lambda slot: struct(
                slot.alias("slot"), lines[_line_number(slot)].alias("line")
            ),
        )

    matched_lines = matched_docs.select(
        "doc_id", inline_outer(evaluate_once(split_lines(col("text")), select_lines))
    )
    return matched_lines.distinct().select(struct(*_LINE_KEY).alias("place"), "line")


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the keys of ``later`` lines whose exact similarity to a paired ``earlier`` line meets the threshold."""
    pairs_with_text = pairs.join(lines.toDF("earlier", "theirs"), "earlier").join(
        lines.toDF("later", "ours"), "later"
    )
    overlap = F.size(
        array_intersect(split_words(col("ours")), split_on_whitespace(col("theirs")))
    )
    verified = pairs_with_text.filter(
        _meets_jaccard_threshold(overlap, col("both_sizes"), min_jaccard)
    )
    return verified.select("later.*").distinct()


def _encode_slot(line: Column, number: Column) -> Column:
    return shiftleft(number.cast("bigint"), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(line), 32)
    )


def _encode_slots(lines: Column) -> Column:
    return transform(lines, _encode_slot)


def _line_number(slot: Column) -> Column:
    return shiftright(slot, 32).cast("int")


def _remove_lines(text: Column, lines: Column, slots: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(_encode_slots(lines), slots),
                lambda slot: lines[_line_number(slot)],
            ),
            "\n",
        )

    return when(slots.isNull(), text).otherwise(
        evaluate_once(lines, join_remaining_lines)
    )
