"""Overlap analysis for document filters: removal and label counts at each step of every filter order.

The texts are scanned once. Each document is reduced to a bitmask of the filters it fails, and documents are counted per
part and mask. A recursive CTE then enumerates all filter orders over these counts, or cells: each prefix tracks the
bitmask of filters applied so far, and each recursion level computes one step. Only Spark built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    right,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from fieldlens.llm.columns import evaluate_once, named, text_or_empty, split_words
from fieldlens.llm.scratch import Materializer, scratch, materialize

# Seven filters have 5,040 permutations, which produce 35,280 rows per part.
MAX_FILTERS = 7
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

Filter = Callable[[Column, Column], Column]

_CONDITIONAL_SUM_SQL = (
    "aggregate(cells, 0L, (total, cell) -> total + if({}, cell.{}, 0L))"
)
_REMOVED_AT_STEP_SQL = "cell.mask & bit != 0 AND cell.mask & applied = 0"
# LIMIT ALL disables Spark's recursion row limit, which many parts would exceed. Recursion ends after the last filter.
_PREFIX_METRICS_SQL = f"""
WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(METRICS)}) AS (
    SELECT part, '', 0, {_CONDITIONAL_SUM_SQL.format("true", "n")}, 0L, 0L, 0L, 0L, 0L FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit,
        kept - {_CONDITIONAL_SUM_SQL.format(_REMOVED_AT_STEP_SQL, "n")},
        {_CONDITIONAL_SUM_SQL.format(_REMOVED_AT_STEP_SQL, "n")},
        {_CONDITIONAL_SUM_SQL.format("cell.mask & bit != 0 AND cell.mask & applied != 0", "n")},
        {_CONDITIONAL_SUM_SQL.format("cell.mask = bit", "n")},
        {_CONDITIONAL_SUM_SQL.format(_REMOVED_AT_STEP_SQL, "n_good")},
        {_CONDITIONAL_SUM_SQL.format(_REMOVED_AT_STEP_SQL, "n_toxic")}
    FROM prefixes JOIN {{parts}} USING (part)
    LATERAL VIEW explode(filters) AS letter, bit
    WHERE applied & bit = 0
)
SELECT * FROM prefixes LIMIT ALL"""


def _is_short(_: Column, words: Column) -> Column:
    return size(words) < 200


def _is_repetitive(_: Column, words: Column) -> Column:
    return 2 * size(array_distinct(words)).cast("bigint") < size(words)


def _has_many_capitals(text: Column, _: Column) -> Column:
    return 50 * regexp_count(text, lit("[A-Z]")).cast("bigint") > length(text)


def _has_markup(text: Column, _: Column) -> Column:
    return text.rlike("[#$%&*|]")


# A: under 200 words. B: under 50% distinct words. C: over 2% of code points in A-Z. D: any markup character.
STANDARD_FILTERS = {
    "A": _is_short,
    "B": _is_repetitive,
    "C": _has_many_capitals,
    "D": _has_markup,
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = STANDARD_FILTERS,
    copy_filter: str = "E",
    part: str = "source",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a letter to a predicate ``(text, words)`` that is true if the document fails; null counts as a
    pass. ``copy_filter`` is the letter of an additional exact-duplicate filter. It fails a document whose text also
    appears under a smaller ``doc_id``, in any part and even if that other document is filtered out.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. ``redundant`` counts those
    that fail the step's filter but were already removed, and ``unique_fails`` those that fail only this filter.
    ``good_lost`` and ``toxic_lost`` count removed documents with ``quality`` or ``toxic`` equal to 1 in any of their
    ``labels``. ``shapley`` is the filter's ``removed`` count summed over all orders, i.e. its Shapley value times the
    number of orders.

    Texts are never truncated. A null text or part is treated as an empty string. Every row is counted, and rows that
    share the smallest id for their text are not duplicates. Rows with a null id have no label and are excluded from
    duplicate detection. Empty input produces no rows. Other columns are ignored.
    """
    letters = [*filters, copy_filter]
    if len(letters) > MAX_FILTERS or sorted(letters) != sorted(set("".join(letters))):
        raise ValueError(
            f"name at most {MAX_FILTERS} filters by one letter each, not {letters}"
        )
    filter_bits = map_from_arrays(
        lit(letters), lit([1 << i for i in range(len(letters))])
    )
    spark = docs.sparkSession
    with scratch(spark) as materializer:
        mask_counts = _count_failure_masks(
            docs, labels, list(filters.values()), part, materializer
        )
        # Each part has at most one row per mask, so the collected list is bounded.
        counts_by_part = mask_counts.groupBy("part").agg(
            collect_list(struct("mask", "n", "n_good", "n_toxic")).alias("cells")
        )
        prefix_metrics = materialize(
            spark.sql(
                _PREFIX_METRICS_SQL,
                parts=materializer(counts_by_part).withColumn("filters", filter_bits),
            )
        )
    return _expand_order_steps(prefix_metrics, len(letters))


def _count_failure_masks(
    docs: DataFrame,
    labels: DataFrame,
    filters: list[Filter],
    part: str,
    materializer: Materializer,
) -> DataFrame:
    """Count total, good and toxic documents per ``part`` and ``mask`` of failed filters."""
    text = text_or_empty()

    def build_failure_mask(words: Column) -> Column:
        bits = (
            when(predicate(text, words), 1 << i).otherwise(0)
            for i, predicate in enumerate(filters)
        )
        return sum(bits, lit(0))

    doc_masks = materializer(
        docs.select(
            "doc_id",
            coalesce(named(part).cast("string"), lit("")).alias("part"),
            evaluate_once(split_words(text), build_failure_mask).alias("mask"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    first_occurrences = doc_masks.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_first")
    )
    label_flags = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    # Including doc_id in the join key avoids skew by spreading duplicates of the same text across tasks.
    flagged_docs = doc_masks.join(first_occurrences, ["doc_id", "digest"], "left").join(
        label_flags, "doc_id", "left"
    )
    duplicate_bit = when(
        col("doc_id").isNotNull() & col("is_first").isNull(), 1 << len(filters)
    ).otherwise(0)
    return flagged_docs.groupBy(
        "part", (col("mask") + duplicate_bit).alias("mask")
    ).agg(
        count("*").alias("n"),
        count_if("quality").alias("n_good"),
        count_if("toxic").alias("n_toxic"),
    )


def _expand_order_steps(prefix_metrics: DataFrame, n_filters: int) -> DataFrame:
    """Explode each complete filter order into steps and join the prefix metrics, which are shared across orders."""
    orders = prefix_metrics.filter(length("prefix") == n_filters).select(
        "part", col("prefix").alias("filter_order")
    )
    steps = orders.withColumn("step", explode(sequence(lit(1), lit(n_filters))))
    step_metrics = steps.withColumn("prefix", left("filter_order", "step")).join(
        prefix_metrics, ["part", "prefix"]
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", right("prefix", lit(1))))
    return step_metrics.select(
        "part", "filter_order", "step", *METRICS, shapley.alias("shapley")
    )
