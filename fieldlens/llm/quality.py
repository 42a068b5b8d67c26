"""Heuristic quality rules, applied as a short-circuit cascade in built-in functions only.

The rules are tried on a sample of the documents at hand to learn what each costs and what it rejects. They then run
in the order of rejections per second, and a document leaves at the first rule that it fails. The order changes the
running time and which failed rule is named, never which documents are kept.

Words are runs of characters other than ASCII white space. A null text has no words and is rejected as too short.
Every row is judged by its own text alone, so ids, repeated rows and other columns make no difference. Texts
of any length are judged whole, and an empty table gives no rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fieldlens.llm.columns import (
    has_word,
    evaluate_once,
    split_lines,
    text_or_empty,
    split_words,
)
from fieldlens.runtime import SEED, cached

SAMPLE_ROWS = 1000
# A rule's cost is the least of this many timings, since a first one includes compiling it.
TIMING_RUNS = 2
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

# Common English insults. A few of them in a long text are no reason to reject it.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "lowlife",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRule:
    """``fails(text, words)`` is true for the documents that the rule rejects."""

    name: str
    fails: Callable[[Column, Column], Column]


def word_chars(words: Column) -> Column:
    """The number of code points in the words."""
    return F.length(array_join(words, "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    """The number of markup and table characters."""
    return _count_matches(text, "[#*$%&|<>]")


def duplicate_line_count(text: Column) -> Column:
    """The number of lines with a word that equal an earlier line."""
    return evaluate_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("bigint")


def repeated_word_count(words: Column) -> Column:
    """The number of words inside a window of ``WINDOW_WORDS`` that the text has twice or more, the first included."""
    # Most texts have no such window. Distinct hashes prove that cheaply; only the others compare the words themselves.
    return evaluate_once(
        words,
        lambda words: when(size(words) <= WINDOW_WORDS, 0)
        .when(
            evaluate_once(
                _window_hashes(words),
                lambda hashes: size(array_distinct(hashes)) == size(hashes),
            ),
            0,
        )
        .otherwise(evaluate_once(_repeated_window_starts(words), _count_covered_words)),
    ).cast("bigint")


def blocklist_rule(
    blocked: Sequence[str] = INSULTS, min_hits: int = 2, max_share: float = 0.005
) -> QualityRule:
    """Rejects a text if at least ``min_hits`` of its words, and more than ``max_share`` of them, are ``blocked``."""

    def fails(text: Column, words: Column) -> Column:
        hits = size(
            F.filter(F.split(lower(text), r"\P{L}+"), lambda word: word.isin(*blocked))
        )
        return hits > greatest(lit(min_hits - 1), max_share * size(words))

    return QualityRule("abusive", fails)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), has_word)


def _window_hashes(words: Column) -> Column:
    """A hash of every window, built by doubling: of single words, then of pairs, fours and eights."""

    def widened(hashes: Column, shift: int) -> Column:
        length = size(hashes) - shift
        return zip_with(
            F.slice(hashes, 1, length),
            F.slice(hashes, 1 + shift, length),
            lambda a, b: xxhash64(a, b),
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < WINDOW_WORDS:
        shift = min(width, WINDOW_WORDS - width)
        hashes, width = (
            evaluate_once(hashes, lambda narrow, shift=shift: widened(narrow, shift)),
            width + shift,
        )
    return hashes


def _repeated_window_starts(words: Column) -> Column:
    """The sorted positions of the windows that equal another one."""

    def window(start: Column) -> Column:
        phrase = concat_ws(" ", *(words[start + step] for step in range(WINDOW_WORDS)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def repeated(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry.phrase == get(ordered, at - 1).phrase) | (
                entry.phrase == get(ordered, at + 1).phrase
            )

        return sort_array(F.filter(ordered, has_twin).start)

    return evaluate_once(
        sort_array(transform(sequence(lit(0), size(words) - WINDOW_WORDS), window)),
        repeated,
    )


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts, lambda start, at: least(lit(WINDOW_WORDS), start - get(starts, at - 1))
    )
    return aggregate(added, lit(0), lambda total, more: total + more)


def _is_too_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words.cast("bigint")


def _has_excess_duplicate_lines(text: Column, _: Column) -> Column:
    def fails(lines: Column) -> Column:
        distinct = array_distinct(lines)
        return (size(distinct) < 0.7 * size(lines)) & (
            word_chars(distinct) < 0.8 * word_chars(lines)
        )

    return evaluate_once(_non_blank_lines(text), fails)


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return evaluate_once(
        try_divide(word_chars(words), size(words)),
        lambda mean: (mean < 3) | (mean > 12),
    )


BASE_RULES = (
    QualityRule("too_short", lambda _, words: size(words) < MIN_WORDS),
    QualityRule(
        "repeated_windows",
        lambda _, words: _is_too_repetitive(repeated_word_count(words), size(words)),
    ),
)


def default_extra_rules() -> list[QualityRule]:
    """The standard rules beyond the two base rules, most of them after Rae et al., "Scaling Language Models", 2021."""
    return [
        QualityRule(
            "symbols", lambda text, words: symbol_count(text) > 0.1 * size(words)
        ),
        QualityRule("odd_word_length", _has_abnormal_word_length),
        QualityRule(
            "shouting",
            lambda text, words: _count_matches(text, r"\p{Lu}")
            > 0.5 * word_chars(words),
        ),
        QualityRule(
            "few_letters",
            lambda text, words: _count_matches(text, r"[^\p{L}\p{M}\s]")
            > 0.4 * word_chars(words),
        ),
        QualityRule("duplicate_lines", _has_excess_duplicate_lines),
        QualityRule(
            "few_distinct_words",
            lambda _, words: size(array_distinct(words)) < sqrt(size(words)),
        ),
        blocklist_rule(),
    ]


def assess_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The base measures and the verdict of every document.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with over ``MAX_REPEATED_PERCENT`` of their words in
    repeated windows. The others go through the cascade of ``rules``. ``rejected_by`` is ``'base'``, the name of the
    first failed rule, or null for a document that is ``kept``.
    """
    cascade = plan_cascade(
        docs,
        default_extra_rules() if rules is None else rules,
        sample_rows,
        after=BASE_RULES,
    )
    text = col("text")
    words = col("words")
    n_words = col("n_words")
    split = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )
    measures = {
        "n_words": size(words).cast("bigint"),
        "word_chars": word_chars(words),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_line_count(text),
        "n_repeat_words": repeated_word_count(words),
    }
    return (
        split.withColumns(measures)
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | _is_too_repetitive(col("n_repeat_words"), n_words),
        )
        .withColumn(
            "rejected_by",
            when(col("base_failed"), "base").otherwise(
                first_failed_rule(cascade, text, words)
            ),
        )
        .select(
            "doc_id",
            *measures,
            "base_failed",
            col("rejected_by").isNull().alias("kept"),
            "rejected_by",
        )
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows that :func:`assess` keeps, unchanged. No measure is reported, so the base rules join the cascade."""
    cascade = plan_cascade(
        docs,
        [*BASE_RULES, *(default_extra_rules() if rules is None else rules)],
        sample_rows,
    )
    return docs.filter(
        evaluate_once(
            split_words(text_or_empty()),
            lambda words: first_failed_rule(cascade, text_or_empty(), words),
        ).isNull()
    )


def first_failed_rule(
    cascade: Sequence[QualityRule], text: Column, words: Column
) -> Column:
    """The name of the first rule that fails, or null. The rules after it are not evaluated."""
    verdict = when(lit(False), lit(None).cast("string"))
    for rule in cascade:
        verdict = verdict.when(rule.fails(text, words), rule.name)
    return verdict


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_rows: int = SAMPLE_ROWS,
    after: Sequence[QualityRule] = (),
) -> list[QualityRule]:
    """Time the rules on a uniform sample of about ``sample_rows`` documents and order them by rejection per cost.

    Documents that fail one of the rules ``after`` which the cascade runs never reach it, and leave the sample.
    """
    if len(rules) < 2:
        return list(rules)
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.select(text_or_empty().alias("text")).sample(fraction, SEED)
    if after:
        drawn = drawn.filter(
            first_failed_rule(after, col("text"), split_words(col("text"))).isNull()
        )
    # In a single partition, a rule's time is not hidden by scheduling or by uneven tasks.
    with cached(
        drawn.repartition(1).withColumn("words", split_words(col("text")))
    ) as sample:
        failures = [
            coalesce(rule.fails(col("text"), col("words")), lit(False))
            for rule in rules
        ]
        outcomes = sample.groupBy(array(*failures).alias("failed")).count().collect()
        idle = _time_condition(sample, size("words") > octet_length("text"))
        costs = [
            max(_time_condition(sample, failure) - idle, 0.1 * idle)
            for failure in failures
        ]
    cascade = [
        rules[index]
        for index in order_by_rejection_per_cost(
            {tuple(failed): n for failed, n in outcomes}, costs
        )
    ]
    log.info(
        "quality rules run in the order %s", ", ".join(rule.name for rule in cascade)
    )
    return cascade


def order_by_rejection_per_cost(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Rule numbers by rejections per cost, given how many documents fail each combination of rules.

    A rule is credited only with documents that the rules before it let through. Ties go to the cheaper rule.
    """
    order, waiting = [], list(range(len(costs)))
    while waiting:
        rejected = {
            rule: sum(n for failed, n in outcomes.items() if failed[rule])
            for rule in waiting
        }
        best = min(
            waiting, key=lambda rule: (-rejected[rule] / costs[rule], costs[rule])
        )
        outcomes = {failed: n for failed, n in outcomes.items() if not failed[best]}
        order.append(best)
        waiting.remove(best)
    return order


def _time_condition(sample: DataFrame, condition: Column) -> float:
    def timed(trial: DataFrame) -> float:
        # Planning is done beforehand, because it takes longer for a long expression but is paid only once per job.
        trial._jdf.queryExecution().executedPlan()
        start = time.perf_counter()
        trial.collect()
        return time.perf_counter() - start

    return min(timed(sample.agg(count_if(condition))) for _ in range(TIMING_RUNS))
