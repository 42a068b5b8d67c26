import math
import random

import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, raise_error, reverse

from fieldlens.llm import jobs, jobs_sql, quality
from fieldlens.llm.columns import split_words
from fieldlens.llm.quality import QualityRule
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_pandas,
    collect_sorted_rows,
    run_sql,
)

# Synthetic low-quality texts, keyed by the single rule each one fails. The None entry passes all rules.
LOW_QUALITY_TEXTS = {
    "base": random_text(19, 1),
    "symbols": " | ".join(random_words(60, 2)),
    "odd_word_length": " ".join(word * 3 for word in random_words(60, 3)),
    "shouting": random_text(60, 4).upper(),
    "few_letters": " ".join(f"{i}.{i * 7919}" for i in range(60)),
    "duplicate_lines": "\n".join(
        f"{word}\nread more right here" for word in random_words(20, 5)
    ),
    "few_distinct_words": " ".join(random.Random(6).choices(random_words(9, 6), k=400)),
    "abusive": f"{random_text(30, 7)} Idiot, {random_text(30, 8)} moron!",
    None: f"{random_text(300, 9)} stupid",
}


def test_base_metrics_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng, phrase = random.Random(1), random_text(9, 1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], [9, 4, 1, 1], k=size))
        for size in range(5, 200, 5)
    ]
    boundary_texts = [f"{phrase} {random_text(size, 2)} {phrase}" for size in (41, 42)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
        f"{phrase} {random_text(100_000, 3)} {phrase}",
        *boundary_texts,
    ]
    rows = collect_sorted_rows(
        quality.assess_documents(create_docs_from_texts(spark, texts), rules=[])
    )
    assert [row[1:6] for row in rows] == list(map(brute_force.base_measures, texts))
    assert [row[6:] for row in rows[-2:]] == [
        (True, False, "base"),
        (False, True, None),
    ]


def test_each_rule_rejects_its_example_and_filter_matches_assessment(spark):
    clean_text = LOW_QUALITY_TEXTS[None]
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
        (21, None),
    ]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    rejection_reasons = dict(
        collect_sorted_rows(quality.assess_documents(docs), "doc_id", "rejected_by")
    )
    assert rejection_reasons == {
        **dict(enumerate(LOW_QUALITY_TEXTS)),
        None: None,
        20: None,
        21: "base",
    }
    filtered_docs = quality.filter_by_quality(docs)
    assert_same_rows(filtered_docs, docs.where(col("text") == clean_text))
    assert not any(
        node in get_physical_plan(filtered_docs)
        for node in ("Python", "Arrow", "Pandas")
    )


def is_good(text):
    """Return whether the text passes all default quality rules, evaluated in pure Python."""
    text = text or ""
    n_words, n_chars, n_symbols, _, n_repeated = brute_force.base_measures(text)
    if n_words < 20 or 100 * n_repeated > 30 * n_words:
        return False
    lines = [line for line in text.split("\n") if line.encode().split()]
    distinct_lines = set(lines)
    n_insults = sum(
        word in quality.INSULTS for word in regex.findall(r"\p{L}+", text.lower())
    )
    violations = [
        n_symbols > 0.1 * n_words,
        not 3 <= n_chars / n_words <= 12,
        len(regex.findall(r"\p{Lu}", text)) > 0.5 * n_chars,
        len(regex.findall(r"[^\p{L}\p{M}\x20\x09-\x0D]", text)) > 0.4 * n_chars,
        len(distinct_lines) < 0.7 * len(lines)
        and sum(map(len, distinct_lines)) < 0.8 * sum(map(len, lines)),
        len(set(text.encode().split())) < math.sqrt(n_words),
        n_insults >= 2 and n_insults > 0.005 * n_words,
    ]
    return not any(violations)


def test_cascade_matches_evaluating_each_rule_independently(spark, medium_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *read_pandas(medium_dir, "documents").text,
    ]
    assert collect_sorted_rows(
        quality.assess_documents(create_docs_from_texts(spark, texts)), "doc_id", "kept"
    ) == list(enumerate(map(is_good, texts)))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # Rule 1 rejects the most documents but is expensive. Rule 2 only rejects those already rejected by the cheaper rule 0.
    outcome_counts = {
        (True, True, True, False): 10,
        (False, True, False, False): 30,
        (False, False, False, True): 2,
    }
    assert quality.order_by_rejection_per_cost(
        outcome_counts, [1.0, 100.0, 2.0, 1.0]
    ) == [0, 3, 1, 2]
    assert quality.order_by_rejection_per_cost({}, [3.0, 1.0, 2.0]) == [1, 2, 0]


def test_plan_cascade_orders_equally_selective_rules_by_measured_cost(spark):
    def slow_predicate(_, words):
        return (
            F.size(
                F.filter(
                    words,
                    lambda word: exists(words, lambda other: reverse(other) == word),
                )
            )
            >= 0
        )

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("fast", lambda _, words: F.size(words) >= 0),
    ]
    cascade = quality.plan_cascade(
        create_docs_from_texts(spark, [random_text(700, seed) for seed in range(20)]),
        rules,
    )
    assert [rule.name for rule in cascade] == ["fast", "slow"]


def test_plan_cascade_ignores_documents_rejected_by_earlier_rules(spark):
    rules = [
        QualityRule("tiny", lambda _, words: F.size(words) < 5),
        QualityRule("long", lambda _, words: F.size(words) > 25),
    ]
    docs = create_docs_from_texts(spark, ["x"] * 200 + [random_text(30, 1)])
    assert [
        rule.name
        for rule in quality.plan_cascade(docs, rules, after=quality.BASE_RULES)
    ] == ["long", "tiny"]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    raising_rule = QualityRule(
        "trap", lambda text, _: raise_error(text).cast("boolean")
    )
    rejected_by = quality.first_failed_rule(
        [quality.BASE_RULES[0], raising_rule], col("text"), split_words(col("text"))
    )
    assert collect_sorted_rows(
        create_docs_from_texts(spark, ["short"]).select(rejected_by)
    ) == [("too_short",)]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.assess_documents(create_docs_from_texts(spark, [])).count()
        == quality.filter_by_quality(create_docs_from_texts(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql_and_labels(spark, medium_dir):
    result = jobs.assess_quality(spark, medium_dir).toArrow()
    assert_same_rows(result, run_sql(jobs_sql.QUALITY_ASSESSMENT_SQL, medium_dir))
    assessed_docs = result.to_pandas().merge(read_pandas(medium_dir, "documents"))
    assert list(assessed_docs.kept) == [
        brute_force.passes_quality_filters(text, quality.INSULTS)
        for text in assessed_docs.text
    ]
    labelled_docs = (
        result.to_pandas()
        .merge(read_pandas(medium_dir, "labels"))
        .query("n_words >= 20")
    )
    assert labelled_docs.query("quality == 1 and toxic == 0").kept.mean() > 0.98
    assert labelled_docs.query("quality == 0").kept.mean() < 0.02
    assert labelled_docs.query("toxic == 1").kept.mean() < 0.35
