import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)

from fieldlens.llm import jobs, line_dedup
from fieldlens.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    replace_random_words,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    assert_same_rows,
    read_pandas,
    collect_sorted_rows,
    session_settings,
    measure_shuffle_bytes,
)


def assert_matches_brute_force(result, texts, threshold):
    expected = brute_force.removed_lines(texts, threshold)
    for row, text, removed_lines in zip(
        sorted(result.collect()), texts, expected, strict=True
    ):
        lines = [] if text is None else text.split("\n")
        expected_text = text and "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        assert tuple(row)[1:] == (
            expected_text,
            len(lines),
            len(removed_lines),
            removed_lines,
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force_when_all_tokens_are_frequent(spark, at_scale, threshold):
    rng = random.Random(1)
    vocabulary = random_words(22, 1)
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(800)
    ]
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    assert_matches_brute_force(
        dedup_lines(create_docs_from_texts(spark, texts), threshold), texts, threshold
    )


def test_frequent_tokens_do_not_skew_join_keys(spark):
    rng, threshold = random.Random(2), Fraction(4, 5)
    lines = [
        " ".join(f"{field}={rng.randrange(25)}" for field in range(12))
        for _ in range(4000)
    ]
    token_sets = line_dedup._token_sets(create_docs_from_texts(spark, lines))
    sketches = line_dedup._build_sketches(
        token_sets, *line_dedup._build_frequency_table(token_sets), threshold
    )
    posting_counts = [
        n
        for _, n in line_dedup._build_postings(sketches, threshold)
        .groupBy("token")
        .count()
        .collect()
    ]
    assert max(posting_counts) < len(lines) / 25 / 5 and sum(
        n * n for n in posting_counts
    ) < 50 * len(lines)


def test_finds_near_duplicates_across_file_splits(spark):
    texts = [
        f"{random_text(30, seed)} {suffix}"
        for seed in range(4)
        for suffix in ("first", "second")
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": 1,
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        assert_matches_brute_force(
            dedup_lines(create_docs_from_texts(spark, texts)), texts, 0.8
        )


def test_bucket_counts_are_exact_and_shuffle_size_is_bounded(spark):
    tokens = transform(sequence(lit(1), lit(100)), lambda n: xxhash64("id", n))
    token_sets = spark.range(20_000, numPartitions=2).select(tokens.alias("tokens"))
    assert (
        measure_shuffle_bytes(
            spark, lambda: line_dedup._build_frequency_table(token_sets)
        )
        < 16 * line_dedup.FREQUENCY_BUCKETS
    )
    buckets = token_sets.select(explode("tokens")).select(
        line_dedup._bucket(col("col")).alias("bucket")
    )
    counts = line_dedup._bucket_counts(token_sets)
    expected = buckets.groupBy("bucket").count()
    assert (
        counts.toArrow().sort_by("bucket").to_pydict()
        == expected.toArrow().sort_by("bucket").to_pydict()
    )


def test_search_does_not_shuffle_texts_without_candidate_lines(spark, at_scale):
    long_word = array_join(
        transform(sequence(lit(1), lit(500)), lambda n: F.hex(xxhash64("id", n))), ""
    )
    unrelated_docs = spark.range(2, 1002).select(
        col("id").alias("doc_id"), long_word.alias("text")
    )
    docs = (
        create_docs_from_texts(spark, ["p q r s t", "p q r s"])
        .select("doc_id", "text")
        .union(unrelated_docs)
    )
    results = []
    assert (
        measure_shuffle_bytes(spark, lambda: results.append(dedup_lines(docs)))
        < 2_000_000
    )
    assert collect_sorted_rows(
        results[0].where("n_removed > 0"), "doc_id", "removed_lines"
    ) == [(1, [0])]


def test_handles_edge_cases_long_lines_large_group_and_exact_threshold(spark):
    shared_line = random_text(30, 2)
    long_line = random_text(20_000, 3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "p q r s t", "s r q p p", "p q r"]
    texts += [
        long_line,
        replace_random_words(long_line, 500, 1),
        replace_random_words(long_line, 9000, 2),
    ]
    texts += [
        f"{random_text(9, seed + 10)}\n\n{replace_random_words(shared_line, seed % 6, seed)}"
        for seed in range(200)
    ]
    texts.append("\n".join(random_words(20, 4) * 100))
    assert_matches_brute_force(
        dedup_lines(create_docs_from_texts(spark, texts)), texts, 0.8
    )


def test_similarity_at_and_just_below_threshold_across_size_classes(spark):
    texts = []
    for size, extra_dropped, direction in product(range(2, 170), (0, 1), (1, -1)):
        tokens = [f"{len(texts)}-{i}" for i in range(size)]
        texts.append(
            "\n".join(
                [" ".join(tokens), " ".join(tokens[size // 5 + extra_dropped :])][
                    ::direction
                ]
            )
        )
    assert_matches_brute_force(
        dedup_lines(create_docs_from_texts(spark, texts)), texts, 0.8
    )


def test_drop_repeated_lines_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    input_rows = [
        (1, "a b\nc d"),
        (1, "a b\nc d"),
        (1, "e f\na b"),
        (2, "b a\n \n"),
        (3, "g\nc d"),
        (4, None),
        (5, " "),
    ]
    expected_rows = [
        (1, "a b\nc d"),
        (1, "a b\nc d"),
        (1, "e f"),
        (3, "g"),
        (4, None),
        (5, " "),
    ]
    docs, expected = (
        with_conflicting_columns(
            create_docs_from_rows(spark, [*rows, (None, "g\na b")])
        )
        for rows in (input_rows, expected_rows)
    )
    assert_same_rows(drop_repeated_lines(docs), expected)
    expected_removed = [
        (None, []),
        (1, []),
        (1, []),
        (1, [1]),
        (2, [0]),
        (3, [1]),
        (4, []),
        (5, []),
    ]
    assert (
        collect_sorted_rows(dedup_lines(docs), "doc_id", "removed_lines")
        == expected_removed
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(create_docs_from_texts(spark, []))) == []


def test_job_matches_brute_force(spark, small_dir):
    texts = list(read_pandas(small_dir, "documents").sort_values("doc_id").text)
    assert_matches_brute_force(jobs.remove_repeated_lines(spark, small_dir), texts, 0.8)
