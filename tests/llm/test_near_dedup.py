import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if

from fieldlens.llm import jobs, jobs_sql, near_dedup
from fieldlens.llm.components import connected_components
from fieldlens.llm.minhash import MinHasher
from fieldlens.llm.near_dedup import (
    BLOCK_VALUES,
    drop_near_duplicates,
    find_duplicate_groups,
)
from fieldlens.llm.scratch import scratch
from fieldlens.runtime import create_local_df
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
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-30, 30), 60)),
        *((500, leaf) for leaf in range(400, 600)),
    ]
    edges += [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(130)
    ] * 2
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    with scratch(spark) as materialize:
        actual = collect_sorted_rows(
            connected_components(
                create_local_df(spark, [*edges, (1, None)], "a bigint, b bigint"),
                materialize,
            )
        )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = MinHasher(1, Fraction(4, 5))
    vocabulary = [f"w{i}" for i in range(20_000)]
    starts = [base + offset for base in range(0, 20_000, 100) for offset in (0, 10)]
    texts = [" ".join(vocabulary[start : start + 90]) for start in starts]
    signatures = hasher.signatures(hasher.sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.2
    )
    assert (
        agreement.min() * signatures.shape[1]
        > hasher.min_agreement
        > 0.6 * signatures.shape[1]
    )


@pytest.mark.parametrize(
    ("threshold", "width", "block_values"), [(0.85, 3, 8000), (0.8, 5, BLOCK_VALUES)]
)
def test_handles_large_group_near_threshold_transitive_matches_and_edge_cases(
    spark, at_scale, threshold, width, block_values
):
    original = random_text(100, 1)
    chain_words = random_words(200, 2)
    long_text = random_text(80_000, 3)
    boundary_words = random_words(20 + width - 1, 4)
    texts = [replace_random_words(original, 1 + seed % 4, seed) for seed in range(250)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    texts += [
        " ".join(boundary_words[: round(20 * similarity) + width - 1])
        for similarity in (1, threshold, 0.5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "a b",
        "A\n\tB",
        "b a",
        long_text,
        replace_random_words(long_text, 100, 5),
    ]
    random.Random(6).shuffle(texts)
    actual = collect_sorted_rows(
        find_duplicate_groups(
            create_docs_from_texts(spark, texts), threshold, width, block_values
        )
    )
    assert actual == brute_force.near_duplicate_groups(texts, threshold, width)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    template = random_text(160, 1)
    comparison_counts = []
    original_check = near_dedup._check_in_tiles
    texts = [f"{template} {random_text(25, seed)}" for seed in range(10, 310)]
    texts += [
        replace_random_words(texts[200], 1, 1),
        replace_random_words(texts[201], 2, 2),
        *[texts[202]] * 5,
    ]

    def check_spy(groups, *args):
        pair_counts = groups.groupBy("group").agg(
            (count_if("is_probe") * count_if("is_target")).alias("n")
        )
        comparison_counts.append(sum(row.n for row in pair_counts.collect()))
        return original_check(groups, *args)

    monkeypatch.setattr(near_dedup, "_check_in_tiles", check_spy)
    actual = collect_sorted_rows(
        find_duplicate_groups(
            create_docs_from_texts(spark, texts), 0.85, 3, block_values=3000
        )
    )
    assert actual == brute_force.near_duplicate_groups(texts, 0.85, 3)
    assert sum(comparison_counts) < 30 * len(texts)


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    first_text = random_text(100, 7)
    second_text = random_text(100, 8)
    expected_rows = [
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (None, first_text),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        create_docs_from_rows(
            spark,
            [
                *expected_rows,
                (2, first_text),
                (3, replace_random_words(second_text, 1, 1)),
            ],
        )
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        with_conflicting_columns(create_docs_from_rows(spark, expected_rows)),
    )
    expected_groups = [
        (None, None, True),
        *[(1, 1, True)] * 3,
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
    ]
    assert (
        collect_sorted_rows(
            find_duplicate_groups(docs), "doc_id", "component_id", "kept"
        )
        == expected_groups
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_duplicate_groups(create_docs_from_texts(spark, [])))
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.group_near_duplicates(spark, medium_dir),
        run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, medium_dir),
    )
