from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldlens.llm import jobs
from fieldlens.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_benchmark_matches,
)
from fieldlens.runtime import get_checkpoint_dir, create_local_df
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
from tests.support import assert_same_rows, read_pandas

BENCHMARK_ITEMS = [
    (item_id, random_text(size, 100 + item_id))
    for item_id, size in enumerate([5, 6, 14, 20, 21, 37, 64, 150, 700])
]


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def collect_matches(result):
    return [[tuple(match) for match in row.matches] for row in sorted(result.collect())]


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, BLOCK_BYTES), (0.5, 3000), (1, BLOCK_BYTES)]
)
def test_exact_edited_truncated_and_split_items_match_brute_force(
    spark, threshold, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(60_000, 1)} {BENCHMARK_ITEMS[0][1]} {random_text(60_000, 2)} {BENCHMARK_ITEMS[3][1]}",
    ]
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        midpoint = len(words) // 2
        prefix_length = len(words) * 5 // 6
        split_item = " ".join(
            [*words[: midpoint + 4], *random_words(500, item_id), *words[midpoint:]]
        )
        variants = [
            item,
            replace_random_words(item, 1, item_id),
            replace_random_words(item, 3, item_id),
            " ".join(words[:prefix_length]),
            split_item,
        ]
        texts += [
            item,
            *(
                f"{random_text(40 * seed, seed)} {text} {random_text(300, seed)}"
                for seed, text in enumerate(variants)
            ),
        ]
    actual = collect_matches(
        find_benchmark_matches(
            create_docs_from_texts(spark, texts),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
            threshold,
            block_bytes=block_bytes,
        )
    )
    assert actual == [
        brute_force.find_contaminating_items(text, BENCHMARK_ITEMS, threshold)
        for text in texts
    ]
    assert sum(map(len, actual)) >= 3 * len(BENCHMARK_ITEMS)


def test_matching_uses_inclusive_threshold_and_ignores_case_and_punctuation(spark):
    words = BENCHMARK_ITEMS[2][1].split()
    texts = [
        " ".join(words[:12]),
        " ".join(words[:11]),
        "«" + ",\n".join(words).upper() + "…»",
    ]
    assert collect_matches(
        find_benchmark_matches(
            create_docs_from_texts(spark, texts),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    ) == [[(2, 0.8)], [], [(2, 1.0)]]


def test_handles_edge_case_items_and_empty_inputs(spark):
    text = BENCHMARK_ITEMS[3][1]
    items = [
        (1, None),
        (2, ""),
        (3, " ".join(text.split()[:4])),
        (4, text),
        (4, text),
        (5, text),
        (None, text),
    ]
    docs = create_docs_from_texts(spark, [text, None])
    assert collect_matches(
        find_benchmark_matches(docs, create_benchmark_df(spark, items))
    ) == [[(None, 1.0), (3, 1.0), (4, 1.0), (5, 1.0)], []]
    assert collect_matches(
        find_benchmark_matches(docs, create_benchmark_df(spark, []))
    ) == [[], []]
    assert (
        find_benchmark_matches(
            create_docs_from_texts(spark, []), create_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_matches_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, "中国的首都是哪座城市？"),
        (3, "首都"),
        (4, "zugzwang"),
    ]
    texts = [
        "So: who wrote MOBY DICK, then",
        "who wrote Moby",
        "请问中国的首都是哪座城市呢",
        "a zugzwang 在首都",
    ]
    actual = collect_matches(
        find_benchmark_matches(
            create_docs_from_texts(spark, texts), create_benchmark_df(spark, items)
        )
    )
    assert actual == [[(1, 1.0)], [], [(2, 1.0), (3, 1.0)], [(3, 1.0), (4, 1.0)]]


def test_multi_block_benchmark_does_not_checkpoint_text(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    docs = create_docs_from_texts(spark, [item for _, item in BENCHMARK_ITEMS])
    assert all(
        collect_matches(
            find_benchmark_matches(
                docs,
                create_benchmark_df(spark, BENCHMARK_ITEMS),
                keep=docs.columns,
                block_bytes=4000,
            )
        )
    )
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert new_files and all(
        pq.read_schema(file).names == ["digest", "earlier"] for file in new_files
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    leaked_text = BENCHMARK_ITEMS[4][1]
    rows = [
        (1, leaked_text),
        (1, "same id"),
        (None, leaked_text),
        (None, "no id"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    assert_same_rows(
        drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS)),
        docs.where(~docs.text.eqNullSafe(leaked_text)),
    )


def test_job_matches_brute_force(spark, small_dir):
    items = list(read_pandas(small_dir, "benchmark").itertuples(index=False))
    texts = read_pandas(small_dir, "documents").sort_values("doc_id").text
    result = jobs.find_benchmark_leaks(spark, small_dir)
    expected = [
        brute_force.find_contaminating_items(text, items, 0.8) for text in texts
    ]
    assert collect_matches(result) == expected
    assert result.where("contaminated").count() == sum(map(bool, expected)) > 0
