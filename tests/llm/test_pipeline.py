import hashlib

import pytest

import corpus_pipeline
from fieldlens.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows

ITEM = random_text(30, 1)
FOOTER = random_text(25, 2)
LONG = random_text(50_000, 3)


def wrap_lines(words: list[str], words_per_line: int) -> str:
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


TEXTS = {
    1: f"{random_text(60, 4)}\n{FOOTER}",
    2: f"{random_text(60, 5)}\n{replace_random_words(FOOTER, 1, 1)}",
    3: f"{random_text(60, 4)}\n{FOOTER}",
    4: wrap_lines(random_words(200, 6), 10),
    5: wrap_lines(random_words(200, 6)[:-2], 25),
    6: f"{random_text(200, 7)} {ITEM} {random_text(200, 8)}",
    7: random_text(60, 9).upper(),
    8: LONG,
}


def write_tables(spark, data_dir, rows, benchmark_text=ITEM):
    schema = "doc_id bigint, text string, lang string, n_chars bigint"
    docs = create_local_df(spark, [(*row, None, 0) for row in rows], schema)
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, store, monkeypatch
):
    null_id_row = (None, random_text(40, 10))
    duplicate_row = (9, random_text(40, 11))
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *TEXTS.items(),
            *enumerate(EDGE_CASE_TEXTS, 100),
            null_id_row,
            duplicate_row,
            duplicate_row,
        ],
    )
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, store.root), "doc_id", "decoded_sha256"
    )

    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 6, 8],
        [1, 2, 4, 5, 6, 8],
        [1, 2, 4, 6, 8],
        [1, 2, 4, 8],
    ]
    for (name, _), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        assert (
            store.read(name).dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(store.read(name), "doc_id")
        ] == [None, *expected_ids, 9, 9]
    assert store.read("decontamination").filter("n_chars != length(text)").count() == 0
    expected_rows = [
        null_id_row,
        (1, TEXTS[1]),
        (2, random_text(60, 5)),
        (4, TEXTS[4]),
        (8, LONG),
        duplicate_row,
        duplicate_row,
    ]
    assert result == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_rows
    ]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir, store.root), "doc_id", "decoded_sha256"
        )
        == result
    )


def test_line_dedup_does_not_hide_matches_and_new_input_forces_rerun(
    spark, tmp_path, store
):
    question = random_text(20, 12)
    answer = random_text(30, 13)
    page = wrap_lines(random_words(400, 14), 20)
    rows = [
        (1, f"{question}\n{random_text(40, 15)}"),
        (2, f"{random_text(40, 16)}\n{question}\n{answer}"),
        (3, page),
        (4, f"{page}\n{random_text(30, 17)}"),
        (5, f"{random_text(40, 15)}\n{random_text(19, 18)}"),
    ]
    for subdir, benchmark_text, expected_ids in (
        ("leaked", f"{question}\n{answer}", [1, 3]),
        ("other", ITEM, [1, 2, 3]),
    ):
        result = corpus_pipeline.run(
            spark,
            write_tables(spark, tmp_path / subdir, rows, benchmark_text),
            store.root,
        )
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
        ] == expected_ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stage_preserves_null_empty_and_long_texts(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(
        spark, tmp_path, [(doc_id, f"{ITEM}\n{FOOTER}") for doc_id in (1, 4, 5)]
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, LONG),
        (5, "twice"),
        (5, "twice"),
    ]
    result = stage(
        spark, with_conflicting_columns(create_docs_from_rows(spark, rows)), data_dir
    )
    if name == "bpe_encoding":
        rows = [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in rows
        ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "decoded_sha256" if name == "bpe_encoding" else "text"
        )
        == rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
