import random

import pytest

from fieldlens.llm import jobs
from fieldlens.llm.lm_scoring import score_documents
from fieldlens.runtime import create_local_df
from tests.brute_force import auc
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import read_pandas, collect_sorted_rows


def ids(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id int")


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_models(spark, order):
    rng = random.Random(order)
    vocabulary = [*random_words(12, 1), "The", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=size)) for size in range(1, 80)),
        random_text(20_000, 2),
    ]
    rows = [*enumerate(texts), (30, texts[30]), (None, texts[40])]
    target_ids = [*range(0, len(texts), 3), 3, None, 999]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    result = score_documents(
        docs,
        ids(spark, target_ids),
        order,
        prior_weight=2.0,
        batch_bytes=9000,
        fan_out=3,
    ).collect()

    target_flags = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    expected = brute_force.cross_entropies(
        [text for _, text in rows], target_flags, order, 2.0
    )
    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    for (doc_id, text), is_target, losses in zip(
        rows, target_flags, expected, strict=True
    ):
        n_words, row = len(brute_force.split_words(text)), result_by_id[doc_id]
        assert (row.is_target, row.n_tokens) == (is_target, n_words and n_words + 1)
        assert (row.target_loss, row.background_loss) == pytest.approx(losses)
        assert row.score == (pytest.approx(losses[0] - losses[1]) if n_words else None)


def test_scores_separate_unlabelled_documents_by_word_order(spark):
    words = random_words(10, 3) * 30
    docs = create_docs_from_texts(
        spark, [" ".join(words[:: -1 if doc_id % 2 else 1]) for doc_id in range(40)]
    )
    scores = dict(
        collect_sorted_rows(
            score_documents(docs, ids(spark, range(0, 20, 2))), "doc_id", "score"
        )
    )
    assert (
        max(scores[doc_id] for doc_id in range(20, 40, 2))
        < 0
        < min(scores[doc_id] for doc_id in range(21, 40, 2))
    )


def test_handles_empty_target_and_empty_corpus(spark):
    assert collect_sorted_rows(
        score_documents(create_docs_from_texts(spark, ["a b", "b"]), ids(spark, [])),
        "score",
    ) == [(0.0,), (0.0,)]
    assert (
        collect_sorted_rows(
            score_documents(create_docs_from_texts(spark, []), ids(spark, [1]))
        )
        == []
    )


def test_job_assigns_higher_scores_to_low_quality_documents(spark, medium_dir):
    scored = jobs.score_against_good_documents(spark, medium_dir).toPandas()
    labelled = scored.merge(read_pandas(medium_dir, "labels"))
    assert len(scored) == len(read_pandas(medium_dir, "documents"))
    assert auc(labelled.quality == 0, labelled.score) > 0.8
