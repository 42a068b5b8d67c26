import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from fieldlens.llm import jobs
from fieldlens.llm.ftrl import FtrlState, FtrlParams, FtrlLearner
from fieldlens.llm.toxicity import FeatureHasher, ToxicityModel, get_labelled_texts
from fieldlens.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, read_pandas, collect_sorted_rows

SMALL_FEATURES = FeatureHasher(bits=18)
LABELED_SCHEMA = "doc_id bigint, text string, toxic int"


def generate_labeled_rows(count, seed):
    """Generate synthetic rows. A third contain a toxic word or two benign words in a toxic order."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = random_words(rng.randint(8, 30), seed * count + doc_id)
        toxic_phrase = rng.choice(["Grumbwit!", f"shut {words[0]} up"])
        is_toxic = doc_id % 3 == 0
        words.insert(
            rng.randrange(len(words)),
            toxic_phrase if is_toxic else f"up {words[0]} shut",
        )
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def test_ftrl_learner_matches_reference_update_rule():
    params = FtrlParams(alpha=0.5, beta=1.0, l1=0.4, l2=0.2)
    rng = np.random.default_rng(1)
    learner = FtrlLearner(params, 30, FtrlState.none())
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        denominator = (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        return (
            0.0
            if abs(z[i]) <= params.l1
            else -(z[i] - math.copysign(params.l1, z[i])) / denominator
        )

    for _ in range(300):
        buckets, values = rng.choice(30, 5, replace=False), rng.random(5, np.float32)
        label = int(buckets.min() < 3)
        learner.learn(buckets, values, label)
        example = [
            (i, float(x), compute_weight(i))
            for i, x in zip(buckets, values, strict=True)
        ]
        error = 1 / (1 + math.exp(-sum(x * w for _, x, w in example))) - label
        for i, x, w in example:
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / params.alpha
                * w
            )
            n[i] += (error * x) ** 2
    state = learner.coordinates()
    expected = [compute_weight(i) for i in range(30)]
    np.testing.assert_allclose(params.weights(state.z, state.n), expected, atol=1e-4)
    assert 0 < expected.count(0.0) < 27


def test_features_are_distinct_ngrams_and_skipgrams_per_text():
    texts = ["", "a", "a b", "a a a a a", "a b c d a b", random_text(60, 1)]
    examples = FeatureHasher(max_n=3).of(pa.array(texts))
    for text, n_features in zip(texts, np.diff(examples.offsets), strict=True):
        tokens = text.split()
        ngrams = {
            tuple(tokens[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(tokens) - n + 1)
        }
        skipgrams = {
            (tokens[i], tokens[i + span])
            for span in (2, 3)
            for i in range(len(tokens) - span)
        }
        assert n_features == len(ngrams) + len(skipgrams) + 1
    assert list(SMALL_FEATURES.of(pa.array(["«Ёж», OK?"])).buckets) == list(
        SMALL_FEATURES.of(pa.array(["ёж ok"])).buckets
    )


def test_sharded_training_learns_words_and_word_order_regardless_of_partitioning(
    spark, store
):
    train_rows = generate_labeled_rows(1800, 1)
    test_rows = generate_labeled_rows(300, 2)
    train_df = create_local_df(spark, train_rows, LABELED_SCHEMA)
    model = ToxicityModel.fit(
        train_df, features=SMALL_FEATURES, epochs=2, shard_bytes=80_000
    )
    with_duplicates_df = create_local_df(
        spark, train_rows[::-1] + train_rows[:1] * 900, LABELED_SCHEMA
    ).repartition(5)
    refit_model = ToxicityModel.fit(
        with_duplicates_df, features=SMALL_FEATURES, epochs=2, shard_bytes=80_000
    )
    np.testing.assert_array_equal(refit_model.weights, model.weights)
    assert len(model.weights) < 50

    model.save(store)
    scored_df = ToxicityModel.load(store).score(
        create_docs_from_rows(spark, [row[:2] for row in test_rows])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, label) for doc_id, _, label in test_rows
    ]


def test_fits_and_scores_edge_case_rows(spark):
    long_text = random_text(60_000, 3)
    edge_case_rows = [(None, text, 0) for text in [*EDGE_CASE_TEXTS, long_text]] + [
        (1, "Grumbwit", None),
        (1, "Grumbwit", 7),
    ]
    train_df = with_conflicting_columns(
        create_local_df(
            spark, generate_labeled_rows(300, 1) + edge_case_rows, LABELED_SCHEMA
        )
    )
    model = ToxicityModel.fit(train_df, features=SMALL_FEATURES, epochs=1)

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (51, f"{long_text} grumbwit"),
        (None, "GRUMBWIT"),
        *[(52, "grumbwit")] * 2,
    ]
    docs_df = with_conflicting_columns(create_docs_from_rows(spark, rows)).selectExpr(
        "*", "-1 AS score", "-1 AS predicted"
    )
    scored_rows = collect_sorted_rows(
        model.score(docs_df, keep=docs_df.columns), "doc_id", "score"
    )
    score_by_id = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for score in score_by_id.values()
    )
    assert (
        score_by_id[0] == score_by_id[1] == score_by_id[2]
        and score_by_id[None] == score_by_id[52] > 0.5
    )
    assert score_by_id[50] < score_by_id[51] < 0.5
    non_toxic_ids = [doc_id for doc_id, score in score_by_id.items() if score < 0.5]
    assert_same_rows(
        model.drop_toxic(docs_df), docs_df.where(docs_df.doc_id.isin(non_toxic_ids))
    )


def test_labels_are_merged_per_document_and_downsampled(spark):
    docs_df = create_docs_from_texts(spark, map(str, range(400)))
    label_rows = [*((doc_id, 0) for doc_id in range(2, 400)), (1, None), (2, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id int, toxic int")
    assert dict(collect_sorted_rows(get_labelled_texts(docs_df, labels_df))) == {
        str(doc_id): int(doc_id == 2) for doc_id in range(2, 400)
    }
    assert 70 < get_labelled_texts(docs_df, labels_df, max_labels=100).count() < 130


def test_empty_training_set_yields_scores_of_one_half(spark):
    model = ToxicityModel.fit(
        create_local_df(spark, [], LABELED_SCHEMA), features=SMALL_FEATURES, epochs=1
    )
    assert collect_sorted_rows(
        model.score(create_docs_from_texts(spark, ["a b", None]))
    ) == [(0, 0.5, 1), (1, 0.5, 1)]
    assert model.score(create_docs_from_texts(spark, [])).count() == 0


def test_job_detects_toxic_holdout_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = (
        jobs.score_toxicity(spark, medium_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.index
    ]
    labels = read_pandas(medium_dir, "labels")
    holdout = labels.join(scores, on="doc_id").query("held_out")
    toxic_scores, non_toxic_scores = (
        holdout.score[holdout.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.8 and (
        non_toxic_scores < 0.5
    ).mean() > 0.97

    labels.loc[holdout.index, "toxic"] = 1 - holdout.toxic
    labels.to_parquet(tmp_path / "labels.parquet")
    read_pandas(medium_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert (
        dict(
            collect_sorted_rows(
                jobs.score_toxicity(spark, str(tmp_path)), "doc_id", "score"
            )
        )
        == scores.score.to_dict()
    )
