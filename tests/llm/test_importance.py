import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fieldlens.llm import importance, jobs, jobs_sql
from fieldlens.llm.importance import NgramHasher
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def split_byte_tokens(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sample_sequentially(rows, target_texts, percent, hasher, seed):
    def hash_ngrams(text):
        words = split_byte_tokens(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, hasher.max_n + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % hasher.n_buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        hash_value = int(
            hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([text for _, text in rows], target_texts)
    )
    source_total = source_counts.total() + hasher.n_buckets
    target_total = target_counts.total() + hasher.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    result, candidates = [], []
    for doc_id, text in rows:
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        result.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                weight,
                None if doc_id is None else weight + gumbel_noise(doc_id),
                None,
            ]
        )
        if doc_id is not None and len(split_byte_tokens(text)) >= 20:
            candidates.append(result[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, result))


@pytest.mark.parametrize(
    "hashing", [NgramHasher(1), NgramHasher(3, 97)], ids=["words", "trigrams"]
)
def test_resample_matches_sequential_reference(spark, at_scale, hashing):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÀB_c-D9 x\x7fy",
        random_text(40_000, 1),
        *(random_text(size, size) for size in range(17, 50)),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(30, 2)),
        *[(-5, random_text(30, 30))] * 3,
    ]
    target_texts = [random_text(30, 30), None, "", random_text(25, 25).upper()]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows)).selectExpr(
        "*", "0 AS weight", "0 AS score", "0 AS place"
    )
    result = importance.resample(
        docs, create_docs_from_texts(spark, target_texts), 40, hashing, seed=7
    )
    assert Counter(collect_sorted_rows(result)) == (
        expected := sample_sequentially(rows, target_texts, 40, hashing, 7)
    )
    sampled_ids = [doc_id for doc_id, *_, rank in expected if rank]
    assert_same_rows(
        importance.filter_sampled(docs, result),
        docs.filter(col("doc_id").isin(sampled_ids)),
    )


def test_breaks_score_ties_by_lowest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "gumbel_noise", lambda seed: lit(0))
    docs = create_docs_from_texts(spark, [random_text(20, 1)] * 5)
    ranks = dict(
        collect_sorted_rows(importance.resample(docs, docs, 59), "doc_id", "rank")
    )
    assert ranks == {0: 1, 1: 2, 2: None, 3: None, 4: None}


def test_handles_empty_inputs_and_texts_without_words(spark):
    empty_df = create_docs_from_texts(spark, [])
    rows = [(1, None), (2, "?!"), (3, random_text(20, 1))]
    assert (
        importance.resample(empty_df, create_docs_from_texts(spark, ["a"])).count() == 0
    )
    result = importance.resample(
        create_docs_from_rows(spark, rows), empty_df, 100, seed=1
    )
    assert Counter(collect_sorted_rows(result)) == sample_sequentially(
        rows, [], 100, NgramHasher(), 1
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.resample_towards_benchmark(spark, small_dir),
        run_sql(jobs_sql.IMPORTANCE_SAMPLE_SQL, small_dir),
    )
