import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldlens.llm import jobs, substring_dedup
from fieldlens.llm.parcels import DistributedCounter
from fieldlens.llm.substring_dedup import remove_duplicate_substrings
from fieldlens.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    replace_random_words,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_sorted_rows

SUFFIX_SORT_EDGE_CASES = {
    "empty": b"",
    "short": b"banana",
    "constant": b"a" * 700,
    "zeros": b"\0" * 200 + b"\xff" + b"\0" * 100,
    "periodic": (b"abcdefghijklmnopqrstuvwxyz01234" * 20)[:-3],
    "long_repeats": random_text(60, 1).encode() * 5 + b"!",
    "two_letters": bytes(random.Random(1).choices(b"ab", [30, 1], k=3000)),
}


def assert_matches_brute_force(result_df, rows, width):
    actual = [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.without_repeats(rows, width), key=repr
    )


def test_difference_cover_includes_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("name", SUFFIX_SORT_EDGE_CASES)
def test_concatenated_buckets_equal_suffix_array(name):
    text = SUFFIX_SORT_EDGE_CASES[name]
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), size=64
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_handles_edge_case_rows_and_match_boundaries(spark):
    min_match = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    passage = random_text(80, 1)
    long_text = random_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        min_match[:30],
        min_match[30:],
        min_match,
        f"<{min_match[:49]}>",
        f"é{min_match}{min_match}è",
        "a" * 400,
    ]
    texts += [
        "a" * 55,
        f"{passage} and {passage}",
        passage,
        passage,
        long_text,
        replace_random_words(long_text, 900, 3),
        "\0" * 60,
        "\0" * 50,
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, random_text(30, 4)),
        (-(2**62), long_text[5000:5100]),
    ]
    rows += [
        (2**62, random_text(30, 4)),
        (2**62, random_text(30, 4)),
        (2**62, f"{random_text(30, 4)} {min_match}"),
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            with_conflicting_columns(create_docs_from_rows(spark, rows))
        ),
        rows,
        50,
    )


@pytest.mark.parametrize("width", [8, 50, 100])
def test_handles_multiple_batches_shuffle_hops_and_hot_anchors(spark, width):
    rng = random.Random(width)
    passage = random_text(40, 5)
    texts = [
        f"{random_text(5, seed)} {replace_random_words(passage, seed % 4, seed)} {random_text(seed % 20, seed)}"
        for seed in range(150)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(50)]
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts, strict=True))
    result_df = remove_duplicate_substrings(
        create_docs_from_rows(spark, rows),
        width,
        batch_bytes=5000,
        hot_anchor_pieces=60,
        fan_out=4,
    )
    assert_matches_brute_force(result_df, rows, width)


def test_frequent_passages_and_phrases_do_not_skew_shards():
    passage = random_text(100, 6)
    phrase = "a phrase that is only a little too short"
    texts = [
        f"{passage} {random_text(12, seed)} {phrase} {random_text(12, -seed - 5000)}".encode()
        for seed in range(2000)
    ]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    counter = DistributedCounter(10)
    search = substring_dedup._DuplicateSearch(50, 100, counter)
    replies = counter.replies.unpack(
        counter.reply(counter.reports.unpack(search.report_anchors(0, docs)))
    )
    pieces = search.pieces.unpack(search.send_pieces(0, docs, replies))
    shard_sizes = Counter(pieces["to"][~pieces["is_repeat"]])
    assert (
        max(shard_sizes.values())
        < 1.5 * shard_sizes.total() / search.pieces.n_destinations
    )


def test_hash_collisions_are_not_flagged_as_duplicates(monkeypatch):
    content = np.repeat(np.uint8([[1], [1], [2], [3], [3]]), 8, axis=1)
    ids = np.array([5, 4, 9, 7, 7])
    assert substring_dedup._is_duplicate(content, ids).tolist() == [
        True,
        False,
        False,
        False,
        False,
    ]
    monkeypatch.setattr(
        substring_dedup, "_content_hashes", lambda rows: np.zeros(len(rows), np.uint64)
    )
    assert not substring_dedup._is_duplicate(content, ids)[1:].any()


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_from_texts(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = list(
        read_pandas(small_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated_text).hexdigest())
        for *counts, spans, deduplicated_text in brute_force.without_repeats(rows, 50)
    ]
    assert collect_sorted_rows(
        jobs.remove_repeated_passages(spark, small_dir)
    ) == sorted(expected)
