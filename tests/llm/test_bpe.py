import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlens.llm import bpe, jobs
from fieldlens.llm.pieces import pretokenize
from fieldlens.llm.transducer import BpeTransducer
from fieldlens.llm.utf8 import Utf8StreamDecoder
from fieldlens.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
ALL_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary.ranks, vocabulary.pattern)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks, vocabulary.pattern)


def make_tiktoken_encoder(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@HYPOTHESIS_SETTINGS
@given(
    st.text(
        st.sampled_from("ab the'sll \n\t\x1c\x85\xa0=-0é日😀")
        | st.characters(exclude_categories=["Cs"])
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = unpack_token_ids(codec.encode(text))
    assert ids == expected_ids(text)
    assert codec.decode(ids) == text


def test_encoding_matches_tiktoken_across_character_classes(codec, expected_ids):
    text = "".join(
        f"a{c}1{c}. {c}'s" for c in ALL_CHARACTERS[:0x3100] + ALL_CHARACTERS[0x3100::37]
    )
    assert unpack_token_ids(codec.encode(text)) == expected_ids(text)


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    encode_matches = make_tiktoken_encoder(
        {byte.to_bytes(): byte for byte in range(256)}, character_class
    )
    matched_chars = pretokenize(regex.compile(character_class), ALL_CHARACTERS)
    assert not set(matched_chars) ^ set(bytes(encode_matches(ALL_CHARACTERS)).decode())


@pytest.mark.parametrize("seed", range(8))
def test_transducer_handles_unreachable_tokens_and_small_state_cache(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    transducer = BpeTransducer(ranks, max_arcs=20)
    reference_encoder = make_tiktoken_encoder(ranks, ".+")
    for length in [*range(1, 8)] * 20 + [3000]:
        text = "".join(rng.choices("abc", k=length))
        assert unpack_token_ids(transducer.encode(text.encode())) == reference_encoder(
            text
        )


@pytest.mark.parametrize(
    "piece",
    [b"a" * 5000, b"-" * 5000, random_text(900, 1).replace(" ", "").encode()],
    ids=len,
)
def test_transducer_emits_tokens_with_bounded_lookahead(vocabulary, piece):
    token_lengths = {rank: len(token) for token, rank in vocabulary.ranks.items()}
    outputs = BpeTransducer(vocabulary.ranks).outputs(piece)
    emitted_bytes = np.cumsum(
        [sum(token_lengths[rank] for rank in unpack_token_ids(ids)) for ids in outputs]
    )
    assert emitted_bytes[-1] == len(piece)
    assert (np.arange(len(outputs)) - emitted_bytes).max() <= 2 * max(
        token_lengths.values()
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=4,
        ).map(bytes)
    )
)
def test_utf8_stream_decoder_matches_builtin_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_buffers_character_split_across_tokens(codec, vocabulary):
    chunks = [[vocabulary.ranks[bytes([byte])]] for byte in "a😀".encode()]
    assert list(codec.stream(chunks)) == ["a", "", "", "", "😀", ""]
    assert list(codec.stream(chunks[:-1]))[-1] == "�"


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, packed):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", random_text(90_000, 2)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    encoded = bpe.encode(docs, vocabulary, keep=docs.columns, packed=packed)
    for row in encoded.collect():
        ids = unpack_token_ids(row.token_ids) if packed else row.token_ids
        assert (ids, row.n_tokens) == (expected_ids(row.text or ""), len(ids))
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == collect_sorted_rows(
        create_docs_from_rows(spark, rows).fillna("")
    )


def test_handles_invalid_token_ids_and_empty_input(spark, vocabulary):
    encoded = create_local_df(
        spark,
        [(0, None), (1, [64, -5, None, 99_999])],
        "doc_id int, token_ids array<int>",
    )
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == [
        (0, ""),
        (1, "a���"),
    ]
    assert (
        bpe.encode_and_decode(create_docs_from_texts(spark, []), vocabulary).count()
        == 0
    )


def test_job_reports_token_id_and_text_digests(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = read_pandas(small_dir, "documents")
    assert collect_sorted_rows(jobs.encode_documents(spark, small_dir)) == sorted(
        map(build_expected_row, docs.doc_id, docs.text)
    )
