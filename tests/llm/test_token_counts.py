import random
import struct

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from fieldlens.llm import jobs
from fieldlens.llm.token_counts import (
    DEFAULT_MODEL_FILE,
    SentencePieceTokenCounter,
    UnigramTokenCounter,
    count_tokens,
)
from fieldlens.llm.vocabularies import read_vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    random_text,
    create_docs_from_rows,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_sorted_rows

# Appending these bytes to a serialised model sets its type to unigram without changing any other field.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library_count():
    """Return a reference unigram token counter that uses the default vocabulary and sums scores in double precision."""
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary_file(None, DEFAULT_MODEL_FILE)
    )
    n_special = 3 + 256
    pieces = [
        (model.id_to_piece(i), model.get_score(i) if i >= n_special else -1e9)
        for i in range(len(model))
    ]
    tokenizer = Tokenizer(Unigram(pieces, 0, True))
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁")).ids) if text else 0
    )


def test_matches_sentencepiece_when_float32_precision_suffices(small_dir):
    # The default vocabulary scores runs of spaces at -1e9. At that magnitude, float32 sums cannot distinguish path scores.
    model = (
        read_vocabulary_file(None, DEFAULT_MODEL_FILE).replace(
            struct.pack("<f", -1e9), struct.pack("<f", -4e4)
        )
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = SentencePieceTokenCounter(model)
    lines = [
        line
        for text in read_pandas(small_dir, "documents").text
        for line in text.split("\n")
        if len(line) < 500
    ]
    assert list(map(counter.count, lines)) == [
        len(processor.encode(line)) for line in lines
    ]


def test_tie_break_prefers_longer_final_token():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert UnigramTokenCounter(scores, byte_fallback=False).count("abcd") == 3
    assert (
        UnigramTokenCounter(scores | {"abc": -1.9}, byte_fallback=False).count("abcd")
        == 2
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "alphabet", ["abé", "abé▁"], ids=["within_words", "across_words"]
)
def test_handles_tied_scores_and_unknown_characters(alphabet, byte_fallback):
    rng = random.Random(3)
    for _ in range(10):
        multichar_pieces = (
            rng.choice("▁ab") + "".join(rng.choices(alphabet, k=rng.randint(1, 3)))
            for _ in range(25)
        )
        scores = {
            piece: -float(rng.randint(1, 4))
            for piece in ["a", "b", "▁", *multichar_pieces]
        }
        fallback_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
        tokenizer = Tokenizer(
            Unigram(
                [("<unk>", 0.0), *fallback_pieces, *scores.items()], 0, byte_fallback
            )
        )
        counter = UnigramTokenCounter(scores, byte_fallback)
        for _ in range(100):
            text = "".join(rng.choices("aaabbbé▁日", k=rng.randint(0, 30)))
            assert counter.count(text) == len(tokenizer.encode(text).ids), text


def test_handles_edge_case_rows(spark, library_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<s> <0x41>   ▁", random_text(3000, 1)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = with_conflicting_columns(create_docs_from_rows(spark, rows))
    result_rows = count_tokens(docs_df, keep=docs_df.columns).collect()
    assert len(result_rows) == len(rows)
    assert [row.n_tokens for row in result_rows] == [
        library_count(row.text) for row in result_rows
    ]
    assert count_tokens(create_docs_from_texts(spark, [])).count() == 0


def test_long_text_count_equals_sum_of_chunk_counts(spark, library_count):
    chunk = random_text(300, 2)
    assert collect_sorted_rows(
        count_tokens(create_docs_from_texts(spark, [" ".join([chunk] * 500)]))
    ) == [(0, 500 * library_count(chunk))]


def test_job_matches_reference_tokenizer(spark, medium_dir, library_count):
    docs_pdf = read_pandas(medium_dir, "documents")
    expected = sorted(
        zip(docs_pdf.doc_id, map(library_count, docs_pdf.text), strict=True)
    )
    assert (
        collect_sorted_rows(jobs.count_document_tokens(spark, medium_dir)) == expected
    )
