"""Token counting for a unigram tokenizer, without materializing the tokens.

The best segmentation is the one whose pieces have the highest total score. The Viterbi algorithm tracks that score
and the corresponding piece count at each position, so it needs no backpointers or backtracking pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fieldlens.llm.batches import BoundedCache, WorkerSingleton, map_texts
from fieldlens.llm.vocabularies import read_vocabulary_file

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_CACHE_SIZE = 1_000_000
# Unigram tokenizer conventions: the whitespace marker, and how far an unknown character scores below the worst piece.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramTokenCounter:
    """Counts the pieces in the best segmentation of normalized text, given the piece ``scores``.

    Follows the tokenizer's rules. Ties between paths to a position go to the one with the longer last piece. A
    character that is not in the vocabulary is unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte;
    otherwise, each run of unknown characters counts as one token. Scores are summed per word in double precision.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # If no piece crosses a word boundary, words are independent and their counts can be cached.
        has_multiword_pieces = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        can_split_words = SPACE_MARKER in scores and not has_multiword_pieces
        self._split = re.compile(
            f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if can_split_words
            else "(?s).+"
        ).findall
        self._count_of = BoundedCache(self._viterbi, WORD_CACHE_SIZE).__getitem__

    def count(self, normalized_text: str) -> int:
        """Count the tokens in a text whose spaces have already been replaced with ``SPACE_MARKER``."""
        return sum(map(self._count_of, self._split(normalized_text)))

    def _viterbi(self, word: str) -> int:
        # The automaton yields matches by end position, then longest first. Tie-breaking relies on this order.
        matches = self._automaton.iter(word)
        unknown_score = self._unknown_score
        if not self._characters.issuperset(word):
            unknown_matches = [
                (end, (1, unknown_score))
                for end, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for last_idx, (length, score) in matches:
            end = last_idx + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end], counts[end] = path_score, counts[end - length] + 1
                if score == unknown_score:
                    n_added = (
                        len(word[last_idx].encode())
                        if self._byte_fallback
                        else int(last_idx not in unknown_ends)
                    )
                    counts[end] = counts[last_idx] + n_added
                    unknown_ends.add(end)
        return counts[-1]


class SentencePieceTokenCounter:
    """Counts tokens in raw text using the normalizer, pieces and scores of a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        self._normalize = processor.normalize
        self._counter = UnigramTokenCounter(
            scores, byte_fallback=any(map(processor.is_byte, ids))
        )

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, excluding BOS and EOS tokens."""
        return self._counter.count(self._normalize(text))


def count_tokens(
    docs: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_tokens`` for each ``text``, treating the model's pieces and scores as a unigram vocabulary.

    Rows are processed independently, without a shuffle. Null and empty texts have 0 tokens. The columns in ``keep``
    are passed through unchanged, including nulls and duplicates, except that an existing ``n_tokens`` is replaced.
    Texts are never truncated, and empty input produces no rows.
    """
    counter = WorkerSingleton(
        docs.sparkSession,
        SentencePieceTokenCounter,
        read_vocabulary_file(model_path, DEFAULT_MODEL_FILE),
    )

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(map(counter.get().count, texts.to_pylist())), pa.int64())]

    return map_texts(docs, count_batch, "n_tokens bigint", keep)
