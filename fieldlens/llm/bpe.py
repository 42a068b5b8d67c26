"""Byte-level BPE encoding and decoding of whole documents. Rows are processed independently, without a shuffle.

Null and empty texts encode to no tokens, and null ``token_ids`` decode to an empty string. Strings that look like
special tokens are treated as ordinary text. The ``keep`` columns pass through unchanged, including nulls and
duplicates, unless an output column has the same name. Texts are never truncated, and empty input returns no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.llm.batches import (
    BoundedCache,
    WorkerSingleton,
    flatten_bytes,
    list_array,
    map_column,
    map_texts,
)
from fieldlens.llm.pieces import pretokenize
from fieldlens.llm.transducer import ID_BYTES, BpeTransducer
from fieldlens.llm.utf8 import Utf8StreamDecoder
from fieldlens.llm.vocabularies import read_vocabulary_file

# Pre-tokenization pattern of the published 50,000-token vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_CACHE_SIZE = 300_000
DECODE_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(byte.to_bytes() not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Defaults to the file in ``TOKENIZER_DIR``."""
        entries = filter(
            None,
            map(
                bytes.split, read_vocabulary_file(path, DEFAULT_RANKS_FILE).splitlines()
            ),
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class Codec:
    """Per-worker BPE encoder and decoder."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        transducer = BpeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._ids_of = BoundedCache(
            lambda piece: transducer.encode(piece.encode()), PIECE_CACHE_SIZE
        ).__getitem__
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(token_by_rank) + 1
        self._tokens = pa.array(
            [token_by_rank.get(rank, "�".encode()) for rank in range(self._unknown + 1)]
        )

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as token IDs packed into little-endian unsigned 32-bit integers."""
        return b"".join(map(self._ids_of, pretokenize(self._pattern, text)))

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text decoded from each chunk of IDs, then flush the decoder. Unknown IDs decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            clamped_ids = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), self._unknown
            )
            yield decoder.feed(
                flatten_bytes(self._tokens.take(clamped_ids))[0].tobytes()
            )
        yield decoder.close()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` into a single string."""
        return "".join(
            self.stream(
                ids[start : start + DECODE_CHUNK_SIZE]
                for start in range(0, len(ids), DECODE_CHUNK_SIZE)
            )
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Encode the ``text`` column into ``n_tokens`` and ``token_ids``.

    The IDs are an array or, if ``packed`` is set, the little-endian unsigned 32-bit integers that training loaders read.
    """
    codec = _create_worker_codec(docs.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        token_counts, ids = _encode_batch(codec.get(), texts)
        data, offsets = flatten_bytes(ids)
        return [
            token_counts,
            ids if packed else list_array(data.view("<i4"), offsets // ID_BYTES),
        ]

    return map_texts(
        docs,
        encode_texts,
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}",
        keep,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``token_ids`` into ``text``. Null or unknown IDs and truncated characters become U+FFFD."""
    codec = _create_worker_codec(encoded_df.sparkSession, vocabulary)
    return map_column(
        encoded_df,
        col("token_ids"),
        lambda ids: [_decode_batch(codec.get(), ids)],
        "text string",
        keep,
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_tokens``, packed ``token_ids`` and the round-trip ``decoded`` text in one Python worker pass."""
    codec = _create_worker_codec(docs.sparkSession, vocabulary)

    def round_trip_texts(texts: pa.Array) -> list[pa.Array]:
        token_counts, ids = _encode_batch(codec.get(), texts)
        return [token_counts, ids, _decode_batch(codec.get(), ids)]

    return map_texts(
        docs,
        round_trip_texts,
        "n_tokens bigint, token_ids binary, decoded string",
        keep,
    )


def _create_worker_codec(
    spark: SparkSession, vocabulary: Vocabulary
) -> WorkerSingleton:
    return WorkerSingleton(spark, Codec, dict(vocabulary.ranks), vocabulary.pattern)


def _encode_batch(codec: Codec, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    packed = [codec.encode(text) for text in texts.to_pylist()]
    return pa.array([len(ids) // ID_BYTES for ids in packed], pa.int64()), pa.array(
        packed, pa.binary()
    )


def _decode_batch(codec: Codec, token_ids: pa.Array) -> pa.Array:
    if pa.types.is_nested(token_ids.type):
        sequences = (
            row.values.fill_null(-1).to_numpy() if row.is_valid else ()
            for row in token_ids
        )
    else:
        sequences = (
            np.frombuffer(row, "<u4", len(row) // ID_BYTES) if row else ()
            for row in token_ids.to_pylist()
        )
    return pa.array([codec.decode(ids) for ids in sequences], pa.string())
