"""Parallel splitting of CSV files into records, with support for multiline quoted fields.

A task cannot tell whether its split starts inside quotes. The first pass therefore computes each split's final quote
state for both possible initial states, and the driver chains these summaries in file order to resolve the actual ones.
The second pass extracts the records, and those that cross a split boundary are then reassembled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    rtrim,
    sort_array,
    struct,
)

from fieldlens.runtime import materialize

_SplitKey = tuple[str, int]
_SAMPLE_BYTES = 1 << 16


class Dialect(NamedTuple):
    """A file's ``encoding`` and field ``separators``. A quote directly after any separator opens a quoted field."""

    encoding: str
    separators: Sequence[str]

    @property
    def left_open(self) -> str:
        """Regex matching a line with any number of complete fields followed by an unclosed quoted field."""
        sep_chars = re.escape("".join(self.separators))
        sep_pattern = "|".join(map(re.escape, self.separators))
        return f'^(?:(?:"(?:[^"]|"")*")?(?:[^"{sep_chars}][^{sep_chars}]*)?(?:{sep_pattern}))*"(?:[^"]|"")*$'


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each ``record`` of the UTF-8 files at ``path``, with its ``file`` and zero-based ``number`` in that file.

    A record ends at any CR or LF outside quotes. Records containing only spaces are skipped.
    """
    line_ending = detect_line_ending(spark, path)
    return assemble_records(
        scan_lines(spark, path, line_ending),
        line_ending,
        lambda _: Dialect("utf-8", [separator]),
    )


def scan_lines(spark: SparkSession, path: str, line_ending: bytes) -> DataFrame:
    """Read each ``line`` delimited by ``line_ending`` as binary, with its ``file`` and its split's ``start`` offset."""
    return spark.read.text(path, lineSep=line_ending.decode()).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("line"),
    )


def assemble_records(
    lines_df: DataFrame, line_ending: bytes, get_dialect: Callable[[str], Dialect]
) -> DataFrame:
    """Assemble lines split on ``line_ending`` into records as in :func:`read_records`, using each file's dialect."""
    spark = lines_df.sparkSession

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in group_lines_by_split(batches):
            in_quotes = [False, True]
            n_records = [0, 0]
            open_quote_pattern = get_dialect(file).left_open
            for chunk in _transcode_to_utf8(
                chunks, start, get_dialect(file).encoding, line_ending
            ):
                is_non_blank = _is_non_blank(chunk)
                for initial_state, in_quotes_after in enumerate(
                    _compute_quote_states(chunk, open_quote_pattern)[
                        np.array(in_quotes, int)
                    ]
                ):
                    in_quotes[initial_state] = bool(in_quotes_after[-1])
                    n_records[initial_state] += int(
                        np.count_nonzero(is_non_blank & ~in_quotes_after)
                    )
            yield pa.record_batch(
                {
                    "file": [file],
                    "start": [start],
                    "is_open": [in_quotes],
                    "n_records": [n_records],
                }
            )

    # The collected result is small: one row per split, comparable to the number of scan tasks.
    summaries_df = lines_df.mapInArrow(
        summarize_splits,
        "file string, start bigint, is_open array<boolean>, n_records array<bigint>",
    )
    initial_states: dict[_SplitKey, tuple[bool, int]] = {}
    for _, splits in groupby(sorted(summaries_df.collect()), lambda split: split.file):
        in_quotes, record_number = False, 0
        for split in splits:
            initial_states[split.file, split.start] = in_quotes, record_number
            in_quotes, record_number = (
                split.is_open[in_quotes],
                record_number + split.n_records[in_quotes],
            )
    broadcast_states = spark.sparkContext.broadcast(initial_states)

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in group_lines_by_split(batches):
            (in_quotes, record_number), open_quote_pattern = (
                broadcast_states.value[file, start],
                get_dialect(file).left_open,
            )
            for chunk_index, chunk in enumerate(
                _transcode_to_utf8(
                    chunks, start, get_dialect(file).encoding, line_ending
                )
            ):
                in_quotes_after = _compute_quote_states(chunk, open_quote_pattern)[
                    int(in_quotes)
                ]
                keep_mask = in_quotes_after | _is_non_blank(chunk)
                chunk = chunk.filter(keep_mask)
                in_quotes_after = in_quotes_after[keep_mask]
                if not len(chunk):
                    continue
                offsets = np.unique(
                    [0, *(np.flatnonzero(~in_quotes_after) + 1), len(chunk)]
                ).astype(np.int32)
                count = len(offsets) - 1
                is_complete = np.ones(count, bool)
                is_complete[0] &= not in_quotes
                is_complete[-1] &= not in_quotes_after[-1]
                position_cols = {
                    "file": [file] * count,
                    "start": np.full(count, start),
                    "turn": np.full(count, chunk_index),
                }
                text = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, chunk), pa.scalar(b"", chunk.type)
                )
                yield pa.record_batch(
                    position_cols
                    | {
                        "number": record_number + np.arange(count),
                        "is_whole": is_complete,
                        "text": text,
                    }
                )
                in_quotes = in_quotes_after[-1]
                record_number = record_number + np.count_nonzero(~in_quotes_after)

    schema = "file string, start bigint, turn bigint, number bigint, is_whole boolean, text binary"
    fragments_df = materialize(
        lines_df.mapInArrow(extract_fragments, schema).withColumn(
            "text", col("text").cast("string")
        )
    )
    sorted_texts = sort_array(collect_list(struct("start", "turn", "text"))).text
    reassembled_df = (
        fragments_df.filter("NOT is_whole")
        .groupBy("file", "number")
        .agg(array_join(sorted_texts, "").alias("text"))
    )
    records_df = (
        fragments_df.filter("is_whole")
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
    return records_df.select(
        "file", "number", rtrim(make_valid_utf8("text"), lit("\r\n")).alias("record")
    )


def detect_line_ending(spark: SparkSession, path: str) -> bytes:
    """Choose CR or LF as the line separator by sampling the first file. This affects task skew, never the records."""
    sc = spark.sparkContext
    for uri in spark.read.text(path).inputFiles()[:1]:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
        with closing(
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).open(hadoop_path)
        ) as stream:
            sample = stream.readNBytes(_SAMPLE_BYTES)
        if sample.count(b"\r") > 2 * sample.count(b"\n"):
            return b"\r"
    return b"\n"


def group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_SplitKey, Iterator[pa.Array]]]:
    """Yield the key of each split in a partition, with an iterator over its consecutive chunks of lines."""
    for split_key, chunks in groupby(
        _iter_line_chunks(batches), lambda chunk: chunk[0]
    ):
        yield split_key, (lines for _, lines in chunks)


def _transcode_to_utf8(
    chunks: Iterator[pa.Array], start: int, encoding: str, line_ending: bytes
) -> Iterator[pa.Array]:
    """Yield a split's chunks as UTF-8 lines, including line endings. Spark's reader already strips a UTF-8 BOM."""
    for chunk_index, lines in enumerate(chunks):
        if encoding != "utf-8":
            decoded_lines = [
                line.decode(encoding, "replace") for line in lines.to_pylist()
            ]
            if start == chunk_index == 0:
                decoded_lines[0] = decoded_lines[0].removeprefix("\N{BYTE ORDER MARK}")
            lines = pa.array(decoded_lines, lines.type)
        yield _split_keeping_line_endings(lines, line_ending)


def _split_keeping_line_endings(lines: pa.Array, line_ending: bytes) -> pa.Array:
    """Split ``lines`` further on whichever of CR and LF is not ``line_ending``, and restore each line's ending."""
    other_ending = b"\r\n".replace(line_ending, b"")
    segments = pc.split_pattern(lines, other_ending)
    is_last = np.diff(pc.list_parent_indices(segments).to_numpy(), append=-1) != 0
    return pc.binary_join_element_wise(
        segments.flatten(), pc.if_else(is_last, line_ending, other_ending), b""
    )


def _is_non_blank(lines: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(lines, r"[^ \r\n]").to_numpy(False)


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_SplitKey, pa.Array]]:
    """Yield ``(split_key, lines)`` chunks in order, slicing each batch at split boundaries."""
    for batch in batches:
        files, starts = batch["file"], batch["start"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        offsets = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        for offset, end in zip(offsets, [*offsets[1:], len(batch)], strict=True):
            yield (files[offset].as_py(), starts[offset].as_py()), batch["line"][
                offset:end
            ]


def _compute_quote_states(lines: pa.Array, open_quote_pattern: str) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes the chunk starts outside quotes, row 1 inside."""
    prefixed_lines = pc.binary_join_element_wise(
        pa.scalar(b'"', lines.type), lines, pa.scalar(b"", lines.type)
    )
    if_closed, if_open = (
        pc.match_substring_regex(text, open_quote_pattern).to_numpy(False)
        for text in (lines, prefixed_lines)
    )
    # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
    parity = np.cumsum(if_closed & ~if_open) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(if_closed == if_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset >= 0,
            if_closed[last_reset] ^ parity[last_reset],
            [[False], [True]],
        )
        ^ parity
    )
