"""Read directories of CSV files of any size, detecting each file's encoding and separator. No task loads a whole file.

Detection uses all of a file's bytes by aggregating per-split statistics. A first scan scores each split under every
encoding. The files are then parsed into records with every candidate treated as a separator, and an aggregation picks
the separator that gives each file the most consistent field count. If every quoted section is a complete field under
that separator, the parsed records are reused. Only the remaining files are parsed again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from fieldlens.operators.joins import join_lookup, union_all
from fieldlens.runtime import collect_bounded, create_local_df
from fieldlens.sources.charsets import (
    FILE_START_BYTES,
    ByteBigramModels,
    detect_bom_encoding,
)
from fieldlens.sources.csv_splits import (
    Dialect,
    assemble_records,
    group_lines_by_split,
    scan_lines,
    detect_line_ending,
)
from fieldlens.sources.files import list_files
from fieldlens.sources.mixed_csv import (
    SNIFFED_SEPARATORS,
    count_cuts,
    has_stray_quote,
    outline_of,
    separator_fit,
    split_fields,
)

# All file dialects are broadcast to every task, which takes about 30 MB at this limit. Larger reads are rejected.
MAX_FILES = 200_000

_ENCODING_COSTS_SCHEMA = "file string, start bigint, n_bytes bigint, marked string, costs array<array<bigint>>"
_RECORDS_SCHEMA = "file string, number bigint, record string"


def read_csv_autodetect(
    spark: SparkSession,
    path: str,
    models: ByteBigramModels,
    separators: Sequence[str] = SNIFFED_SEPARATORS,
) -> DataFrame:
    """Return one row per record of the files at ``path``. The result does not depend on the split size.

    The columns are ``file_id``, ``file_name``, ``received_at``, ``encoding``, ``separator``, ``header``, ``record_no``,
    ``fields`` and ``is_malformed``. Record 0 is the header. A non-empty file with no records has only that row, with a
    null ``separator``. Records end at LF, CRLF or CR outside quotes, and undecodable bytes become U+FFFD.

    UTF-16 is split wherever the two bytes of a line ending occur. That byte pair can also span a Gurmukhi or Gujarati
    letter and a character whose code point ends in 00, such as U+4E00, which corrupts the line.
    """
    outline = outline_of(col("record"), separators)
    line_ending = detect_line_ending(spark, path)
    encodings = dict(
        collect_bounded(
            detect_encodings(spark, path, models), MAX_FILES, "files in one read"
        )
    )
    initial_records = _read_records_by_dialect(
        spark,
        path,
        line_ending,
        {file: Dialect(encoding, separators) for file, encoding in encodings.items()},
    )

    separator_rows = _detect_separators(
        initial_records.select("file", "number", outline.alias("outline")), separators
    ).collect()
    separator_by_file = {row.file: row.separator for row in separator_rows}
    reparse_dialects = {
        file: Dialect(encodings[file], [separator])
        for file, separator, has_stray in separator_rows
        if has_stray
    }
    empty_headers = create_local_df(
        spark,
        [(file, 0, "") for file in encodings if file not in separator_by_file],
        _RECORDS_SCHEMA,
    )
    records = union_all(
        [
            initial_records.filter(~_is_in_files(reparse_dialects)),
            _read_records_by_dialect(spark, path, line_ending, reparse_dialects),
            empty_headers,
        ]
    )

    dialect_rows = [
        (file, encoding, separator_by_file.get(file))
        for file, encoding in encodings.items()
    ]
    dialects = create_local_df(
        spark, dialect_rows, "file string, encoding string, separator string"
    )
    files = (
        list_files(spark, path)
        .join(dialects, "file")
        .join(records.filter("number = 0"), "file")
    )
    headers = files.withColumn("header", split_fields(col("record"))).drop(
        "size", "number", "record"
    )
    parsed = join_lookup(records, headers, "file", "inner").select(
        *headers.drop("file").columns,
        col("number").alias("record_no"),
        split_fields(col("record")).alias("fields"),
    )
    return parsed.withColumn("is_malformed", size("fields") != size("header"))


def detect_encodings(
    spark: SparkSession, path: str, models: ByteBigramModels
) -> DataFrame:
    """Return the most likely ``encoding`` of each ``file`` at ``path``. A byte-order mark (BOM) takes precedence.

    UTF-16 code units are aligned to the start of the file, and a split cannot tell whether its first line is at an even
    offset. Each split therefore reports costs for both alignments, and the total length of earlier splits selects one.
    """
    line_ending = detect_line_ending(spark, path)

    def compute_split_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), line_batches in group_lines_by_split(batches):
            n_bytes, bom_encoding, costs = 0, None, 0
            for lines in line_batches:
                prefix = line_ending
                content = line_ending.join([*lines.to_pylist(), b""])
                if start == n_bytes == 0:
                    prefix = FILE_START_BYTES
                    bom_encoding = detect_bom_encoding(content)
                costs += np.roll(
                    models.cost(prefix + content), n_bytes - len(prefix), axis=0
                )
                n_bytes += len(content)
            split_metadata = {"file": [file], "start": [start], "n_bytes": [n_bytes]}
            yield pa.record_batch(
                split_metadata
                | {
                    "marked": pa.array([bom_encoding], pa.string()),
                    "costs": [costs.tolist()],
                }
            )

    def score_encoding(index: int, name: str) -> Column:
        return struct(
            F.sum(col("costs")[index]), lit(index), lit(name).alias("encoding")
        )

    offset = F.sum("n_bytes").over(Window.partitionBy("file").orderBy("start")) - col(
        "n_bytes"
    )
    splits = (
        scan_lines(spark, path, line_ending)
        .mapInArrow(compute_split_costs, _ENCODING_COSTS_SCHEMA)
        .withColumn("offset", offset)
    )
    file_stats = (
        splits.withColumn("costs", expr("costs[int(offset % 2)]"))
        .groupBy("file")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.max("marked").alias("marked"),
            array_min(
                array(
                    *(score_encoding(*entry) for entry in enumerate(models.encodings))
                )
            ).encoding.alias("cheapest"),
        )
    )
    # The scan strips the three-byte UTF-8 BOM, and n_bytes counts a line ending even for an unterminated last line.
    stripped_bom_encoding = when(
        (col("size") - zeroifnull("n_bytes")).isin(2, 3), "utf-8"
    )
    encoding = coalesce(
        "marked", stripped_bom_encoding, "cheapest", lit(models.encodings[0])
    ).alias("encoding")
    return (
        list_files(spark, path)
        .join(file_stats, "file", "left")
        .select("file", encoding)
    )


def _read_records_by_dialect(
    spark: SparkSession, path: str, line_ending: bytes, dialects: Mapping[str, Dialect]
) -> DataFrame:
    """Read the records of the files listed in ``dialects``. No other file is opened."""
    if not dialects:
        return create_local_df(spark, [], _RECORDS_SCHEMA)
    files_by_ending = defaultdict(list)
    for file, dialect in dialects.items():
        files_by_ending[line_ending.decode().encode(dialect.encoding)].append(file)
    lines = union_all(
        scan_lines(spark, path, ending).filter(_is_in_files(files))
        for ending, files in files_by_ending.items()
    )
    broadcast_dialects = spark.sparkContext.broadcast(
        {file: tuple(dialect) for file, dialect in dialects.items()}
    )
    return assemble_records(
        lines, line_ending, lambda file: Dialect(*broadcast_dialects.value[file])
    )


def _is_in_files(files: Iterable[str]) -> Column:
    # A single SQL string sends the whole list to the JVM in one call. Hex literals avoid escaping the file names.
    literals = ", ".join(f"string(X'{file.encode().hex()}')" for file in files)
    return expr(f"file IN ({literals})") if literals else lit(False)


def _detect_separators(outlines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Return the best ``separator`` per ``file``, with ``has_stray`` set if it leaves stray quotes in any record."""

    def evaluate_separator(index: int, separator: str) -> Column:
        n_separators, is_stray = (
            metric(col("outline"), separator)
            for metric in (count_cuts, has_stray_quote)
        )
        return struct(
            lit(index).alias("place"),
            n_separators.alias("cuts"),
            is_stray.alias("is_stray"),
        )

    record_stats = inline(
        array(*(evaluate_separator(*entry) for entry in enumerate(separators)))
    )
    by_field_count = (
        outlines.select("file", "number", record_stats)
        .groupBy("file", "place", "cuts")
        .agg(
            count_if(~col("is_stray")).alias("n_sound"),
            bool_or("is_stray").alias("has_stray"),
            F.min("number").alias("first"),
        )
    )
    by_separator = by_field_count.groupBy("file", "place").agg(
        min_by(separator_fit(col("n_sound"), col("cuts")), "first").alias("fit"),
        bool_or("has_stray").alias("has_stray"),
    )
    candidate = struct(
        lit(list(separators))[col("place")].alias("separator"), "has_stray"
    )
    best = max_by(candidate, struct("fit", -col("place"))).alias("best")
    return by_separator.groupBy("file").agg(best).select("file", "best.*")
