"""Recover records from CSV files with an unknown encoding and separator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fieldlens.runtime import materialize, create_local_df
from fieldlens.sources.charsets import ENCODINGS, ByteBigramModels
from fieldlens.sources.mixed_csv import parse_unmarked_csv_files
from fieldlens.sources.store import Store
from fieldlens.sources.unmarked_csv import read_csv_autodetect


def recover_csv_folder(
    spark: SparkSession,
    path: str,
    sample_path: str | None = None,
    out_dir: str | None = None,
    encodings: Sequence[str] = ENCODINGS,
) -> DataFrame:
    """Detect the encoding and separator of every file at ``path``, regardless of size, and parse its records.

    ``sample_path`` points to UTF-8 sample text in the same languages, which improves detection accuracy. Records are
    written to ``recovered_records``, and per-file detection results to ``detected_dialects``.
    """
    models = load_byte_models(spark, sample_path, encodings)
    return _write_outputs(
        read_csv_autodetect(spark, path, models), Store.open(spark, out_dir)
    )


def load_byte_models(
    spark: SparkSession, sample_path: str | None, encodings: Sequence[str] = ENCODINGS
) -> ByteBigramModels:
    """Fit byte bigram models on the UTF-8 text at ``sample_path``, or use only generic heuristics if none is given."""
    sample = (
        spark.read.text(sample_path)
        if sample_path
        else create_local_df(spark, [], "value string")
    )
    return ByteBigramModels.fit(sample, "value", encodings)


def recover_records(
    files: DataFrame, models: ByteBigramModels, store: Store
) -> DataFrame:
    """Parse, write and return the CSV records in ``files``, which must have a unique ``file_id`` and ``file_bytes``.

    Record 0 is the header. ``detected_dialects`` gets one row per file with its other columns, encoding, separator, and
    total and malformed record counts. A file with no records appears only there, with a null separator.
    """
    return _write_outputs(parse_unmarked_csv_files(files, models.decode), store)


def _write_outputs(parsed: DataFrame, store: Store) -> DataFrame:
    records = materialize(parsed)
    is_record = col("separator").isNotNull()
    file_level_cols = records.drop(
        "header", "record_no", "fields", "is_malformed"
    ).columns
    outputs = {
        "recovered_records": records.filter(is_record).select(
            "file_id", "record_no", "encoding", "separator", "fields"
        ),
        "detected_dialects": records.groupBy(file_level_cols).agg(
            count_if(is_record).alias("n_records"),
            count_if("is_malformed").alias("n_malformed"),
        ),
    }
    return store.write_all(outputs)["recovered_records"]
