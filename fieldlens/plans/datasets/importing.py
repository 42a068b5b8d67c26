"""Ingest raw files into the data directory as the Parquet tables that other jobs read."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, regexp_replace, struct, transform, trim
from pyspark.sql.types import StructType

from fieldlens.operators.ordering import number_rows
from fieldlens.operators.shaping import conform_to_schema
from fieldlens.plans.datasets.recovery import load_byte_models
from fieldlens.runtime import materialize
from fieldlens.sources.charsets import ENCODINGS
from fieldlens.sources.csv_files import read_csv
from fieldlens.sources.files import read_binary_files, read_text_files
from fieldlens.sources.mixed_csv import combine_by_title
from fieldlens.sources.store import Store
from fieldlens.sources.tables import SCHEMAS, read_table, table_path
from fieldlens.sources.unmarked_csv import read_csv_autodetect

WHOLE_FILE_READERS = {"match_files": read_binary_files, "track_files": read_text_files}

_POSITION_COLUMN = "_position"

log = logging.getLogger(__name__)


def import_table(
    spark: SparkSession, data_dir: str, table: str, path: str, separator: str = ","
) -> DataFrame:
    """Import the files at ``path`` as a new table in the data directory.

    ``match_files`` and ``track_files`` store one row per file. Any other table is read from CSV with a header. Known
    tables use their declared schema, matched by column name; other tables get an inferred schema and a ``line_no``.
    """
    if table in WHOLE_FILE_READERS:
        df = WHOLE_FILE_READERS[table](spark, path)
    elif table in SCHEMAS:
        df = _apply_declared_schema(
            _normalize_column_names(
                read_csv(spark, path, separator, position=_POSITION_COLUMN)
            ),
            SCHEMAS[table],
        )
    else:
        records = read_csv(
            spark, path, separator, infer_types=True, position=_POSITION_COLUMN
        )
        df = _add_line_numbers(_normalize_column_names(records))
    df.write.parquet(table_path(data_dir, table))
    return read_table(spark, data_dir, table)


def import_unmarked_csv(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str,
    sample_path: str | None = None,
    out_dir: str | None = None,
    encodings: Sequence[str] = ENCODINGS,
) -> DataFrame:
    """Import CSV files as a new table, detecting each file's encoding, separator and column order.

    ``sample_path`` points to UTF-8 sample text in the same languages. Records that do not match their file's header
    are written to ``malformed_records``. Files may be of any size and use any of the ``encodings``.
    """
    models = load_byte_models(spark, sample_path, encodings)
    store = Store.open(spark, out_dir)
    parsed = read_csv_autodetect(spark, path, models)
    normalized_header = transform(
        "header", lambda name: regexp_replace(lower(trim(name)), r"(?U)\W+", "_")
    )
    records = materialize(parsed.withColumn("header", normalized_header))
    malformed = records.filter("is_malformed").select(
        "file_name", "record_no", "header", "fields"
    )
    if n_malformed := store.write("malformed_records", malformed).count():
        log.warning(
            "%d records do not fit their header; see %s",
            n_malformed,
            store.path("malformed_records"),
        )

    df = combine_by_title(
        records,
        table not in SCHEMAS,
        [struct("file_name", "record_no").alias(_POSITION_COLUMN)],
    )
    df = (
        _apply_declared_schema(df, SCHEMAS[table])
        if table in SCHEMAS
        else _add_line_numbers(df)
    )
    df.write.parquet(table_path(data_dir, table))
    return read_table(spark, data_dir, table)


def _normalize_column_names(records: DataFrame) -> DataFrame:
    return records.toDF(
        *(re.sub(r"\W+", "_", name.strip().lower()) for name in records.columns)
    )


def _add_line_numbers(records: DataFrame) -> DataFrame:
    return (
        number_rows(records, [_POSITION_COLUMN], "line_no")
        .select("line_no", *records.columns)
        .drop(_POSITION_COLUMN)
    )


def _apply_declared_schema(records: DataFrame, schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    key = column_names[0]
    if key not in records.columns:
        records = (
            _add_line_numbers(records)
            if key == "line_no"
            else records.withColumnRenamed("id", key)
        )
    if missing := [name for name in column_names if name not in records.columns]:
        raise ValueError(f"the files lack the columns {missing}")
    return conform_to_schema(records.select(column_names), schema)
