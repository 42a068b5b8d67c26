"""Readers that load raw files into DataFrames with one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path``, a directory or glob, as ``(file_id, file_name, received_at, file_bytes)``."""
    return _scan_binary_files(spark, path, col("content").alias("file_bytes"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(file_id, file_name, received_at, file, size)`` without opening files. Join to scans on ``file``."""
    return _scan_binary_files(
        spark,
        path,
        col("_metadata.file_path").alias("file"),
        col("length").alias("size"),
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path``, a directory or glob, as ``(file_id, file_name, file_text)``."""
    text = make_valid_utf8(col("file_bytes").cast("string"))
    return read_binary_files(spark, path).select(
        "file_id", "file_name", text.alias("file_text")
    )


def _scan_binary_files(
    spark: SparkSession, path: str, *extra_cols: Column
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("file_id"),
            col("path").alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            *extra_cols,
        )
    )
