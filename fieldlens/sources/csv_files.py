"""CSV reader for a known dialect. Files are split into records in parallel, then parsed by Spark's CSV parser."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv, struct
from pyspark.sql.types import StringType, StructField, StructType

from fieldlens.runtime import create_local_df
from fieldlens.sources.csv_splits import read_records

# RFC 4180: a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    infer_types: bool = False,
    keep_text: Collection[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with a header, using the same parsing rules regardless of file size.

    Records end at LF, CRLF or CR; line endings inside quotes are preserved. Lines containing only spaces are skipped.
    Columns are strings unless ``infer_types`` is set. Columns whose lowercase names are in ``keep_text`` always stay
    strings, so that the ID '007' does not become 7. If ``position`` is given, a column of that name is appended as a
    sort key of file and record number.
    """
    options = {**CSV_OPTIONS, "sep": separator}
    records_df = read_records(spark, path, separator)
    header = (
        records_df.filter("number = 0")
        .orderBy("file")
        .select("record")
        .limit(1)
        .collect()
    )
    data_df = records_df.filter("number > 0")
    inference_df = create_local_df(spark, header, "record string")
    inference_df = (
        inference_df.union(data_df.select("record")) if infer_types else inference_df
    )

    java_dataset = getattr(inference_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_schema = DataFrame(
        spark.read.options(**options, inferSchema=infer_types)._jreader.csv(
            java_dataset
        ),
        spark,
    ).schema
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name.lower() in keep_text else f
            for f in inferred_schema
        ]
    )
    fields = from_csv(
        "record", schema.json(), {name: str(value) for name, value in options.items()}
    )
    position_cols = [struct("file", "number").alias(position)] if position else []
    return data_df.withColumn("fields", fields).select("fields.*", *position_cols)
