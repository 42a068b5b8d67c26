"""The output directory for a job's tables, reports and models."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldlens.runtime import run_concurrently, get_checkpoint_dir, create_local_df
from fieldlens.sources.csv_files import CSV_OPTIONS

_MARKER_FILE = "_FIELDLENS"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """Named outputs under one root directory, on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None) -> Store:
        """Open a store at ``out_dir``, or a new one in the checkpoint directory. Reruns resume only with ``out_dir``.

        Jobs overwrite their previous outputs, so ``out_dir`` must be new, empty or an existing store.
        """
        store = cls(
            spark,
            str(
                out_dir or f"{get_checkpoint_dir(spark)}/fieldlens-{uuid.uuid4().hex}"
            ).rstrip("/"),
        )
        if not store.exists(_MARKER_FILE):
            fs, root = store.locate(".")
            if fs.exists(root) and len(fs.listStatus(root)):
                raise FileExistsError(
                    f"{store.root} holds other files; name a new or empty folder for the output"
                )
            fs.createNewFile(store.locate(_MARKER_FILE)[1])
            log.info("outputs go to %s", store.root)
        return store

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Store]:
        """Yield a temporary store for intermediate tables in the checkpoint directory. It is deleted on exit."""
        store = cls(
            spark, f"{get_checkpoint_dir(spark)}/fieldlens-scratch-{uuid.uuid4().hex}"
        )
        fs, root = store.locate(".")
        fs.mkdirs(root)
        try:
            yield store
        finally:
            fs.delete(root, True)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> Store:
        """Return a nested store for related outputs, such as a model's artifacts."""
        return Store(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists, even if only partially written."""
        fs, path = self.locate(name)
        return fs.exists(path)

    def has(self, name: str) -> bool:
        """Return whether ``name`` was fully written, as indicated by its ``_SUCCESS`` marker."""
        return self.exists(f"{name}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table ``name``."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(name)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``df`` and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def write_parts(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[str]
    ) -> list[DataFrame]:
        """Write ``df`` partitioned by ``partition_col`` in one pass and return a DataFrame per value, even if empty."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(partition_col).parquet(self.path(name))
        partitions = [f"{name}/{partition_col}={value}" for value in values]
        for fs, path in map(self.locate, partitions):
            fs.mkdirs(path)
        return [
            self.read(partition, df.drop(partition_col).schema)
            for partition in partitions
        ]

    def write_csv(self, name: str, df: DataFrame, separator: str = ",") -> None:
        """Export UTF-8 CSV files, each with a header, overwriting any previous export."""
        df.write.mode("overwrite").options(**CSV_OPTIONS, sep=separator).csv(
            self.path(name)
        )

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Export one JSON object per row, including nulls, and return the written lines in a ``record`` column."""
        df.write.mode("overwrite").json(self.path(name), ignoreNullFields=False)
        return self.spark.read.text(self.path(name), lineSep="\n").toDF("record")

    def write_parameters(self, name: str, parameters: Mapping[str, Any]) -> None:
        """Write a fitted model's parameters, including NumPy arrays, as one JSON document."""
        document = json.dumps(parameters, default=lambda array: array.tolist())
        document_df = create_local_df(self.spark, [(document,)], "value string")
        document_df.write.mode("overwrite").text(self.path(name))

    def read_parameters(self, name: str) -> dict[str, Any]:
        """Read the parameters written by :meth:`write_parameters`."""
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def locate(self, name: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for ``name``."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
