"""Read and write web page archives as dictionary-compressed WARC files.

Each task writes one ``.warc.zst`` file with a dictionary trained on that file's first records. Output goes through
Spark's own writer, so it supports every file system Spark does, and files from failed task attempts are never visible.
Spark's job commit publishes the whole archive. The files are renamed to the standard extension afterwards, but the
reader in this module does not depend on that rename.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlens.llm import warc_format
from fieldlens.llm.batches import iter_batch_slices
from fieldlens.llm.columns import text_or_empty
from fieldlens.llm.scratch import scratch, materialize
from fieldlens.sources.store import Store

COMPRESSION_LEVEL = 6
DICTIONARY_BYTES = 110 << 10
TRAINING_BYTES = 2 << 20
TARGET_FILE_BYTES = 64 << 20

_HEADER_BYTES = 400
_PART_FILE_GLOB = "part-*.txt"
_PARALLEL_RENAMES = 64
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary, file string, offset bigint, compressed_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    store: Store,
    name: str = "archives",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Write one record per ``(page_id, url, html)`` to files of about ``file_bytes`` and return the new directory.

    The payload is the UTF-8 encoded html, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest page id gets a response record and the others get revisit records. A row with a null id
    becomes a response that is never referenced, and duplicate rows produce duplicate records. A missing URL is written
    as ``about:blank``. Other columns are ignored. Pages are never split, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8(text_or_empty("url")).alias("url"),
        payload.alias("payload"),
        # SHA-1 collisions can be crafted, so deduplicate on SHA-256 instead.
        unhex(sha2(payload, 256)).alias("content"),
    )
    with scratch(spark) as persist:
        digests = persist(
            rows.select(
                "page_id",
                "content",
                octet_length("payload").cast("bigint").alias("n_bytes"),
            )
        )
        eligible = digests.where(col("n_bytes") >= min_revisit_bytes)
        id_ranges = eligible.groupBy("content").agg(
            F.min("page_id").alias("original"), F.max("page_id").alias("last")
        )
        duplicates = persist(id_ranges.where("original < last"))
        revisits = eligible.join(duplicates, "content").where("page_id > original")
        revisits = persist(revisits.select("page_id", "content", "original").distinct())

        total_bytes = digests.agg(F.sum(col("n_bytes") + _HEADER_BYTES)).first()[0] or 1
        min_partitions = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / TRAINING_BYTES),
        )
        # Repartition by the join key so that a single shuffle serves both the join and output file sizing.
        shuffled = rows.repartition(
            max(math.ceil(total_bytes / file_bytes), min_partitions),
            "page_id",
            "content",
        )
        joined = shuffled.join(revisits, ["page_id", "content"], "left").select(
            "page_id", "url", "payload", "original"
        )
        chunks = joined.mapInArrow(
            lambda batches: _encode_archive(batches, date), "chunk binary"
        )
        writer = chunks.select(col("chunk").cast("string")).write
        writer.options(compression="none", lineSep="\n", maxRecordsPerFile=0).text(
            store.path(name)
        )
    name_archives(spark, store.path(name))
    return store.path(name)


def name_archives(spark: SparkSession, folder: str) -> None:
    """Rename an archive's part files to the ``.warc.zst`` extension in parallel. This operation is idempotent."""
    archive = Store(spark, folder)
    fs, pattern = archive.locate(_PART_FILE_GLOB)

    def rename(name: str) -> None:
        if not fs.rename(
            archive.locate(name)[1],
            archive.locate(f"{name.removesuffix('txt')}warc.zst")[1],
        ):
            raise OSError(f"could not give {name} its final name")

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                rename,
                [status.getPath().getName() for status in fs.globStatus(pattern)],
            )
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row per record, with the ``file`` and ``offset`` of its frame.

    Only responses have a ``payload``, and their ``payload_digest`` is recomputed from it. The job fails on a mismatch
    with the declared digest, a corrupt frame, or a directory left by an incomplete write.
    """
    folder = Store(spark, path)
    if folder.exists("_temporary"):
        raise ValueError(f"the archive at {path} was not written to its end")
    file_glob = f"{{*.warc.zst,{_PART_FILE_GLOB}}}" if folder.has(".") else "*.warc.zst"
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                records = warc_format.read_records(content.as_buffer())
                for group in _chunk_by_size(
                    records, lambda record: len(record.block) + _HEADER_BYTES
                ):
                    columns = zip(
                        *(_describe(record, file) for record in group), strict=True
                    )
                    yield pa.record_batch(list(map(list, columns)), arrow_schema)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(path)
    )
    return files.select("path", "content").mapInArrow(parse_files, schema)


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index that omits payloads but keeps each page's ``payload_bytes`` and ``payload_digest``.

    A revisit takes both values from the response it references, whose page id is ``refers_to``. They are null if that
    response is missing.
    """
    index = materialize(
        records.withColumn(
            "payload_bytes", octet_length("payload").cast("bigint")
        ).drop("payload")
    )
    responses = index.where(col("record_type") == "response")
    meta_cols = ["payload_bytes", "payload_digest"]
    originals = responses.select("record_id", "page_id", *meta_cols).toDF(
        "refers_to_record", "refers_to", *meta_cols
    )
    revisits = index.where(col("record_type") == "revisit").drop(*meta_cols)
    lookup = materialize(
        originals.join(
            revisits.select("refers_to_record").distinct(), "refers_to_record"
        ).distinct()
    )
    pages = responses.unionByName(
        revisits.join(lookup, "refers_to_record", "left"), allowMissingColumns=True
    )
    return pages.select(
        "page_id",
        *meta_cols,
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
        "compressed_bytes",
    )


def _encode_archive(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as one WARC file, yielded as rows of consecutive byte chunks."""
    parts = (part for batch in batches for part in iter_batch_slices(batch, "payload"))
    pages = (
        page
        for part in parts
        for page in zip(*(column.to_pylist() for column in part.columns), strict=True)
    )
    groups = _chunk_by_size(
        (warc_format.build_page_record(*page, date) for page in pages), len
    )
    if not (first_group := next(groups, None)):
        return
    dictionary = warc_format.train_dictionary(
        first_group, DICTIONARY_BYTES, COMPRESSION_LEVEL
    )
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    ).compress
    file_header = warc_format.build_dictionary_frame(dictionary)
    for records in chain([first_group], groups):
        # The text writer appends a newline to each row. Wrap that byte in a skippable frame so readers ignore it.
        chunk = b"".join(
            [
                file_header,
                *map(compress, records),
                warc_format.build_extension_header(1),
            ]
        )
        yield pa.record_batch([pa.array([chunk], pa.binary())], ["chunk"])
        file_header = b""


def _chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into lists of about ``TRAINING_BYTES``."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_of(item)
        if size >= TRAINING_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _describe(record: warc_format.WarcRecord, file: str) -> tuple:
    get_header = record.headers.get
    algorithm, _, digest = get_header("warc-payload-digest", "").partition(":")
    payload = None
    if get_header("warc-type") == "response":
        payload = record.block.partition(b"\r\n\r\n")[2]
        declared_digest = digest
        digest = warc_format.payload_digest(payload)
        if algorithm == "sha1" and digest != declared_digest:
            raise ValueError(
                f"the record at byte {record.offset} of {file} does not match its digest"
            )
    page_id = (
        int(get_header("warc-page-id"))
        if get_header("warc-page-id", "").lstrip("-").isdecimal()
        else None
    )
    header_values = map(
        get_header, ("warc-target-uri", "warc-type", "warc-record-id", "warc-refers-to")
    )
    return (
        page_id,
        *header_values,
        digest or None,
        payload,
        file,
        record.offset,
        record.compressed_bytes,
    )
