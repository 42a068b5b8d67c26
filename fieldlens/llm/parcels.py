"""Shuffle billions of small records as a few compressed rows, and count keys across a corpus on top of that.

A shuffled row costs tens of bytes and about a microsecond, which is too expensive at one record per word. Instead,
each packed row holds all the records that one document batch sends to one destination.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from fieldlens.llm.batches import run_starts
from fieldlens.runtime import get_shuffle_partition_count

PACKED_RECORDS_SCHEMA = "address bigint, parcel binary"
BATCH_BYTES = 4 << 20
# Above this many destinations, a packed row would hold only a record or two, so the shuffle runs in multiple stages.
FAN_OUT = 1024


@dataclass(frozen=True)
class RecordRouter:
    """Routes records with the given NumPy ``fields`` to one of ``n_destinations`` groups, based on their ``to`` field."""

    fields: tuple[tuple, ...]
    n_destinations: int
    fan_out: int = FAN_OUT

    def records(self, to: np.ndarray, **columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array of records from columns. Omitted fields default to zero."""
        records = np.zeros(len(to), self._layout)
        for name, column in {"to": to, **columns}.items():
            records[name] = column
        return records

    def pack(self, records: np.ndarray) -> pa.Table:
        """Serialize ``records`` into ``PACKED_RECORDS_SCHEMA`` rows for the first shuffle stage."""
        return self._pack(records, self._spans[0])

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle packed rows through any intermediate stages and group them by destination."""
        for span in self._spans[1:]:
            packed_df = packed_df.groupBy("address").applyInArrow(
                self._forwarder(span), PACKED_RECORDS_SCHEMA
            )
        return packed_df.groupBy("address")

    def unpack(self, packed: pa.Table) -> np.ndarray:
        """Deserialize a group of packed rows into records. Order is not guaranteed."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self._layout.itemsize
        planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(record_size, -1)
            for blob in packed["parcel"].to_pylist()
        ]
        rows = np.concatenate(
            [np.empty((0, record_size), np.uint8), *(plane.T for plane in planes)]
        )
        return np.ascontiguousarray(rows).view(self._layout).ravel()

    @property
    def _layout(self) -> np.dtype:
        return np.dtype([("to", "<u4"), *self.fields])

    @property
    def _spans(self) -> list[int]:
        """The number of consecutive destinations that share a packed row at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_destinations:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _forwarder(self, span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packed: self._pack(self.unpack(packed), span)

    def _pack(self, records: np.ndarray, span: int) -> pa.Table:
        span_starts = records["to"] // span * span
        order = np.argsort(span_starts, kind="stable")
        span_starts = span_starts[order]
        rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        compress = zstandard.ZstdCompressor(1).compress
        addresses = []
        blobs = []
        for start, end in pairwise(
            [*run_starts(span_starts).tolist(), len(span_starts)]
        ):
            # Transpose into byte planes so that constant and slowly increasing fields compress to almost nothing.
            blobs.append(compress(rows[start:end].T.ravel()))
            # Any destination in the span can forward the row. Choose by content hash so that retries are deterministic.
            span_start = int(span_starts[start])
            addresses.append(
                span_start
                + zlib.crc32(blobs[-1]) % min(span, self.n_destinations - span_start)
            )
        return pa.table(
            {
                "address": pa.array(addresses, pa.int64()),
                "parcel": pa.array(blobs, pa.binary()),
            }
        )


@dataclass(frozen=True)
class DocumentBatches:
    """Documents hash-partitioned by id into batches of roughly equal size that are stable across passes."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, batch_bytes: int) -> DocumentBatches:
        """Partition ``doc_id`` and ``text`` rows into batches of about ``batch_bytes``. Rows with the same id share a batch."""
        total_bytes = (
            docs.agg(
                F.sum(coalesce(octet_length("text"), lit(0)).cast("bigint") + 16)
            ).first()[0]
            or 0
        )
        n_batches = max(
            math.ceil(total_bytes / batch_bytes),
            get_shuffle_partition_count(docs.sparkSession),
        )
        partition_key = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
            xxhash64("doc_id")
        )
        return cls(
            docs.withColumn("batch", pmod(partition_key, lit(n_batches))), n_batches
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(batch_id, docs)`` to each batch and return the combined rows."""
        return self.rows.groupBy("batch").applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def receive(
        self,
        router: RecordRouter,
        packed_df: DataFrame,
        func: Callable[[int, pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each batch with the records routed to it and apply ``func(batch_id, docs, records)``."""
        return (
            self.rows.groupBy("batch")
            .cogroup(router.deliver(packed_df))
            .applyInArrow(
                lambda key, docs, packed: func(
                    key[0].as_py(), _sort_documents(docs), router.unpack(packed)
                ),
                schema,
            )
        )


@dataclass(frozen=True)
class DistributedCounter:
    """Computes two global counts per hashed key and returns them to each batch that contains the key.

    A batch reports each key once, with its local counts, to a shard in its region of ``fan_out`` batches. With
    multiple regions, the regional shards send their partial sums to global shards in the same way. This bounds skew:
    even for a key in every document, a shard receives at most one record per batch in its region, or one per region.
    No counts are broadcast.
    """

    n_batches: int
    fan_out: int = FAN_OUT

    @property
    def reports(self) -> RecordRouter:
        """The router from batches to an equal number of shards, which are range-partitioned by key."""
        fields = (
            ("key", "<u8"),
            ("batch", "<u4"),
            ("slot", "<u4"),
            ("counts", "<u8", 2),
        )
        return RecordRouter(fields, self.n_batches, self.fan_out)

    @property
    def replies(self) -> RecordRouter:
        """The router from shards back to batches."""
        return RecordRouter(
            (("slot", "<u4"), ("counts", "<u8", 2)), self.n_batches, self.fan_out
        )

    def report(
        self,
        batch_id: int,
        keys: np.ndarray,
        first_counts: np.ndarray,
        second_counts: np.ndarray,
    ) -> pa.Table:
        """Pack a batch's two local counts for each of its distinct ``keys``."""
        start = batch_id // self.fan_out * self.fan_out
        return self._send(
            batch_id,
            keys,
            np.stack([first_counts, second_counts], 1),
            range(self.n_batches)[start:][: self.fan_out],
        )

    def gather(self, reports_df: DataFrame) -> GroupedData:
        """Group the output of :meth:`report` into shards that hold all counts for their keys, ready for :meth:`reply`."""
        shards = self.reports.deliver(reports_df)
        if self.n_batches <= self.fan_out:
            return shards
        return self.reports.deliver(
            shards.applyInArrow(
                lambda packed: self._pass_up(packed), PACKED_RECORDS_SCHEMA
            )
        )

    def reply(self, reports: np.ndarray) -> pa.Table:
        """Sum one shard's reports by key and pack the totals as one reply per report."""
        _, counts, key_indices = _sum_counts_by_key(reports)
        return self._answer(reports, counts.take(key_indices, axis=0))

    def hand_down(self, replies_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Address the output of :meth:`reply` to the batches that produced ``reports_df``."""
        if self.n_batches <= self.fan_out:
            return replies_df
        regional_shards = self.reports.deliver(reports_df).cogroup(
            self.replies.deliver(replies_df)
        )
        return regional_shards.applyInArrow(
            lambda reports, replies: self._pass_down(reports, replies),
            PACKED_RECORDS_SCHEMA,
        )

    @staticmethod
    def totals(replies: np.ndarray) -> np.ndarray:
        """Return the global counts as a ``(2, n_keys)`` array, in the order in which the batch reported its keys."""
        totals = np.empty((2, len(replies)), np.int64)
        totals[:, replies["slot"]] = replies["counts"].T
        return totals

    def _send(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray, shards: range
    ) -> pa.Table:
        shard_ids = shards.start + ((keys >> 32) * np.uint64(len(shards)) >> 32)
        records = self.reports.records(
            shard_ids,
            key=keys,
            batch=sender_id,
            slot=np.arange(len(keys)),
            counts=counts,
        )
        return self.reports.pack(records)

    def _answer(self, reports: np.ndarray, counts: np.ndarray) -> pa.Table:
        return self.replies.pack(
            self.replies.records(reports["batch"], slot=reports["slot"], counts=counts)
        )

    def _pass_up(self, packed_reports: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts_by_key(self.reports.unpack(packed_reports))
        return self._send(
            packed_reports["address"][0].as_py(), keys, counts, range(self.n_batches)
        )

    def _pass_down(
        self, packed_reports: pa.Table, packed_replies: pa.Table
    ) -> pa.Table:
        reports = self.reports.unpack(packed_reports)
        return self._answer(
            reports,
            self.totals(self.replies.unpack(packed_replies)).T[
                _sum_counts_by_key(reports)[2]
            ],
        )


def _sum_counts_by_key(
    reports: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and each report's index into those keys."""
    keys, key_indices = np.unique(reports["key"], return_inverse=True)
    sums = [
        np.bincount(key_indices, counts, len(keys)) for counts in reports["counts"].T
    ]
    return keys, np.stack(sums, 1).astype(np.uint64), key_indices


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
