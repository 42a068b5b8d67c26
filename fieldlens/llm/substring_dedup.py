"""Exact substring deduplication across documents, based on suffix sorting.

A *window* is the substring of length ``min_bytes`` at a given position. Its *anchor* (minimizer) is the minimum hash
of its substrings of about half that length, so equal windows have equal anchors. Adjacent windows usually share an
anchor and are shuffled together as one *piece*.

1. Count anchors across the corpus. A piece whose anchor occurs in only one document cannot contain a duplicate.
2. Partition the remaining pieces into shards by anchor. Each shard keeps identical pieces only from the document with
   the smallest id, then sorts the suffixes of their windows blockwise so that equal windows are adjacent.
3. Send the later occurrences back to their documents as spans and remove them from the text.

Identical pieces are also deduplicated within each batch before the shuffle. Pieces with a hot anchor are split into
single windows and partitioned by content hash. This prevents common passages and phrases from skewing the shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldlens.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    run_starts,
)
from fieldlens.llm.columns import text_or_empty
from fieldlens.llm.parcels import (
    BATCH_BYTES,
    FAN_OUT,
    PACKED_RECORDS_SCHEMA,
    DocumentBatches,
    RecordRouter,
    DistributedCounter,
)
from fieldlens.llm.shingles import GOLDEN_RATIO_64, byte_windows, mix64
from fieldlens.llm.suffix_array import SuffixSorter

WINDOWS_PER_PIECE = 32
HOT_ANCHOR_THRESHOLD = 10_000
SHARDS_PER_BATCH = 2
_HASH_CHUNK_SIZE = 1 << 15

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    batch_bytes: int = BATCH_BYTES,
    hot_anchor_pieces: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, before any removal, and matches never cross document boundaries. Each output row
    has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets, and the ``kept`` bytes,
    which may start or end mid-character. Other columns are ignored. The last three parameters affect only performance.

    Null text is treated as empty. Duplicates within a document are retained. Rows with the same id are not
    deduplicated against each other, and each produces its own output row. Rows with a null id are left unchanged and
    cause no removals elsewhere. Texts are never truncated, and empty input produces no rows.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    batches = DocumentBatches.of(texts_df, batch_bytes)
    search = _DuplicateSearch(
        min_bytes, hot_anchor_pieces, DistributedCounter(batches.count, fan_out)
    )
    counter = search.tally

    reports = batches.map(search.report_anchors, PACKED_RECORDS_SCHEMA)
    replies = counter.gather(reports).applyInArrow(
        lambda packed: counter.reply(counter.reports.unpack(packed)),
        PACKED_RECORDS_SCHEMA,
    )
    anchor_counts = counter.hand_down(replies, reports)
    pieces = search.pieces.deliver(
        batches.receive(
            counter.replies, anchor_counts, search.send_pieces, PACKED_RECORDS_SCHEMA
        )
    )
    spans = pieces.applyInArrow(
        lambda packed: search.find_repeats(search.pieces.unpack(packed)),
        PACKED_RECORDS_SCHEMA,
    )
    return batches.receive(search.spans, spans, _cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps of the search. Positions are byte offsets into the concatenated texts of a batch."""

    width: int
    hot_anchor_pieces: int
    tally: DistributedCounter

    @property
    def pieces(self) -> RecordRouter:
        """Router from batches to shards. A piece marked ``is_repeat`` is a known duplicate and has no payload."""
        location_fields = (
            ("batch", "<u4"),
            ("doc_id", "<i8"),
            ("start", "<u4"),
            ("n_windows", "u1"),
        )
        content_fields = (
            ("is_repeat", "?"),
            ("bytes", "u1", self.width + WINDOWS_PER_PIECE - 1),
        )
        return RecordRouter(
            location_fields + content_fields,
            SHARDS_PER_BATCH * self.tally.n_batches,
            self.tally.fan_out,
        )

    @property
    def spans(self) -> RecordRouter:
        """Router for duplicate spans, from shards back to batches."""
        return RecordRouter(
            (("start", "<u4"), ("length", "<u4")),
            self.tally.n_batches,
            self.tally.fan_out,
        )

    def report_anchors(self, batch: int, docs: pa.Table) -> pa.Table:
        """Report the document and piece counts of each anchor in this batch."""
        _, _, anchors, ids = self._cut_pieces(docs, *flatten_bytes(docs["text"]))
        order = np.argsort(anchors)
        anchors, ids = anchors[order], ids[order]
        starts = run_starts(anchors)
        # Cap the document count at 2, since we only need to know whether it exceeds 1.
        n_docs = 1 + (
            np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        )
        return self.tally.report(
            batch, anchors[starts], n_docs, np.diff(starts, append=len(anchors))
        )

    def send_pieces(self, batch: int, docs: pa.Table, replies: np.ndarray) -> pa.Table:
        """Emit the pieces whose anchor occurs in more than one document."""
        data, offsets = flatten_bytes(docs["text"])
        starts, n_windows, anchors, ids = self._cut_pieces(docs, data, offsets)
        n_docs, n_pieces = DistributedCounter.totals(replies)[
            :, np.unique(anchors, return_inverse=True)[1]
        ]
        shared_idx = np.flatnonzero(n_docs > 1)
        pieces = self._describe(
            batch,
            data,
            starts[shared_idx],
            n_windows[shared_idx],
            ids[shared_idx],
            anchors[shared_idx],
        )

        is_hot = (n_pieces[shared_idx] > self.hot_anchor_pieces) & ~pieces["is_repeat"]
        hot_idx = shared_idx[is_hot]
        window_starts = concat_ranges(starts[hot_idx], n_windows[hot_idx])
        hot_windows = self._describe(
            batch,
            data,
            window_starts,
            np.ones_like(window_starts),
            np.repeat(ids[hot_idx], n_windows[hot_idx]),
        )
        return self.pieces.pack(np.concatenate([pieces[~is_hot], hot_windows]))

    def find_repeats(self, pieces: np.ndarray) -> pa.Table:
        """Find this shard's spans that also occur in a document with a smaller id and route them to their batches."""
        is_duplicate_piece = pieces["is_repeat"].copy()
        candidates = pieces[~is_duplicate_piece]
        is_duplicate_piece[~is_duplicate_piece] = _is_duplicate(
            self._contents(candidates["bytes"], candidates["n_windows"]),
            candidates["doc_id"],
        )
        duplicates = pieces[is_duplicate_piece]
        pieces = pieces[~is_duplicate_piece]
        n_windows = pieces["n_windows"].astype(np.int64)
        lengths = n_windows + self.width - 1
        text = pieces["bytes"][np.arange(pieces["bytes"].shape[1]) < lengths[:, None]]
        offsets = lengths_to_offsets(lengths)
        ids = pieces["doc_id"].copy()
        piece_by_position = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)

        windows = byte_windows(text, f"S{self.width}")
        is_duplicate_window = np.zeros(len(text), bool)
        for suffixes in SuffixSorter(text).buckets(
            concat_ranges(offsets[:-1], n_windows)
        ):
            doc_ids = ids[piece_by_position[suffixes]]
            is_duplicate_window[suffixes] = doc_ids > reduce_runs(
                np.minimum, doc_ids, run_starts(windows[suffixes])
            )

        starts, ends = _find_true_runs(is_duplicate_window)
        piece_idx = piece_by_position[starts]
        return self.spans.pack(
            self.spans.records(
                np.concatenate([pieces["batch"][piece_idx], duplicates["batch"]]),
                start=np.concatenate(
                    [
                        pieces["start"][piece_idx] + starts - offsets[piece_idx],
                        duplicates["start"],
                    ]
                ),
                length=np.concatenate([ends - starts, duplicates["n_windows"]])
                + self.width
                - 1,
            )
        )

    def _cut_pieces(
        self, docs: pa.Table, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split all windows into pieces and return each piece's start, window count, anchor and document id."""
        change_positions, anchors = _find_anchor_changes(data, self.width)
        window_ends = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([change_positions, offsets, window_ends]), kind="stable"
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        row_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
        is_valid = (starts < window_ends[row_idx]) & docs[
            "doc_id"
        ].is_valid().to_numpy()[row_idx]

        n_pieces = np.where(is_valid, -(-lengths // WINDOWS_PER_PIECE), 0)
        run_idx = np.repeat(np.arange(len(starts)), n_pieces)
        offset_in_run = WINDOWS_PER_PIECE * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        starts = starts[run_idx] + offset_in_run
        n_windows = np.minimum(lengths[run_idx] - offset_in_run, WINDOWS_PER_PIECE)
        ids = docs["doc_id"].fill_null(0).to_numpy()[row_idx[run_idx]]
        return (
            starts,
            n_windows,
            anchors[np.searchsorted(change_positions, starts, "right") - 1],
            ids,
        )

    def _describe(
        self,
        batch: int,
        data: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        ids: np.ndarray,
        anchors: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build piece records, partitioned by anchor if given, else by content hash. Flag in-batch duplicates."""
        max_length = self.width + WINDOWS_PER_PIECE - 1
        piece_bytes = (
            byte_windows(data, f"S{max_length}")[starts]
            .view(np.uint8)
            .reshape(-1, max_length)
        )
        content = self._contents(piece_bytes, n_windows)
        is_duplicate = _is_duplicate(content, ids)
        if anchors is None:
            anchors = _content_hashes(content)
        content[is_duplicate] = 0
        shards = np.where(
            is_duplicate,
            SHARDS_PER_BATCH * batch,
            anchors % np.uint64(self.pieces.n_destinations),
        )
        location = {
            "batch": batch,
            "doc_id": ids,
            "start": starts,
            "n_windows": n_windows,
        }
        return self.pieces.records(
            shards, **location, is_repeat=is_duplicate, bytes=content[:, :max_length]
        )

    def _contents(self, piece_bytes: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Return a fixed-width equality key per piece: its bytes, zero padding and its window count."""
        max_length = piece_bytes.shape[1]
        lengths = n_windows.astype(np.int32) + self.width - 1
        content = np.zeros((len(piece_bytes), 8 * (max_length // 8 + 1)), np.uint8)
        content[:, :max_length] = piece_bytes * (
            np.arange(max_length, dtype=np.int32) < lengths[:, None]
        )
        content[:, -1] = n_windows
        return content


def _content_hashes(content: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(content), np.uint64)
    for blocks in content.view("<u8").T:
        hashes = mix64(hashes + blocks)
    return hashes


def _is_duplicate(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag rows equal to a row with a smaller id. Duplicates missed on a hash collision are left to the suffix sort."""
    order = np.argsort(_content_hashes(content))
    ids = ids[order]
    keys = content.view(f"S{content.shape[1]}").ravel()[order]
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[order] = ids > reduce_runs(np.minimum, ids, run_starts(keys))
    return is_duplicate


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    n_blocks = max(width // 16, 1)
    n_candidates = width - 8 * n_blocks + 1
    blocks = byte_windows(data, "<u8")
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _HASH_CHUNK_SIZE):
        block_hashes = (
            blocks[start : min(start + _HASH_CHUNK_SIZE + width - 1, len(data)) - 7]
            * GOLDEN_RATIO_64
        )
        block_hashes ^= block_hashes >> 29
        min_hashes = block_hashes * GOLDEN_RATIO_64
        for step in range(1, n_blocks):
            min_hashes = (min_hashes[:-8] ^ block_hashes[8 * step :]) * GOLDEN_RATIO_64
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        change_idx = run_starts(min_hashes)
        change_positions.append(start + change_idx)
        anchors.append(mix64(min_hashes[change_idx]))
    return np.concatenate(change_positions), np.concatenate(anchors)


def _find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _cut(_: int, docs: pa.Table, spans: np.ndarray) -> pa.Table:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    data, offsets = flatten_bytes(docs["text"])
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    running_max_end = np.maximum.accumulate(starts + spans["length"])
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (
        row_idx[1:] != row_idx[:-1]
    )
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)]
    row_idx = row_idx[is_new_span]

    segment_lengths = np.diff(
        np.stack([starts, ends], 1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(row_idx, ends - starts, len(docs)).astype(np.int64)
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": list_array(
                relative_spans, np.searchsorted(row_idx, np.arange(len(docs) + 1))
            ),
            "kept": binary_array(
                data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
            ),
        }
    )
