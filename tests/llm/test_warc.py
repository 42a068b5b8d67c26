import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from fieldlens.llm import jobs, jobs_sql, warc, warc_format
from fieldlens.runtime import create_local_df
from fieldlens.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, read_pandas, collect_sorted_rows, run_sql

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def create_pages_df(spark, rows):
    df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS content", "3 AS original")


def make_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_round_trips_edge_case_pages_and_revisits(spark, store, at_scale):
    # The last payload mimics a WARC header and must not be parsed as a new record.
    texts = [
        *EDGE_CASE_TEXTS[1:],
        random_text(400_000, 1),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    rows = [
        (page_id, "http://example.org/ü x\r\nWARC-Type: revisit", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (100, None, None),
        (None, "", "x"),
        (-7, "u", "y"),
        (-7, "u", "y"),
        (-7, "u", "z"),
    ]
    rows += [(page_id, "u", "y") for page_id in range(200, 400)]
    records_df = warc.read_archives(
        spark, warc.write_archives(create_pages_df(spark, rows), store)
    )

    expected = [make_index_row(page_id, text) for page_id, text in enumerate(texts)]
    expected += [
        make_index_row(100, None, 0),
        make_index_row(None, "x"),
        make_index_row(-7, "y"),
        make_index_row(-7, "y"),
        make_index_row(-7, "z"),
    ]
    expected += [make_index_row(page_id, "y", -7) for page_id in range(200, 400)]
    assert sorted(
        collect_sorted_rows(warc.index_pages(records_df), *COLUMNS), key=repr
    ) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        records_df.where(records_df.page_id.between(0, 99)), "page_id", "payload"
    ) == [(page_id, text.encode()) for page_id, text in enumerate(texts)]
    assert (
        records_df.where("record_type = 'revisit' AND payload IS NOT NULL").count() == 0
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, store):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_dir = warc.write_archives(
        create_pages_df(spark, rows), store, min_revisit_bytes=3
    )
    index_df = warc.index_pages(warc.read_archives(spark, archive_dir))
    assert collect_sorted_rows(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_zstandard_decompresses_whole_files_and_individual_records(
    spark, store, medium_dir
):
    archive_dir = warc.write_archives(
        read_table(spark, medium_dir, "pages"), store, file_bytes=500_000
    )
    records = warc.read_archives(spark, archive_dir).collect()
    files = list(Path(archive_dir).glob("*.warc.zst"))
    assert len(files) == 2 and len({record.record_id for record in records}) == len(
        records
    )
    for file in files:
        data, file_records = file.read_bytes(), [
            record for record in records if record.file.endswith(file.name)
        ]
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        frames = [
            data[record.offset : record.offset + record.compressed_bytes]
            for record in file_records
        ]
        decompressed = list(map(decompressor.decompress, frames))

        assert magic == 0x184D2A5D
        assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
            dictionary.dict_id()
        }
        assert all(
            raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")
            for raw in decompressed
        )
        assert decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read() == b"".join(decompressed)
        assert len(data) < 0.85 * sum(
            len(zstandard.compress(raw, warc.COMPRESSION_LEVEL)) for raw in decompressed
        )

    # Truncated or corrupted copies of the last file must be rejected.
    for corrupted in (data[:-20], data[:-1], data[:-40] + bytes(8) + data[-32:]):
        with pytest.raises(ValueError, match="damaged"):
            list(warc_format.read_records(corrupted))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["empty", "one_empty_page"]
)
def test_archives_empty_input_and_single_empty_page(spark, store, rows):
    index_df = warc.index_pages(
        warc.read_archives(
            spark, warc.write_archives(create_pages_df(spark, rows), store)
        )
    )
    assert collect_sorted_rows(index_df, *COLUMNS) == [
        make_index_row(page_id, html) for page_id, _, html in rows
    ]


def test_interrupted_write_is_fully_readable_or_rejected(spark, store, monkeypatch):
    rows = [(page_id, "u", random_text(30, page_id)) for page_id in range(40)]
    with monkeypatch.context() as patch:
        patch.setattr(warc, "name_archives", lambda *_: None)
        archive_dir = Path(
            warc.write_archives(create_pages_df(spark, rows), store, file_bytes=8000)
        )
    part_file = next(archive_dir.glob("part-*"))
    part_file.rename(part_file.with_suffix(".warc.zst"))
    assert warc.read_archives(spark, str(archive_dir)).count() == len(rows)

    warc.name_archives(spark, str(archive_dir))
    assert not list(archive_dir.glob("*.txt")) and warc.read_archives(
        spark, str(archive_dir)
    ).count() == len(rows)
    (archive_dir / "_temporary").mkdir()
    with pytest.raises(ValueError, match="not written to its end"):
        warc.read_archives(spark, str(archive_dir))


def test_job_matches_reference_sql_and_brute_force(spark, medium_dir):
    result_df = jobs.archive_pages(spark, medium_dir)
    first_id_by_payload = {}
    expected = []
    for page in read_pandas(medium_dir, "pages").sort_values("page_id").itertuples():
        expected.append(
            make_index_row(
                page.page_id, page.html, first_id_by_payload.get(page.html or "")
            )
        )
        first_id_by_payload.setdefault(page.html or "", page.page_id)
    assert collect_sorted_rows(result_df, *COLUMNS) == expected
    assert_same_rows(result_df, run_sql(jobs_sql.ARCHIVED_PAGES_SQL, medium_dir))
