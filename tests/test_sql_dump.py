from datetime import datetime
from decimal import Decimal

import pytest

from fieldlens.plans.football.database import restore_dump
from fieldlens.sources import sql_dump
from fieldlens.sources.sql_dump import read_dump
from tests.support import collect_sorted_rows, session_settings

# Synthetic PostgreSQL dump, with pipes as placeholders for tabs.
DUMP = r"""-- CREATE TABLE public.ignored (x integer);
SET client_encoding = 'UTF8';
CREATE TABLE public.fees (
    "ID" bigint NOT NULL,
    "NOTE" character varying(20) DEFAULT 'a, (b',
    "AMOUNT" numeric(10,2),
    "PAID" timestamp without time zone,
    CONSTRAINT positive CHECK (("AMOUNT" > 0))
);
CREATE TABLE public.remarks ("TEXT" text);
CREATE TABLE public.unused ("N" integer);

COPY public.fees ("NOTE", "ID", "AMOUNT", "PAID") FROM stdin;
a\tb\nc\r\\n\\\\|1|2.50|2021-03-07 20:45:00
|2|\N|\N
\\N|3|\N|\N
\.

COPY public.remarks ("TEXT") FROM stdin;
-- not a comment

COPY public.unused ("N") FROM stdin;
\\.
\.
ALTER TABLE ONLY public.fees ADD CONSTRAINT fees_pkey PRIMARY KEY ("ID");
""".replace("|", "\t")


@pytest.mark.parametrize("lines_per_file", [100, 3])
def test_restores_dump_across_multiple_splits_and_files(
    spark, tmp_path, store, lines_per_file
):
    dump_dir = tmp_path / "dump"
    lines = DUMP.splitlines(keepends=True)
    dump_dir.mkdir()
    for start in range(0, len(lines), lines_per_file):
        (dump_dir / f"{start:02d}.sql").write_text(
            "".join(lines[start : start + lines_per_file])
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 60}):
        restored_df = restore_dump(spark, str(dump_dir), store.root)

    assert collect_sorted_rows(store.read("fees.parquet")) == [
        (1, "a\tb\nc\r\\n\\\\", Decimal("2.50"), datetime(2021, 3, 7, 20, 45)),
        (2, "", None, None),
        (3, "\\N", None, None),
    ]
    remarks = ["", "-- not a comment", 'COPY public.unused ("N") FROM stdin;', "\\."]
    assert collect_sorted_rows(restored_df.filter("table_name != 'fees'")) == [
        ("remarks", [text]) for text in remarks
    ]
    assert store.read("unused.parquet").dtypes == [("n", "int")]


def test_rejects_malformed_dump(spark, tmp_path, store):
    (tmp_path / "cut.sql").write_text(DUMP[: DUMP.index("\\.")])
    with pytest.raises(ValueError, match="ends inside the rows"):
        read_dump(spark, str(tmp_path / "cut.sql"), store)
    (tmp_path / "short.sql").write_text(DUMP.replace("\t2\t", "\t"))
    with pytest.raises(Exception, match="expected 4 fields"):
        read_dump(spark, str(tmp_path / "short.sql"), store)["fees"].collect()


def test_restores_inserted_rows_and_collects_only_schema_lines(
    spark, tmp_path, store, monkeypatch
):
    inserts = [
        "INSERT INTO public.fees VALUES (-4, 'it''s, (NULL);', 1.5, '2020-01-02 03:04:05');",
        """INSERT INTO fees ("NOTE", "ID") VALUES (NULL, 5);""",
        """INSERT INTO fees ("NOTE", "ID") VALUES ('', 6);""",
    ]
    (tmp_path / "dump.sql").write_text(
        "\n".join([DUMP, *inserts, *["SELECT 1;"] * 100])
    )
    monkeypatch.setattr(sql_dump, "MAX_SCHEMA_LINES", 10)
    assert collect_sorted_rows(
        read_dump(spark, str(tmp_path / "dump.sql"), store)["fees"].filter(
            "id NOT IN (1, 2, 3)"
        )
    ) == [
        (-4, "it's, (NULL);", Decimal("1.50"), datetime(2020, 1, 2, 3, 4, 5)),
        (5, None, None, None),
        (6, "", None, None),
    ]


@pytest.mark.parametrize("values", ["('a'), ('b')", "('two\nlines')", "(lower('A'))"])
def test_rejects_unsupported_insert_statement(spark, tmp_path, store, values):
    (tmp_path / "dump.sql").write_text(
        f"{DUMP}INSERT INTO public.remarks VALUES {values};"
    )
    with pytest.raises(ValueError, match="one row of plain values"):
        read_dump(spark, str(tmp_path / "dump.sql"), store)
