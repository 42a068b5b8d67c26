"""Tests that plans and readers preserve parallelism and predicate pushdown on large inputs."""

import csv
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fieldlens.plans.football.dashboard import find_players
from fieldlens.plans.football.features import encode_latest_season
from fieldlens.sources.csv_files import read_csv
from fieldlens.streaming.runner import write_bucketed_keys, find_unmatched_keys
from tests.support import get_physical_plan, collect_sorted_rows, session_settings


@pytest.mark.parametrize(
    ("job", "pushed"),
    [(find_players, r"In\(pid"), (encode_latest_season, r"EqualTo\(season")],
)
def test_string_filters_are_pushed_down_to_parquet_scan(spark, small_dir, job, pushed):
    assert re.search(
        rf"PushedFilters: \[[^\]]*{pushed}", get_physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(1)
    path = tmp_path / "goals.csv"
    notes = [
        "plain",
        'say "hi"',
        "a;b",
        "two\nlines",
        '"\n\n;"\n',
        "гол\n" * 900 + "!",
        " 1;x;2 ",
        "end\n",
    ]
    rows = [(i, rng.choice(notes), f"00{i}") for i in range(60)]
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, delimiter=";", lineterminator=line_end)
        writer.writerows([("No", "Note", "Code"), *rows[:30]])
        file.write(f'-1;5" disk;x{line_end}')
        writer.writerows(rows[30:])
    rows.insert(30, (-1, '5" disk', "x"))

    for split_bytes in (1 << 20, 2000):
        small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
        with session_settings(
            spark,
            {"spark.sql.files.maxPartitionBytes": split_bytes, **small_batch_conf},
        ):
            df = read_csv(
                spark,
                str(path),
                ";",
                infer_types=True,
                keep_text={"code"},
                position="place",
            )
            assert df.dtypes[:3] == [
                ("No", "int"),
                ("Note", "string"),
                ("Code", "string"),
            ]
            assert [row[:3] for row in df.orderBy("place").collect()] == rows
            assert (df.select(spark_partition_id()).distinct().count() > 3) == (
                split_bytes == 2000
            )


@pytest.mark.parametrize(
    ("line_end", "before", "between"),
    [("\n", "\n", ""), ("\r\n", "", ""), ("\n", "", "   \n"), ("\r", "", "\r")],
    ids=["blank_first_line", "crlf", "line_of_spaces", "cr"],
)
def test_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, line_end, before, between
):
    notes = ["x\r\ny", "x\ry", "x\n \ny", "z\r"]
    rows = [(i, notes[i % 4] if i % 5 == 0 else "p") for i in range(99)]
    lines = [f'{between}{i},"{note}"' for i, note in rows]
    (tmp_path / "file.csv").write_bytes(
        (before + line_end.join(["no,note", *lines])).encode()
    )
    for split_bytes in (1 << 20, 101):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            df = read_csv(spark, str(tmp_path / "file.csv"), infer_types=True)
            assert df.dtypes == [("no", "int"), ("note", "string")]
            assert collect_sorted_rows(df) == rows


def test_micro_batch_does_not_shuffle_bucketed_keys(spark, at_scale):
    known_keys_df = write_bucketed_keys(
        spark.range(1000).select(F.hex("id").alias("key"))
    )
    unmatched_df = find_unmatched_keys(
        spark.range(998, 1001).select(F.hex("id").alias("key")), known_keys_df
    )
    assert get_physical_plan(unmatched_df).count("Exchange") == 1
    assert collect_sorted_rows(unmatched_df) == [("3E8",)]
