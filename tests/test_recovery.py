import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldlens.plans.datasets.importing import import_unmarked_csv
from fieldlens.plans.datasets.recovery import recover_csv_folder, recover_records
from fieldlens.runtime import create_local_df
from fieldlens.sources.charsets import ENCODINGS, ByteBigramModels
from fieldlens.sources.unmarked_csv import read_csv_autodetect
from tests.support import read_pandas, collect_sorted_rows, session_settings

# Synthetic records. Every delimiter also appears inside the field values.
RECORDS = [
    ["ID", "TEAM", "NOTE"],
    ["1", "ФК Заречье", "kick-off 20:45:00, rain"],
    ["2", "Grüne Écluse", 'a|b;c\t"d"'],
    ["3", "", " two\r\nlines\n"],
]

# Synthetic sentences. The first text for each language is the training sample; the rest are held out.
JAPANESE_TEXTS = (
    "今日は天気がよいので、友達と公園へ行きました。サッカーの試合は午後三時に始まります。東京の人口は日本で一番多い。",
    "明日の会議はありません",
    "大阪のスタジアムは満員でした",
    "新しい選手がチームに入った",
)
SIMPLIFIED_CHINESE_TEXTS = (
    "今天天气很好，我和朋友一起去了公园。足球比赛下午三点开始。北京是中国的首都，有很多大学和历史建筑。",
    "明天的会议已经取消了",
    "上海的体育场坐满了观众",
    "这个球队来了一名新队员",
)
TRADITIONAL_CHINESE_TEXTS = (
    "今天天氣很好，我和朋友一起去了公園。足球比賽下午三點開始。台北有很多大學和歷史建築。",
    "明天的會議已經取消了",
    "高雄的體育場坐滿了觀眾",
    "這個球隊來了一名新隊員",
)
KOREAN_TEXTS = (
    "오늘은 날씨가 좋아서 친구와 함께 공원에 갔습니다. 축구 경기는 오후 세 시에 시작합니다. 서울에는 대학교가 많이 있다.",
    "내일 회의는 취소되었습니다",
    "부산 경기장은 관중으로 가득 찼다",
    "새로운 선수가 팀에 들어왔다",
)
CJK_TEXTS_BY_ENCODING = {
    "shift_jis": JAPANESE_TEXTS,
    "euc_jp": JAPANESE_TEXTS,
    "gbk": SIMPLIFIED_CHINESE_TEXTS,
    "big5": TRADITIONAL_CHINESE_TEXTS,
    "euc_kr": KOREAN_TEXTS,
}


def with_split_size(spark, n_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    return session_settings(spark, settings)


def fit_byte_models(spark, texts, encodings=ENCODINGS):
    return ByteBigramModels.fit(
        create_local_df(spark, [(text,) for text in texts], "text string"),
        "text",
        encodings,
    )


def format_csv(delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(RECORDS)
    return buffer.getvalue()


@pytest.mark.parametrize(("n_names", "least"), [(0, 0.9), (20, 0.97), (200, 0.99)])
def test_detects_encoding_from_single_unseen_name(spark, medium_dir, n_names, least):
    models = fit_byte_models(
        spark, [*read_pandas(medium_dir, "teams").team_name[:n_names], None]
    )
    names = [
        name
        for name in read_pandas(medium_dir, "stadiums").name.dropna()
        if not name.isascii()
    ]
    for encoding in ENCODINGS:
        files = [f"7,{name}\n".encode(encoding, "replace") for name in names]
        assert sum(
            models.decode(file)[1] == file.decode(encoding) for file in files
        ) >= least * len(files), encoding


def test_decode_handles_bom_long_ascii_prefix_corruption_and_extra_code_pages(spark):
    models = fit_byte_models(
        spark, ["Καλημέρα κόσμε", "Добрый день"], [*ENCODINGS, "iso-8859-7"]
    )
    assert models.decode("a;b".encode("utf-16")) == ("utf-16-le", "a;b")
    assert models.decode("é".encode("utf-8-sig")) == ("utf-8", "é")
    assert models.decode(b"") == ("utf-8", "")
    assert models.decode(b"1,2\n" * 500_000 + "Добро,3".encode("koi8-r"))[0] == "koi8-r"
    # Deliberately corrupted input: a stray NUL byte and a truncated final character.
    assert models.decode("Добрый день\0, друг".encode()[:-1])[0] == "utf-8"
    assert models.decode("名前,都市\n山田,東京\n".encode("utf-16-be"))[0] == "utf-16-be"
    assert models.decode("μέρα,κόσμος".encode("iso-8859-7"))[0] == "iso-8859-7"
    with pytest.raises(ValueError, match="single-byte"):
        fit_byte_models(spark, [], ["utf-32-le"])


def test_detects_delimiter_with_most_consistent_field_count(spark, store):
    expected_by_content = {
        b"price, net;price, gross\n1;2\n3,5;4\n5;6": (";", 4, 0),
        b"from|to\n10:00:00|11:00:00\n": ("|", 2, 0),
        b'a,b;c\n"x";y,z\n': (";", 2, 0),
        b"a;b;c,d": (";", 1, 0),
        b"a\tb\n1\t2\n3\n\n4\t5\n": ("\t", 4, 1),
        b"name\nAnn\n": (",", 2, 0),
        b"\r\n": (None, 0, 0),
        None: (None, 0, 0),
    }
    recover_records(
        create_local_df(
            spark, enumerate(expected_by_content), "file_id int, file_bytes binary"
        ),
        fit_byte_models(spark, []),
        store,
    )
    dialects = collect_sorted_rows(
        store.read("detected_dialects"),
        "file_id",
        "separator",
        "n_records",
        "n_malformed",
    )
    assert [row[1:] for row in dialects] == list(expected_by_content.values())


def test_imports_mixed_dialects_into_single_typed_table(spark, tmp_path, store):
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "a").write_bytes(
        "NAME;CITY;COUNTRY;CAPACITY\nЗаречье;Тверь;;900\ncut off\n".encode("cp866")
    )
    (input_dir / "b").write_bytes(
        "Capacity|Name|Área m2\n 12 |Écluse|7.5\n".encode("iso-8859-1")
    )
    (input_dir / "c").write_bytes(b"\n")

    inferred_schema_df = import_unmarked_csv(
        spark, str(tmp_path), "grounds", str(input_dir), out_dir=store.root
    )
    expected = [(1, "Заречье", 900, None, None), (2, "Écluse", 12, 7.5, None)]
    assert (
        collect_sorted_rows(
            inferred_schema_df, "line_no", "name", "capacity", "área_m2", "country"
        )
        == expected
    )
    assert collect_sorted_rows(store.read("malformed_records"), "fields") == [
        (["cut off"],)
    ]
    known_schema_df = import_unmarked_csv(
        spark, str(tmp_path), "stadiums", str(input_dir)
    )
    assert collect_sorted_rows(known_schema_df) == [
        (1, "Заречье", "Тверь", None, 900),
        (2, "Écluse", None, None, 12),
    ]


def test_splits_single_file_with_cr_line_endings_across_partitions(spark, tmp_path):
    rows = [["no", "team"], *([str(i), "Заречье"] for i in range(300))]
    (tmp_path / "old").write_bytes("\r".join(map("|".join, rows)).encode("utf-16-le"))
    with with_split_size(spark, 999):
        records_df = read_csv_autodetect(
            spark, str(tmp_path), fit_byte_models(spark, [])
        )
        assert collect_sorted_rows(records_df, "record_no", "fields") == list(
            enumerate(rows)
        )
        assert records_df.select(spark_partition_id()).distinct().count() > 3


def test_detects_multibyte_encoding_from_single_unseen_sentence(spark, tmp_path):
    encodings = [*ENCODINGS, *CJK_TEXTS_BY_ENCODING]
    samples = sorted({texts[0] for texts in CJK_TEXTS_BY_ENCODING.values()})
    models = fit_byte_models(
        spark, [*samples, "Заря над речкой", "École Müller"], encodings
    )
    for encoding, (_, *sentences) in CJK_TEXTS_BY_ENCODING.items():
        for text in (f"7,{sentence}\n" for sentence in sentences):
            assert models.decode(text.encode(encoding)) == (encoding, text)
    for encoding in ENCODINGS:
        assert models.decode(format_csv(",").encode(encoding, "replace"))[0] == encoding

    # In Shift-JIS, the second byte of the note's first character is the same as the pipe delimiter.
    (tmp_path / "old.csv").write_bytes(
        "no|note\n1|ポストの前で待っています\n".encode("shift_jis")
    )
    (tmp_path / "sample.txt").write_text("\n".join(samples))
    paths = (str(tmp_path / name) for name in ("old.csv", "sample.txt"))
    notes_df = import_unmarked_csv(
        spark, str(tmp_path), "notes", *paths, encodings=encodings
    )
    assert collect_sorted_rows(notes_df, "no", "note") == [
        (1, "ポストの前で待っています")
    ]
