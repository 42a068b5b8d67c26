"""Small test tables sampled from pools of edge-case values. All names and texts are synthetic.

Most tables are skewed, with a third of their rows sharing one value, and each table is split across several files.
"""

import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from fieldlens.plans.lab.samples import MEASURES as LAB_MEASURES
from fieldlens.plans.wines.measures import MEASURES as WINE_MEASURES
from tests.support import append_rows

TEAMS = [
    "Ash FC",
    "ash fc",
    "Ash FC ",
    'Дуб "Юг"',
    "Žito, Old; Guard",
    "Two\nLines",
    "007",
    "😀 Town",
    "ｚ Wide",
]
UNMATCHED_TEAMS = ["Nowhere", "", None]
STADIUMS = ["Bowl", "Bowl ", "Арена", "Park, North", "Shared"]
NUMBER_STRINGS = [
    "184",
    " 184.0 ",
    "183.5",
    "-0.5",
    "+7",
    "2.4999",
    "183,5",
    "184 cm",
    "NaN",
    "1e3",
    "5.",
    ".5",
    "5\n",
    "٣",
]
NUMBER_STRINGS += [
    "2147483647.4",
    "2147483647.5",
    "-2147483648",
    "00000000000000000012",
    "9" * 45,
    "",
    None,
]
DATE_STRINGS = [
    "6.7.1969",
    " 11.18.1982 ",
    "2.29.2000",
    "2.29.1900",
    "13.1.1990",
    "1962-11-02",
    "1962-1-2",
    "1.1.90",
    "",
    None,
]
KICKOFF_TIMESTAMPS = [
    "07-MAR-21 08.45.00.000000000 PM",
    "14-mar-21 02.30.00.5 am",
    "31-DEC-68 12.00.00.1234567 AM",
    "01-JAN-69 12.59.59.999999999 PM",
    "29-FEB-21 01.00.00.0 PM",
    "07-MAR-21 13.45.00.0 PM",
    "07-MAR-21 08.45.60.0 PM",
    "07-ANF-21 08.45.00.0 PM",
    "7-MAR-21 08.45.00.0 PM",
    "postponed",
    "",
    None,
]
LYRICS = [
    "Intro words\nПесня 7\nКоты и КОТА, кот_1 ab12cde\r\nПесня 7\r\n  \nПесня 9\nи the\nПесня 3 (бис)\nдым дымы\tél",
    "Песня 1\nодиночка\nПесня 2\nдымы дымы коты 😀 стали Песня 12\nхвост хвоста эти ели",
    "Песня 1\nодиночка\nпесня 2\n ",
    "Песня 1\nи the 12\n",
    "   ",
    "",
    None,
]
LEXICON = [
    ("коты", "кот", None),
    ("кота", "кот", None),
    ("дымы", "дым", None),
    ("стали", "сталь", None),
    ("стали", "стать", None),
    ("и", "и", "ru"),
    ("the", "the", "en"),
    ("хвост", "хвост", None),
    ("хвост", "хвост", "en"),
    ("хвоста", "хвост", None),
    ("эти", "этот", None),
    ("этот", "этот", "ru"),
    ("ели", "ел", None),
]


def write(folder: Path) -> str:
    """Write all tables into ``folder``."""
    rng = random.Random(7)
    for table, rows in {
        **_generate_football_tables(rng),
        **_generate_measurement_tables(rng),
        **_generate_text_tables(rng),
    }.items():
        rng.shuffle(rows)
        for part in range(3):
            append_rows(folder, table, rows[part::3])
    return str(folder)


def _generate_rows(
    rng: random.Random, count: int, key: str, ids, **pools
) -> list[dict]:
    def sample_skewed(pool):
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    return [
        {key: ids(index), **{name: sample_skewed(pool) for name, pool in pools.items()}}
        for index in range(count)
    ]


def _make_bigint_id(number: int) -> int:
    return (number - 3) * 2**33


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::5] + rows[:1] * (len(rows) // 2)


def _generate_football_tables(rng: random.Random) -> dict[str, list[dict]]:
    teams = TEAMS + UNMATCHED_TEAMS
    stadiums = STADIUMS + UNMATCHED_TEAMS
    countries = ["Aland", "Bland", "", None]
    person_pools = {
        "first_name": ["Orvaneth", "Max", " Ann ", "Гольд", "", None],
        "last_name": ["Téllurik", "vor Berg", "Fernan", "A.*", "", None],
        "nationality": countries,
        "dob": DATE_STRINGS,
        "team": teams,
    }
    player_ids = [f"p{index}" for index in range(40)]
    scores = [1, 0, 2, 3, 7, -1, None]
    cities = ["Alby", "Берг", "Cove", "", None]
    return {
        "stadiums": _generate_rows(
            rng,
            25,
            "line_no",
            _make_bigint_id,
            name=[*STADIUMS, "Idle", "", None],
            city=cities,
            country=countries,
            capacity=[100, 0, 900, None],
        ),
        "teams": _add_duplicates(
            _generate_rows(
                rng,
                len(TEAMS),
                "team_name",
                TEAMS.__getitem__,
                country=countries,
                home_stadium=stadiums,
            )
        ),
        "players": _generate_rows(
            rng,
            150,
            "line_no",
            _make_bigint_id,
            player_id=player_ids,
            **person_pools,
            jersey_number=NUMBER_STRINGS,
            height=NUMBER_STRINGS,
            weight=NUMBER_STRINGS,
            position=["Back", ""],
        ),
        "managers": _generate_rows(rng, 30, "line_no", _make_bigint_id, **person_pools),
        "cup_matches": _add_duplicates(
            _generate_rows(
                rng,
                160,
                "match_id",
                "m{}".format,
                season=["2019-2020", "2020-2021", "2021/22 Ю", "", None],
                date_time=KICKOFF_TIMESTAMPS,
                home_team=teams,
                away_team=teams,
                stadium=stadiums,
                home_team_score=scores,
                away_team_score=scores,
                penalty_shoot_out=[0, None],
                attendance=[500, 0, -1, 1, 2, 99, 101, 4999, None],
            )
        ),
        "goals": _add_duplicates(
            _generate_rows(
                rng,
                300,
                "goal_id",
                "g{}".format,
                match_id=["m1", "m2", "m3", "m10", "m999", "", None],
                pid=[*player_ids[:30], "ghost", "", None],
                duration=[*NUMBER_STRINGS, "45+2"],
                assist=["p1", "", None],
                goal_desc=["volley", 'long;\n"told" \\ story', "", None],
            )
        ),
        "match_files": [
            {
                "file_id": index,
                "file_name": name,
                "received_at": datetime(2022, 6, 1),
                "file_bytes": content,
            }
            for index, (name, content) in enumerate(
                [
                    ("a.csv", b"MATCH_ID,SEASON\nm1,x\nn1,y"),
                    ("b.csv", None),
                    ("c.xlsx", b""),
                ]
            )
        ],
    }


def _generate_measurement_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_measurements() -> list:
        return [round(rng.gauss(5, 2), 2) for _ in range(150)] + [
            None,
            math.nan,
            math.inf,
        ]

    lab_pools = {
        name: (
            [*rng.sample(range(900), 80), None]
            if name in ("osmo", "urea")
            else generate_measurements()
        )
        for name in LAB_MEASURES
    }
    samples = _generate_rows(
        rng,
        150,
        "sample_id",
        _make_bigint_id,
        **lab_pools | {"gravity": [1.1]},
        target=[0, 1, 1, 2, None],
    )
    wine_pools = {name: generate_measurements() for name in WINE_MEASURES}
    wines = _generate_rows(
        rng,
        150,
        "wine_id",
        _make_bigint_id,
        **wine_pools | {"density": [0.1]},
        quality=[5, 6, 7, None],
    )
    complete_row = {name: values[1] for name, values in wine_pools.items()} | {
        "density": 0.1
    }
    wines += [
        {**complete_row, "wine_id": wine_id, "quality": [5, 6, None][wine_id % 3]}
        for wine_id in range(1, 70)
    ]
    wines.append({**complete_row, "wine_id": 70, "alcohol": 90.0, "quality": 3})
    developers = _generate_rows(
        rng,
        120,
        "row_no",
        _make_bigint_id,
        experience_years=[3, 0, 1, 2, 15, 30, -1, None],
        age=[30, 20, 23, 35, 65, 0, None],
        education=["школа", "Школа", " вуз ", "", None],
        city=[
            "Усть, Юг",
            'Город "Н"',
            "two\nlines",
            "two\r\nlines",
            "lone\rreturn",
            '""',
            "#1",
            "back\\slash",
            " ",
            "",
            None,
        ],
        programming_language=["Zed++", "zed++", "Lumel", "", None],
        company_size=["50–500"],
        english_level=[None],
        education_code=[0, 1, 2, None],
        salary=[
            *map(
                Decimal,
                ["0.10", "0.25", "0.40", "1.60", "3.10", "2.05", "0.00", "-1.00"],
            ),
            None,
        ],
    )
    developers.append(
        {
            "row_no": 1,
            "programming_language": "Solo",
            "salary": Decimal("1.00"),
            "age": 20,
            "experience_years": 0,
        }
    )
    return {"lab_samples": samples, "wines": wines, "developers": developers}


def _generate_text_tables(rng: random.Random) -> dict[str, list[dict]]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(20)]
    vectors += [vectors[0]] * 9 + [[4 * x for x in vectors[1]]]
    vectors += [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [math.nan] + [1.0] * 63,
        [None] + [1.0] * 63,
        [math.inf] * 64,
    ]
    return {
        "track_files": [
            {"file_id": index, "file_name": "tracks.txt", "file_text": text}
            for index, text in enumerate(LYRICS + LYRICS[:1])
        ],
        "lexicon": [
            {"entry_no": index, "form": form, "lemma": lemma, "stop_list": stop_list}
            for index, (form, lemma, stop_list) in enumerate(LEXICON)
        ],
        "embeddings": [
            {"vec_id": _make_bigint_id(index), "embedding": vector}
            for index, vector in enumerate(vectors)
        ],
    }
