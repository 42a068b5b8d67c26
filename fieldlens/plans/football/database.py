"""Load the raw football extracts into typed tables and validate their key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from fieldlens.functions.parsing import parse_clock_time, parse_date, parse_int
from fieldlens.functions.values import full_name
from fieldlens.operators.constraints import (
    NULL_KEY,
    ORPHAN,
    REPEAT,
    ForeignKey,
    flag_violations,
    build_violation_report,
)
from fieldlens.operators.joins import join_lookup, union_all
from fieldlens.operators.ordering import number_rows
from fieldlens.plans.football.views import TABLES, load_table_rows, get_stadium_cities
from fieldlens.runtime import run_concurrently
from fieldlens.sources.catalog import (
    create_database,
    build_database_name,
    register_external_table,
)
from fieldlens.sources.sql_dump import read_dump
from fieldlens.sources.store import Store

PRIMARY_KEYS = {
    "stadiums": ("name", "city"),
    "teams": ("team_name",),
    "players": ("player_id",),
    "cup_matches": ("match_id",),
    "goals": ("goal_id",),
}
_TEAM_AND_GOAL_KEYS = (
    ForeignKey("players", ("team",), "teams", ("team_name",)),
    ForeignKey("managers", ("team",), "teams", ("team_name",)),
    ForeignKey("cup_matches", ("home_team",), "teams", ("team_name",)),
    ForeignKey("cup_matches", ("away_team",), "teams", ("team_name",)),
    ForeignKey("goals", ("match_id",), "cup_matches", ("match_id",)),
    ForeignKey("goals", ("pid",), "players", ("player_id",)),
)
# The extracts reference a stadium by name only; the database uses the composite key (name, city).
RAW_FOREIGN_KEYS = (
    ForeignKey("teams", ("home_stadium",), "stadiums", ("name",)),
    ForeignKey("cup_matches", ("stadium",), "stadiums", ("name",)),
    *_TEAM_AND_GOAL_KEYS,
)
FOREIGN_KEYS = (
    ForeignKey("teams", ("home_stadium", "stadium_city"), "stadiums", ("name", "city")),
    ForeignKey(
        "cup_matches", ("stadium", "stadium_city"), "stadiums", ("name", "city")
    ),
    *_TEAM_AND_GOAL_KEYS,
)
# Parent tables load before their child tables; tables in the same stage load concurrently.
LOAD_STAGES = (
    ("stadiums",),
    ("teams",),
    ("players", "managers", "cup_matches"),
    ("goals",),
)

_AUDIT_COLUMNS = {
    "read": "rows_read",
    "loaded": "rows_loaded",
    NULL_KEY: "null_keys",
    REPEAT: "repeats",
    ORPHAN: "orphans",
}


def parse_players(players: DataFrame) -> DataFrame:
    """Parse each player's date of birth, jersey number, height and weight from strings."""
    int_columns = {
        name: parse_int(col(name)) for name in ("jersey_number", "height", "weight")
    }
    return players.withColumns({"dob": parse_date(col("dob")), **int_columns})


def parse_matches(matches: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Parse the kick-off time as a timestamp and add ``stadium_city`` after the stadium column."""
    return _add_stadium_city(matches, "stadium", stadiums).withColumn(
        "date_time", parse_clock_time(col("date_time"))
    )


def load_parsed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match extract and apply :func:`parse_matches`, without deduplicating."""
    return parse_matches(
        load_table_rows(spark, data_dir, "cup_matches"),
        load_table_rows(spark, data_dir, "stadiums"),
    )


def parse_goals(goals: DataFrame) -> DataFrame:
    """Parse each goal's minute of play (``duration``) as an integer."""
    return goals.withColumn("duration", parse_int(col("duration")))


def assign_manager_ids(managers: DataFrame) -> DataFrame:
    """Replace ``line_no`` with a sequential ``manager_id`` starting at 1 in file order, and parse ``dob``."""
    numbered = number_rows(managers, ["line_no"], "manager_id").withColumn(
        "dob", parse_date(col("dob"))
    )
    return numbered.select("manager_id", *managers.drop("line_no").columns)


def load_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated matches to ``matches``, with the kick-off timestamp and stadium city."""
    return Store.open(spark, out_dir).write(
        "matches", load_parsed_matches(spark, data_dir).distinct()
    )


def load_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every player row to ``players``, adding a full name. Unparseable dates and numbers become null."""
    players = parse_players(load_table_rows(spark, data_dir, "players"))
    leading_columns = ["line_no", "player_id", "first_name", "last_name"]
    full_name_col = full_name(col("first_name"), col("last_name")).alias("full_name")
    return Store.open(spark, out_dir).write(
        "players",
        players.select(
            *leading_columns, full_name_col, *players.drop(*leading_columns).columns
        ),
    )


def load_managers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the managers to ``managers`` with deterministic, sequential surrogate keys, as the source has no key."""
    return Store.open(spark, out_dir).write(
        "managers", assign_manager_ids(load_table_rows(spark, data_dir, "managers"))
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary and foreign key violations in the raw tables."""
    tables = {name: load_table_rows(spark, data_dir, name) for name in TABLES}
    return build_violation_report(tables, PRIMARY_KEYS, RAW_FOREIGN_KEYS)


def missing_stadium_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced stadium names that resolve to no city, and whether each exists in the stadiums table."""
    references = union_all(
        load_table_rows(spark, data_dir, table).select(
            lit(table).alias("table_name"), col(column).alias("stadium")
        )
        for table, column in (("teams", "home_stadium"), ("cup_matches", "stadium"))
    )
    cities = get_stadium_cities(
        load_table_rows(spark, data_dir, "stadiums")
    ).withColumn("is_listed", lit(True))
    missing = (
        references.dropna()
        .distinct()
        .join(cities, "stadium", "left")
        .filter("stadium_city IS NULL")
    )
    return missing.select("table_name", "stadium", "is_listed").fillna(False)


def load_football_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the six-table catalog database with types and keys enforced, and return audit counts per table.

    Rows with a null key, a duplicate key or a missing parent are quarantined, which cascades to their child rows.
    Valid rows go to ``checked/<table>/state=loaded``, invalid rows to the ``state=quarantined`` partition with their
    violation in ``fault``, and home stadiums without a city to ``missing_cities``. Every output is fully
    overwritten, so an interrupted load can be rerun.
    """
    store = Store.open(spark, out_dir)
    database = database or build_database_name("football", store.root)
    create_database(spark, database, store.root)
    raw = {name: load_table_rows(spark, data_dir, name) for name in TABLES}

    loaded: dict[str, DataFrame] = {}
    audits = []
    for stage in LOAD_STAGES:
        results = run_concurrently(
            spark,
            [
                partial(_load_table, name, raw, loaded, store, database)
                for name in stage
            ],
        )
        for name, (table, quarantined) in zip(stage, results, strict=True):
            loaded[name] = table
            audits.append(_build_load_audit(name, raw[name], table, quarantined))

    store.write(
        "missing_cities",
        missing_stadium_cities(spark, data_dir).filter("table_name = 'teams'"),
    )
    totals = (
        union_all(audits)
        .groupBy("table_name")
        .pivot("kind", list(_AUDIT_COLUMNS))
        .sum("n_rows")
    )
    return totals.fillna(0).withColumnsRenamed(_AUDIT_COLUMNS)


def restore_dump(
    spark: SparkSession, dump_path: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the tables of a plain-text SQL dump as ``<table>.parquet``, and return each row as an array of strings.

    ``out_dir`` can then be used as the data directory for other jobs. Primary and foreign keys are not validated.
    """
    with Store.scratch(spark) as scratch:
        tables = read_dump(spark, dump_path, scratch)
        if not tables or not all(name.isidentifier() for name in tables):
            raise ValueError(
                f"expected tables with plain names in {dump_path}, found {list(tables)}"
            )
        written = Store.open(spark, out_dir).write_all(
            {f"{name}.parquet": table for name, table in tables.items()}
        )

    def stringify_rows(name: str, table: DataFrame) -> DataFrame:
        cells = array(
            *(table[index].cast("string") for index in range(len(table.columns)))
        )
        return table.select(lit(name).alias("table_name"), cells.alias("cells"))

    return union_all(map(stringify_rows, tables, written.values()))


def _load_table(
    name: str,
    raw: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    store: Store,
    database: str,
) -> tuple[DataFrame, DataFrame]:
    """Validate and write one table in a single pass, register it, and return its loaded and quarantined rows."""
    parsed = _parse_table(name, raw)
    foreign_keys = [key for key in FOREIGN_KEYS if key.table == name]
    order_column = "line_no" if "line_no" in parsed.columns else None
    flagged = flag_violations(
        parsed, PRIMARY_KEYS.get(name, ()), foreign_keys, parents, order_column
    )
    flagged = flagged.withColumn(
        "state", when(col("fault").isNull(), "loaded").otherwise("quarantined")
    )
    valid, quarantined = store.write_parts(
        f"checked/{name}", flagged, "state", ["loaded", "quarantined"]
    )

    valid = valid.drop("n_rows", "fault")
    if name == "managers":
        # Assign surrogate keys after validation so that quarantined rows leave no gaps in the sequence.
        table = store.write(name, assign_manager_ids(valid))
        relative_path = name
    else:
        table = valid.drop("line_no")
        relative_path = f"checked/{name}/state=loaded"
    register_external_table(
        store.spark, f"{database}.{name}", store.path(relative_path), table.schema
    )
    return table, quarantined


def _parse_table(name: str, raw: Mapping[str, DataFrame]) -> DataFrame:
    match name:
        case "teams":
            return _add_stadium_city(raw[name], "home_stadium", raw["stadiums"])
        case "players":
            return parse_players(raw[name])
        case "cup_matches":
            return parse_matches(raw[name], raw["stadiums"])
        case "goals":
            return parse_goals(raw[name])
    return raw[name]


def _build_load_audit(
    name: str, raw: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    row_counts = [
        raw.selectExpr("'read' AS kind", "1 AS n_rows"),
        loaded.selectExpr("'loaded' AS kind", "1 AS n_rows"),
        quarantined.selectExpr("fault AS kind", "n_rows"),
    ]
    return union_all(row_counts).withColumn("table_name", lit(name))


def _add_stadium_city(
    df: DataFrame, stadium_column: str, stadiums: DataFrame
) -> DataFrame:
    insert_at = df.columns.index(stadium_column) + 1
    with_city = join_lookup(
        df, get_stadium_cities(stadiums, stadium_column), stadium_column
    )
    return with_city.select(
        *df.columns[:insert_at], "stadium_city", *df.columns[insert_at:]
    )
