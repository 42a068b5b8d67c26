"""Read tables from a plain-text SQL dump with ``COPY`` blocks or ``INSERT`` statements, without a database server.

The dump is scanned in splits like any text file. Only DDL and metadata are collected to the driver, not table data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from fieldlens.runtime import collect_bounded
from fieldlens.sources.store import Store

MAX_SCHEMA_LINES = 100_000

# SQL types not listed here, including text types, are read as strings.
_SQL_TO_SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "int": "int",
    "serial": "int",
    "bigint": "bigint",
    "bigserial": "bigint",
    "real": "float",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp with time zone": "timestamp",
    "timestamp": "timestamp_ntz",
}
# Backslash escape sequences in COPY fields.
_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}
_NULL, _END_OF_ROWS = "\\N", "\\."

_IDENTIFIER_PATTERN = r'(?:"(?:[^"]|"")+"|\w+)'
_COPY_PATTERN = (
    rf"^COPY (?:{_IDENTIFIER_PATTERN}\.)?({_IDENTIFIER_PATTERN}) \((.*)\) FROM stdin;$"
)
_CREATE_TABLE_PATTERN = rf"(?msi)^CREATE (?:UNLOGGED )?TABLE (?:IF NOT EXISTS )?(?:{_IDENTIFIER_PATTERN}\.)?({_IDENTIFIER_PATTERN})\s*\((.*?)\);$"
_INSERT_PATTERN = rf"(?i)^(INSERT INTO (?:{_IDENTIFIER_PATTERN}\.)?({_IDENTIFIER_PATTERN})(?: \(((?:{_IDENTIFIER_PATTERN}(?:, )?)+)\))? VALUES )"
_LITERAL_PATTERN = r"'(?:[^']++|'')*+'|[-+.\w]++"
_POSITION_COLUMNS = ("file", "split", "number")


def read_dump(spark: SparkSession, path: str, scratch: Store) -> dict[str, DataFrame]:
    """Read every table declared in the dump as a typed DataFrame with lowercase column names.

    ``path`` is a UTF-8 file, or a directory of files split at line boundaries and ordered by name. A table without
    rows yields an empty DataFrame. The job fails on a truncated block, a row that does not match its table's schema,
    or an ``INSERT`` that is not a single row of literals on one line. The returned DataFrames read from a numbered
    copy of the lines staged in ``scratch``.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        rtrim("value", lit("\r")).alias("line"),
    )
    lines_df = scratch.write("lines", raw_df)
    blocks = _blocks(lines_df)
    statements_df = lines_df.filter(
        ~_any_of(_is_strictly_between(*block) for block in blocks)
    )
    schemas = {
        _normalize_identifier(name): dict(_columns(body))
        for name, body in re.findall(
            _CREATE_TABLE_PATTERN, _extract_create_statements(statements_df)
        )
    }

    fields = transform(split("line", "\t"), _unescape_field)
    copy_sources = [
        (
            *re.match(_COPY_PATTERN, block[0].line).groups(),
            lines_df.filter(_is_strictly_between(*block)),
            fields,
        )
        for block in blocks
    ]
    tables = {
        name: _apply_schema(lines_df.limit(0), fields, list(schema), schema)
        for name, schema in schemas.items()
    }
    for raw_name, column_list, rows_df, values in [
        *copy_sources,
        *_parse_inserts(statements_df),
    ]:
        if (name := _normalize_identifier(raw_name)) not in schemas:
            raise ValueError(f"the dump has rows for {name} but does not declare it")
        column_order = (
            [
                _normalize_identifier(column)
                for column in re.findall(_IDENTIFIER_PATTERN, column_list)
            ]
            if column_list
            else list(schemas[name])
        )
        tables[name] = tables[name].union(
            _apply_schema(rows_df, values, column_order, schemas[name])
        )
    return tables


def _extract_create_statements(statements_df: DataFrame) -> str:
    """Return the text of the ``CREATE TABLE`` statements, each through its first line ending in a semicolon."""
    line = col("line")
    position = struct(*_POSITION_COLUMNS)
    is_create = line.rlike("(?i)^CREATE (UNLOGGED )?TABLE ")
    start_rows = collect_bounded(
        statements_df.filter(is_create), MAX_SCHEMA_LINES, "tables"
    )
    start_positions = [
        struct(*(lit(row[name]).alias(name) for name in _POSITION_COLUMNS))
        for row in start_rows
    ]
    end_positions_expr = array(
        *(F.min(when(position >= start, position)) for start in start_positions)
    )
    end_positions = (
        statements_df.filter(line.endswith(";"))
        .groupBy()
        .agg(end_positions_expr)
        .first()[0]
    )
    if None in end_positions:
        raise ValueError("the dump ends inside the declaration of a table")
    spans = zip(
        start_rows,
        (end.asDict() | {"number": end.number + 1} for end in end_positions),
        strict=True,
    )
    ddl_df = statements_df.filter(
        (is_create | _any_of(_is_strictly_between(*span) for span in spans))
        & ~line.rlike(r"^\s*--")
    )
    return "\n".join(
        row.line
        for row in sorted(
            collect_bounded(ddl_df, MAX_SCHEMA_LINES, "lines that declare tables")
        )
    )


def _parse_inserts(
    statements_df: DataFrame,
) -> Iterator[tuple[str, str | None, DataFrame, Column]]:
    """Yield ``(table, column list, matching lines, values expression)`` for each distinct ``INSERT`` prefix."""
    inserts_df = statements_df.filter(col("line").rlike(r"(?i)^\s*INSERT\s"))
    is_supported = col("line").rlike(
        rf"{_INSERT_PATTERN}\((?:(?:{_LITERAL_PATTERN})(?:, ?|(?=\))))++\);$"
    )
    prefixes_df = inserts_df.select(
        when(is_supported, regexp_extract("line", _INSERT_PATTERN, 1))
    ).distinct()

    def parse_literal(literal: Column) -> Column:
        unquoted = replace(
            substr(literal, lit(2), length(literal) - 2), lit("''"), lit("'")
        )
        return when(literal.startswith("'"), unquoted).when(
            upper(literal) != "NULL", literal
        )

    for (prefix,) in collect_bounded(prefixes_df, MAX_SCHEMA_LINES, "kinds of INSERT"):
        if prefix is None:
            raise ValueError(
                f"expected one row of plain values on one line: {inserts_df.filter(~is_supported).first().line}"
            )
        literals = regexp_extract_all(
            substr("line", lit(len(prefix) + 1)), lit(_LITERAL_PATTERN), 0
        )
        rows_df = inserts_df.filter(col("line").startswith(prefix))
        yield *re.match(_INSERT_PATTERN, prefix).groups()[1:], rows_df, transform(
            literals, parse_literal
        )


def _any_of(conditions: Iterable[Column]) -> Column:
    return array_contains(array(lit(False), *conditions), True)


def _blocks(lines_df: DataFrame) -> list[tuple[Row, Row]]:
    """Return the header and terminator line of each ``COPY`` block. Header-like lines inside a block count as data."""
    line = col("line")
    markers_df = lines_df.filter(
        (line == _END_OF_ROWS) | (line.startswith("COPY ") & line.rlike(_COPY_PATTERN))
    )
    blocks, header = [], None
    for marker in sorted(
        collect_bounded(
            markers_df, MAX_SCHEMA_LINES, "lines that open or close a block of rows"
        )
    ):
        if marker.line != _END_OF_ROWS:
            header = header or marker
        elif header:
            blocks.append((header, marker))
            header = None
    if header:
        raise ValueError(f"the dump ends inside the rows of: {header.line}")
    return blocks


def _is_strictly_between(start: Row, end: Row | Mapping) -> Column:
    """Match lines strictly between two positions, in a form that lets Parquet predicate pushdown skip other splits."""
    after_start = lit(False)
    before_end = lit(False)
    for name in reversed(_POSITION_COLUMNS):
        after_start = (col(name) > start[name]) | (
            (col(name) == start[name]) & after_start
        )
        before_end = (col(name) < end[name]) | ((col(name) == end[name]) & before_end)
    return after_start & before_end


def _normalize_identifier(name: str) -> str:
    return (name[1:-1].replace('""', '"') if name.startswith('"') else name).lower()


def _columns(body: str) -> Iterator[tuple[str, str]]:
    """Yield the name and Spark type of each column in the body of a ``CREATE TABLE`` statement."""
    definitions, depth = [""], 0
    for token in re.findall(r"""(?s)"[^"]*"|'[^']*'|.""", body):
        depth += (token == "(") - (token == ")")
        if token == "," and not depth:
            definitions.append("")
        else:
            definitions[-1] += token
    for definition in definitions:
        name, declaration = re.match(
            rf"(?s)\s*({_IDENTIFIER_PATTERN})\s*(.*)", definition
        ).groups()
        if name.upper() not in ("CONSTRAINT", "PRIMARY", "FOREIGN", "UNIQUE", "CHECK"):
            decimal_match = re.match(
                r"(?i)(?:numeric|decimal)\s*(\([\d, ]+\))", declaration
            )
            matching_types = (
                spark_type
                for sql_type, spark_type in _SQL_TO_SPARK_TYPES.items()
                if re.match(rf"(?i){sql_type}\b(?!\[)", declaration)
            )
            yield _normalize_identifier(name), (
                f"decimal{decimal_match[1]}"
                if decimal_match
                else next(matching_types, "string")
            )


def _apply_schema(
    rows: DataFrame, fields: Column, order: Sequence[str], schema: dict[str, str]
) -> DataFrame:
    """Map each row's ``fields`` to the columns in ``order`` and cast them to ``schema``. Missing columns are null."""
    field_count_error = raise_error(
        concat(lit(f"expected {len(order)} fields in the row: "), "line")
    )
    fields_df = rows.select(
        when(size(fields) == len(order), fields)
        .otherwise(field_count_error)
        .alias("fields")
    )
    values = {name: col("fields")[index] for index, name in enumerate(order)}
    return fields_df.select(
        *(
            values.get(name, lit(None)).cast(spark_type).alias(name)
            for name, spark_type in schema.items()
        )
    )


def _unescape_field(field: Column) -> Column:
    def replace_escapes(segment: Column) -> Column:
        for letter, character in _ESCAPES.items():
            segment = replace(segment, lit("\\" + letter), lit(character))
        return segment

    # Split on escaped backslashes first so that the second backslash is not read as the start of an escape sequence.
    unescaped = array_join(transform(split(field, r"\\\\"), replace_escapes), "\\")
    return when(~field.contains("\\"), field).when(field != _NULL, unescaped)
