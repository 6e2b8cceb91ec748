"""DuckDB SQL reference implementations of the rules for cells, dates, files, messages and dimensions.

Each package's `expected_sql` module uses these to define the expected output of its jobs, favoring
simplicity over scalability. They serve as test oracles and are never run by the jobs themselves.
"""

from collections.abc import Callable, Iterable

from tillstar.model import (
    DIMENSIONS,
    EVENT_FIELDS,
    FACT,
    NUMERIC_FIELDS,
    STAR_TABLES,
    StarTable,
)
from tillstar.sources.tables import STORED_TABLE_NAMES

FIELDS = ", ".join(EVENT_FIELDS)
NUMBER_TEXT = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def join_sql(items: Iterable, render: Callable[..., str], separator: str = ", ") -> str:
    return separator.join(map(render, items))


def union(items: Iterable, build_query: Callable[..., str]) -> str:
    return join_sql(items, lambda item: f"({build_query(item)})", " UNION ALL BY NAME ")


def clean_text_sql(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def cast_sql(text: str, data_type: str) -> str:
    if data_type == "string":
        return text
    value = f"try_cast({text} AS DECIMAL(38, 15))"
    rounded = (
        f"round({value}, {data_type[-2]})"
        if data_type.startswith("decimal")
        else f"trunc({value})"
    )
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_TEXT}') THEN try_cast({rounded} AS {data_type}) END"


def day(text: str = "sale_date") -> str:
    is_valid = rf"regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') AND {text} NOT LIKE '%/0000'"
    return f"CASE WHEN {is_valid} THEN try_strptime({text}, '%m/%d/%Y')::DATE END"


def too_long(field: str, limit: int) -> str:
    return f"coalesce(length(rtrim({field}, ' ')) > {limit}, false)"


def refusal(table: StarTable) -> str:
    if not table.keyed:
        return "NULL"
    exceeds_limit = join_sql(
        table.limited, lambda column: too_long(column.field, column.limit), " OR "
    )
    return f"CASE WHEN {table.key.field} IS NULL THEN 'null_key' WHEN {exceeds_limit} THEN 'too_long' END"


def accepted_rows_sql(
    table: StarTable, events: str = "sale_events", also: str = "seq"
) -> str:
    columns = join_sql(
        table.columns,
        lambda column: f"{day() if column.type == 'date' else column.field} AS {column.name}",
    )
    return f"SELECT {columns}, {also} FROM {events} WHERE {refusal(table)} IS NULL"


def upsert_sql(
    table: StarTable, events: str = "sale_events", onto_stored: bool = False
) -> str:
    """Build a query for the table's contents after a load, including the `seq` column."""
    rows = accepted_rows_sql(table, events) + (
        f" UNION ALL BY NAME FROM {STORED_TABLE_NAMES[table.name]}"
        if onto_stored
        else ""
    )
    dedup_clause = f"QUALIFY row_number() OVER (PARTITION BY {table.key.name} ORDER BY seq DESC NULLS LAST) = 1"
    return f"SELECT * FROM ({rows}) {dedup_clause if table.keyed else ''}"


def loaded_table_sql(
    table: StarTable, events: str = "sale_events", onto_stored: bool = False
) -> str:
    return f"SELECT * EXCLUDE (seq) FROM ({upsert_sql(table, events, onto_stored)})"


def star_rows(events: str, onto_stored: bool = False) -> str:
    return union(
        STAR_TABLES,
        lambda table: f"SELECT '{table.name}' AS table_name, * FROM ({loaded_table_sql(table, events, onto_stored)})",
    )


def star_counts(events: str) -> str:
    return union(
        (FACT, *DIMENSIONS),
        lambda table: f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM ({loaded_table_sql(table, events)})",
    )


def _json_value(name: str) -> str:
    return cast_sql(f"(body ->> '{name}')", EVENT_FIELDS[name])


def _invalid_json_field_case(name: str) -> str:
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if EVENT_FIELDS[name].startswith("decimal") else ""
    )
    json_type = f"json_type(body, '{name}')"
    is_invalid = f"{json_type} NOT IN ({allowed_types}) OR {_json_value(name)} IS NULL"
    return f"WHEN {json_type} != 'NULL' AND ({is_invalid}) THEN '{name}'"


def _invalid_cell_case(name: str) -> str:
    return f"WHEN {name} IS NOT NULL AND {cast_sql(name, EVENT_FIELDS[name])} IS NULL THEN '{name}'"


def json_value_or_null(name: str) -> str:
    """Build an expression that extracts a field from a message's `body`, or null if the value is invalid."""
    is_invalid = (
        f"CASE {_invalid_json_field_case(name)} END IS NOT NULL"
        if name in NUMERIC_FIELDS
        else "false"
    )
    return f"if({is_invalid}, NULL, {_json_value(name)})"


def decode_topic_sql(topic: str) -> str:
    """Build the CTEs `messages` (all messages, with any rejection `reason`) and `sound` (valid decoded events)."""
    return rf"""
    texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM {topic}),
    bodies AS MATERIALIZED (
        SELECT *, CASE
            WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{')
             AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
            THEN text END AS body
        FROM texts),
    checked AS (SELECT *, CASE {join_sql(NUMERIC_FIELDS, _invalid_json_field_case, " ")} END AS field_name FROM bodies),
    messages AS MATERIALIZED (
        SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
            CASE WHEN payload_bytes = 0 THEN 'empty' WHEN body IS NULL THEN 'not_object'
                 WHEN field_name IS NOT NULL THEN 'bad_field' END AS reason
        FROM checked),
    sound AS MATERIALIZED (
        SELECT seq, {join_sql(EVENT_FIELDS, lambda name: f"{_json_value(name)} AS {name}")}
        FROM messages WHERE reason IS NULL)"""


DECODED_TOPIC = decode_topic_sql("topic_messages")

# CTEs for `data_files` in read order, their `cell_lists` and `records`, and `typed_records` with any `bad_field`.
PARSED_FOLDER = rf"""
    data_files AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY
            CASE WHEN lower(file_path) = 'mock_data.csv' THEN 0
                 ELSE coalesce(try_cast(regexp_extract(file_path, '\((\d+)\)', 1) AS HUGEINT), 999) END,
            lower(file_path), file_path) AS read_position
        FROM csv_files
        WHERE NOT contains(file_path, '/') AND contains(lower(file_path), 'mock_data')
          AND ends_with(lower(file_path), '.csv')),
    line_lists AS (
        SELECT file_path, read_position,
            regexp_extract_all(regexp_replace(file_text, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+') AS lines
        FROM data_files),
    lines AS (
        SELECT file_path, read_position, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM line_lists),
    cell_lists AS MATERIALIZED (
        SELECT file_path, read_position, record_no,
            [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
        FROM lines),
    headers AS (SELECT file_path, cells AS header FROM cell_lists WHERE record_no = 0),
    places AS MATERIALIZED (
        SELECT file_path,
            {join_sql(EVENT_FIELDS, lambda name: f"len(header) + 1 - list_position(list_reverse(header), '{name}') {name}")}
        FROM headers),
    records AS MATERIALIZED (
        SELECT file_path, record_no, row_number() OVER (ORDER BY read_position, record_no) AS seq,
            {join_sql(EVENT_FIELDS, lambda name: f"nullif(cells[places.{name}], '') AS {name}")}
        FROM cell_lists JOIN places USING (file_path) WHERE record_no > 0),
    clean_records AS MATERIALIZED (
        SELECT file_path, record_no, seq, {join_sql(EVENT_FIELDS, lambda name: f"{clean_text_sql(name)} AS {name}")} FROM records),
    typed_records AS MATERIALIZED (
        SELECT file_path, record_no, seq, CASE {join_sql(NUMERIC_FIELDS, _invalid_cell_case, " ")} END AS bad_field,
            {join_sql(EVENT_FIELDS, lambda name: f"{cast_sql(name, EVENT_FIELDS[name])} AS {name}")}
        FROM clean_records),
    good_records AS (FROM typed_records WHERE bad_field IS NULL)"""
