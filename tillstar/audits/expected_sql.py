"""Reference DuckDB queries that define the expected audit results for the input tables."""

from tillstar.functions.expected_sql import (
    DECODED_TOPIC,
    PARSED_FOLDER,
    accepted_rows_sql,
    clean_text_sql,
    day,
    loaded_table_sql,
    too_long,
    union,
)
from tillstar.model import (
    DIMENSIONS,
    EVENT_FIELDS,
    ID_DIMENSIONS,
    STAR_TABLES,
    StarTable,
)
from tillstar.sources.tables import STORED_TABLE_NAMES

_FIELD_LIST = str(list(EVENT_FIELDS))


def _violations_sql(table: StarTable) -> str:
    rules = {(table.key.name, "null_key"): f"{table.key.field} IS NULL"}
    rules |= {
        (column.name, "too_long"): too_long(column.field, column.limit)
        for column in table.limited
    }
    return union(
        rules,
        lambda rule: f"""
            SELECT '{table.name}' AS table_name, '{rule[0]}' AS column_name, '{rule[1]}' AS rule_name,
                count(*) AS violations, min(seq) AS first_seq
            FROM sale_events WHERE {rules[rule]}""",
    )


def _overwrites_sql(table: StarTable) -> str:
    return union(
        table.attributes,
        lambda name: f"""
            SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS overwrites,
                count(*) FILTER (was != now) AS changed, count(was) FILTER (now IS NULL) AS erased,
                count(now) FILTER (was IS NULL) AS filled
            FROM (SELECT {name} AS now, lag({name}) OVER earlier AS was FROM ({accepted_rows_sql(table)})
                  WINDOW earlier AS (PARTITION BY {table.key.name} ORDER BY seq)
                  QUALIFY row_number() OVER earlier > 1)""",
    )


FILE_SHAPES = f"""
    WITH {PARSED_FOLDER},
    files AS (SELECT file_path, coalesce(header, []) AS header FROM data_files LEFT JOIN headers USING (file_path))
    SELECT file_path, count(cells) AS records, count(*) FILTER (len(cells) < len(header)) AS short_records,
        count(*) FILTER (len(cells) > len(header)) AS long_records,
        coalesce(array_to_string([name FOR name IN {_FIELD_LIST} IF name NOT IN header], '|'), '') AS missing_fields,
        coalesce(array_to_string([name FOR name IN header IF name NOT IN {_FIELD_LIST}], '|'), '') AS unknown_columns
    FROM files LEFT JOIN (FROM cell_lists WHERE record_no > 0) USING (file_path) GROUP BY file_path, header"""
DUPLICATE_FILES = f"""
    WITH {PARSED_FOLDER}
    SELECT file_path, first(file_path) OVER (PARTITION BY file_text ORDER BY read_position) AS original_path,
        strlen(file_text) AS file_bytes
    FROM data_files QUALIFY file_path != original_path"""

COLUMN_PROFILE = union(
    EVENT_FIELDS,
    lambda name: f"""
        SELECT '{name}' AS field_name, count(*) - count(cell) AS null_cells, count(cell) - count(text) AS blank_cells,
            count(text) AS filled_cells, count(*) FILTER (cell != text) AS padded_cells,
            count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
        FROM (SELECT {name} AS cell, {clean_text_sql(name)} AS text FROM raw_rows)""",
)

SCHEMA_DRIFT = f"""
    WITH {DECODED_TOPIC},
    seen AS (SELECT seq, entry.key AS key_name, entry.type AS spelling FROM messages, LATERAL json_each(body) entry),
    names AS (SELECT unnest({_FIELD_LIST}) AS key_name UNION SELECT key_name FROM seen)
    SELECT key_name, key_name IN {_FIELD_LIST} AS expected, count(seq) AS present,
        count(*) FILTER (spelling = 'NULL') AS null_values, (SELECT count(body) FROM messages) - count(seq) AS absent,
        min(seq) AS first_seq, max(seq) AS last_seq
    FROM names LEFT JOIN seen USING (key_name) GROUP BY key_name"""
LOAD_RECONCILIATION = f"WITH {DECODED_TOPIC} " + union(
    STAR_TABLES,
    lambda table: f"""
        SELECT '{table.name}' AS table_name, count(*) AS messages, count(*) FILTER (reason = 'empty') AS empty_messages,
            count(*) FILTER (reason != 'empty') AS malformed_messages,
            count(*) - count(reason) - (SELECT count(*) FROM ({accepted_rows_sql(table, "sound")})) AS refused,
            (SELECT count(*) FROM ({accepted_rows_sql(table, "sound")}))
                - (SELECT count(*) FROM ({loaded_table_sql(table, "sound")})) AS superseded,
            (SELECT count(*) FROM ({loaded_table_sql(table, "sound")})) AS kept
        FROM messages""",
)

RULE_VIOLATIONS = union(DIMENSIONS, _violations_sql)
OVERWRITES = union(DIMENSIONS, _overwrites_sql)
NAME_COLLISIONS = union(
    ["store", "supplier"],
    lambda entity: f"""
        SELECT 'dim_{entity}' AS table_name, {entity}_name AS entity_name, {entity}_city AS city, {entity}_country AS country,
            count(*) AS events, max(seq) AS last_seq
        FROM sale_events WHERE entity_name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
        GROUP BY 1, 2, 3, 4 QUALIFY count(*) OVER (PARTITION BY entity_name) > 1""",
)
STALE_UPDATES = union(
    ID_DIMENSIONS,
    lambda table: f"""
        SELECT '{table.name}' AS table_name, {table.key.name} AS entity_id, seq AS winner_seq, sold AS winner_date,
            first(sold) OVER by_day AS latest_date, first(seq) OVER by_day AS latest_seq
        FROM ({accepted_rows_sql(table, also=f"seq, {day()} AS sold")})
        WINDOW by_day AS (PARTITION BY {table.key.name} ORDER BY sold DESC NULLS LAST, seq DESC)
        QUALIFY seq = max(seq) OVER (PARTITION BY {table.key.name}) AND winner_date < latest_date""",
)

ORPHAN_KEYS = union(
    ID_DIMENSIONS,
    lambda table: f"""
        SELECT '{table.name}' AS table_name, {table.key.name} AS missing_id, count(*) AS facts,
            coalesce(sum(total_price), 0) AS revenue
        FROM stored_facts ANTI JOIN {STORED_TABLE_NAMES[table.name]} USING ({table.key.name}) GROUP BY ALL""",
)
DUPLICATE_FACTS = """
    SELECT *, total_price * (copies - 1) AS surplus_revenue
    FROM (SELECT *, count(*) AS copies FROM stored_facts GROUP BY ALL) WHERE copies > 1"""
PRICE_OUTLIERS = """
    WITH priced AS (
        SELECT *, (((total_price * 200)::BIGINT + quantity) // (2 * quantity::BIGINT)) * 0.01 AS unit_price
        FROM stored_facts WHERE product_id IS NOT NULL AND quantity > 0 AND total_price > 0),
    medians AS (
        SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product_id)
    FROM priced JOIN medians USING (product_id)
    WHERE unit_price > 10 * median_price OR median_price > 10 * unit_price"""
