"""DuckDB queries that compute the expected results of the batch jobs from the input tables."""

from tillstar.functions.expected_sql import (
    DECODED_TOPIC,
    FIELDS,
    NUMBER_TEXT,
    PARSED_FOLDER,
    accepted_rows_sql,
    clean_text_sql,
    day,
    join_sql,
    json_value_or_null,
    loaded_table_sql,
    refusal,
    star_counts,
    star_rows,
    too_long,
    cast_sql,
    union,
)
from tillstar.model import (
    CUSTOMER,
    DECIMAL_FIELDS,
    DIMENSIONS,
    EVENT_FIELDS,
    FACT,
    INTEGER_FIELDS,
    NUMERIC_FIELDS,
    PRODUCT,
    SELLER,
    STAR_TABLES,
    STORE,
    SUPPLIER,
    StarTable,
)
from tillstar.sources.tables import STORED_TABLE_NAMES


def _typed_staged_rows(fields: dict[str, str]) -> str:
    casts = join_sql(
        fields, lambda name: f"{cast_sql(f'c.{name}', fields[name])} AS {name}"
    )
    bad_cell_count = join_sql(
        fields,
        lambda name: f"(c.{name} NOTNULL AND {cast_sql(f'c.{name}', fields[name])} ISNULL)::INT",
        " + ",
    )
    return f"SELECT seq, {casts}, {bad_cell_count} AS bad_cells FROM ({CLEANED_ROWS}) c"


def _bad_cells_sql(name: str) -> str:
    return f"""
        SELECT seq, '{name}' AS field_name, {name} AS raw_text,
            if(regexp_full_match({clean_text_sql(name)}, '{NUMBER_TEXT}'), 'range', 'syntax') AS reason
        FROM raw_rows WHERE {clean_text_sql(name)} IS NOT NULL AND {cast_sql(clean_text_sql(name), NUMERIC_FIELDS[name])} IS NULL"""


def _strict_outcome_sql(table: StarTable) -> str:
    return f"""
        WITH faults AS (
            SELECT seq, 'malformed' AS reason FROM messages WHERE reason != 'empty'
            UNION ALL SELECT seq, {refusal(table)} FROM sound WHERE {refusal(table)} IS NOT NULL),
        stop AS (SELECT min(seq) AS stop_seq, min_by(reason, seq) AS reason FROM faults),
        taken AS (FROM sound WHERE coalesce(seq < (SELECT stop_seq FROM stop), true))
        SELECT '{table.name}' AS table_name, *, (SELECT count(*) FROM ({loaded_table_sql(table, "taken")})) AS row_count
        FROM stop"""


DATA_FILES = f"WITH {PARSED_FOLDER} SELECT file_path, strlen(file_text) AS file_bytes FROM data_files"
FILE_MANIFEST = f"""
    WITH {PARSED_FOLDER}
    SELECT file_path, read_position IS NOT NULL AS selected, read_position
    FROM csv_files LEFT JOIN data_files USING (file_path)"""
RECORD_CELLS = f"WITH {PARSED_FOLDER} SELECT file_path, record_no, cells FROM cell_lists WHERE record_no > 0"
RECORD_ORDER = f"WITH {PARSED_FOLDER} SELECT file_path, record_no, seq FROM records"
BOUND_RECORDS = (
    f"WITH {PARSED_FOLDER} SELECT file_path, record_no, {FIELDS} FROM records"
)

EVENTS_AS_TEXT = f"SELECT seq, {join_sql(EVENT_FIELDS, lambda name: f'{name}::VARCHAR AS {name}')} FROM sale_events"
CLEANED_ROWS = f"SELECT seq, {join_sql(EVENT_FIELDS, lambda name: f'{clean_text_sql(name)} AS {name}')} FROM raw_rows"
TYPED_NUMBERS = _typed_staged_rows(NUMERIC_FIELDS)
TYPED_INTEGERS = _typed_staged_rows(INTEGER_FIELDS)
TYPED_DECIMALS = _typed_staged_rows(DECIMAL_FIELDS)
BAD_NUMBER_CELLS = union(NUMERIC_FIELDS, _bad_cells_sql)
PARSED_DATES = f"""
    SELECT *,
        CASE WHEN date_text IS NULL THEN 'missing' WHEN sale_date IS NULL THEN 'invalid' ELSE 'valid' END AS status
    FROM (SELECT seq, sale_date AS date_text, {day()} AS sale_date FROM sale_events)"""
DECODED_EVENTS = f"WITH {DECODED_TOPIC} FROM sound"

PUBLISHED_RECORDS = f"""
    WITH {PARSED_FOLDER} SELECT row_number() OVER (ORDER BY seq) AS message_no, {FIELDS} FROM good_records"""
PUBLISHED_EVENT_RANGE = "SELECT count(*) AS sent, min(seq) AS first_seq, max(seq) AS last_seq FROM sale_events"
STRICT_PUBLISH_OUTCOME = f"""
    WITH {PARSED_FOLDER}
    SELECT coalesce(min(seq) - 1, (SELECT count(*) FROM records)) AS sent, min_by(file_path, seq) AS stop_file,
        min_by(record_no, seq) AS stop_record, min_by(bad_field, seq) AS stop_field
    FROM typed_records WHERE bad_field IS NOT NULL"""
PUBLISH_LEDGER = f"""
    WITH {PARSED_FOLDER},
    counts AS (
        SELECT file_path, read_position, if(modified_at < TIMESTAMPTZ '2024-04-01 00:00:00Z', 1, 2) AS run_no,
            count(seq) - count(bad_field) AS sent, count(bad_field) AS set_aside
        FROM data_files LEFT JOIN typed_records USING (file_path) GROUP BY ALL),
    reached AS (SELECT *, (sum(sent) OVER (ORDER BY run_no, read_position))::BIGINT AS so_far FROM counts)
    SELECT file_path, run_no, sent, set_aside, if(sent > 0, so_far - sent + 1, NULL) AS first_message_no,
        if(sent > 0, so_far, NULL) AS last_message_no
    FROM reached"""

STAR_FROM_FOLDER = f"WITH {PARSED_FOLDER} {star_rows('good_records')}"
COUNTS_FROM_FOLDER = f"WITH {PARSED_FOLDER} {star_counts('good_records')}"
FILE_CHECKS = f"""
    WITH {PARSED_FOLDER}
    SELECT file_path, count(seq) AS records, count(bad_field) AS bad_number_records,
        count(seq) FILTER (bad_field IS NULL AND coalesce({join_sql(DIMENSIONS, refusal)}) IS NOT NULL) AS refused_records,
        bad_number_records = 0 AND refused_records = 0 AS loaded
    FROM data_files LEFT JOIN typed_records USING (file_path) GROUP BY file_path"""

CUSTOMERS = loaded_table_sql(CUSTOMER)
SELLERS = loaded_table_sql(SELLER)
PRODUCTS = loaded_table_sql(PRODUCT)
STORES = loaded_table_sql(STORE)
SUPPLIERS = loaded_table_sql(SUPPLIER)
FACTS = loaded_table_sql(FACT)
UPSERTED_PRODUCTS = loaded_table_sql(PRODUCT, onto_stored=True)
UPSERTED_STORES = loaded_table_sql(STORE, onto_stored=True)
APPENDED_FACTS = loaded_table_sql(FACT, onto_stored=True)
FACTS_FROM_TOPIC = f"WITH {DECODED_TOPIC} {loaded_table_sql(FACT, 'sound')}"
LAST_CUSTOMER_EVENTS = (
    "FROM sale_events QUALIFY seq = max(seq) OVER (PARTITION BY sale_customer_id)"
)
STAR_FROM_EVENTS = star_rows("sale_events")
STAR_FROM_TOPIC = f"WITH {DECODED_TOPIC} {star_rows('sound')}"
STORED_STAR_WITH_EVENTS = star_rows("sale_events", onto_stored=True)
COUNTS_FROM_EVENTS = star_counts("sale_events")
STORED_STAR = union(
    STAR_TABLES,
    lambda table: f"SELECT '{table.name}' AS table_name, * FROM {STORED_TABLE_NAMES[table.name]}",
)
STORED_COUNTS = union(
    STAR_TABLES,
    lambda table: f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {STORED_TABLE_NAMES[table.name]}",
)
STORED_FACT_COUNT = "SELECT count(*) AS row_count FROM stored_facts"
STRICT_LOAD_OUTCOMES = f"WITH {DECODED_TOPIC} {union(STAR_TABLES, _strict_outcome_sql)}"

PRODUCT_CHANGES = f"""
    SELECT n.*, if(o.product_id IS NULL, 'insert', 'update') AS change_type,
        if(o.product_id IS NULL, NULL, concat_ws(',',
            {join_sql(PRODUCT.attributes, lambda name: f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)")}
        )) AS changed_columns
    FROM (({PRODUCTS}) EXCEPT FROM stored_products) n LEFT JOIN stored_products o ON n.product_id = o.product_id"""
CUSTOMER_VERSIONS = f"""
    WITH states AS (SELECT *, to_json(({", ".join(CUSTOMER.names)}))::VARCHAR AS state FROM ({accepted_rows_sql(CUSTOMER)})),
    marked AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY seq) AS opens FROM states),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY seq) AS version_no FROM marked)
    SELECT {", ".join(CUSTOMER.names)}, version_no, min(seq) AS from_seq,
        lead(min(seq)) OVER (PARTITION BY customer_id ORDER BY version_no) AS to_seq, count(*) AS events
    FROM numbered GROUP BY {", ".join(CUSTOMER.names)}, version_no"""
PRICES_AS_OF_SALE_DAY = f"""
    WITH reports AS ({accepted_rows_sql(PRODUCT, also="seq, sent_at")}),
    sales AS (
        SELECT s.seq, s.product_id, s.sale_date, max(r.seq) AS source_seq
        FROM ({accepted_rows_sql(FACT)}) s
        LEFT JOIN reports r ON r.product_id = s.product_id AND epoch_us(r.sent_at) < epoch_us(s.sale_date::TIMESTAMP)
        GROUP BY ALL)
    SELECT s.seq, s.product_id, s.sale_date,
        CASE WHEN source_seq IS NOT NULL THEN r.product_price WHEN s.sale_date IS NOT NULL THEN p.product_price
        END AS list_price, source_seq
    FROM sales s LEFT JOIN reports r ON r.seq = source_seq LEFT JOIN stored_products p ON p.product_id = s.product_id"""
SELLER_SNAPSHOTS = f"""
    WITH dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(sent_at)))::DATE AS sent_in FROM sale_events),
    months AS (SELECT DISTINCT sent_in AS month_start FROM dated),
    states AS ({accepted_rows_sql(SELLER, "dated", "seq, sent_in")} UNION ALL BY NAME FROM stored_sellers)
    SELECT month_start, {", ".join(SELLER.names)} FROM months JOIN states ON coalesce(sent_in <= month_start, true)
    QUALIFY row_number() OVER (PARTITION BY month_start, seller_id ORDER BY seq DESC NULLS LAST) = 1"""

FACTS_WITH_STORE_SUPPLIER = f"""
    SELECT seq, {", ".join(FACT.names)}, st.store_name, st.store_city, su.supplier_name, su.supplier_city
    FROM ({accepted_rows_sql(FACT, also="seq, store_name, supplier_name")}) f
    LEFT JOIN ({STORES}) st ON st.store_name = f.store_name
    LEFT JOIN ({SUPPLIERS}) su ON su.supplier_name = f.supplier_name"""
CALENDAR = """
    WITH years AS (SELECT DISTINCT year(sale_date) AS y FROM stored_facts WHERE sale_date IS NOT NULL),
    days AS (
        SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years)
    SELECT d AS calendar_date, year(d)::INT AS year_no, quarter(d)::INT AS quarter_no, month(d)::INT AS month_no,
        week(d)::INT AS iso_week, isodow(d)::INT AS weekday_no, count(sale_date) AS facts,
        coalesce(sum(total_price), 0) AS revenue
    FROM days LEFT JOIN stored_facts ON sale_date = d GROUP BY d"""
FLAT_SALES = """
    FROM stored_facts LEFT JOIN stored_customers USING (customer_id) LEFT JOIN stored_products USING (product_id)
    LEFT JOIN stored_sellers USING (seller_id)"""
_OLD_AND_NEW_FACTS = f"({accepted_rows_sql(FACT)} UNION ALL BY NAME FROM stored_facts)"
MONTH_TOTALS = f"""
    SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) - count(seq) AS stored_rows,
        count(seq) AS added_rows, count(*) AS row_count, coalesce(sum(total_price), 0) AS revenue
    FROM {_OLD_AND_NEW_FACTS} GROUP BY ALL"""
DAILY_SUMMARY = f"""
    SELECT sale_date, product_id, count(*) AS facts, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_price), 0) AS revenue,
        CASE count(seq) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change_type
    FROM {_OLD_AND_NEW_FACTS} GROUP BY ALL"""
_LATEST_SEQ_PER_KEY = union(
    DIMENSIONS,
    lambda table: f"SELECT '{table.name}' AS won, max(seq) AS seq FROM ({accepted_rows_sql(table)}) GROUP BY {table.key.name}",
)
COMPACTED_EVENTS = f"""
    SELECT seq, {join_sql(DIMENSIONS, lambda table: f"bool_or(won = '{table.name}') AS wins_{table.name[4:]}")}
    FROM ({_LATEST_SEQ_PER_KEY}) GROUP BY seq"""

STAR_AFTER_TWO_RUNS = f"""
    WITH {PARSED_FOLDER},
    both_runs AS (
        SELECT good_records.* REPLACE ((modified_at >= TIMESTAMPTZ '2024-04-01 00:00:00Z', seq) AS seq)
        FROM good_records JOIN csv_files USING (file_path))
    {star_rows("both_runs")}"""
_TRUNCATED_COLUMNS = join_sql(
    [
        column
        for dimension in DIMENSIONS
        for column in dimension.limited
        if column != dimension.key
    ],
    lambda c: f"if({too_long(c.field, c.limit)}, left({c.field}, {c.limit}), {c.field}) AS {c.field}",
)
REPAIRED_STAR = f"""
    WITH {DECODED_TOPIC},
    objects AS (
        SELECT seq, {join_sql(EVENT_FIELDS, lambda name: f"{json_value_or_null(name)} AS {name}")}
        FROM messages WHERE body IS NOT NULL),
    repaired AS MATERIALIZED (SELECT * REPLACE ({_TRUNCATED_COLUMNS}) FROM objects)
    {star_rows("repaired")}"""
