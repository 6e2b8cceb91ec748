"""Expected results of the streaming jobs once all input is processed, as DuckDB SQL over the input tables."""

from tillstar.functions.expected_sql import (
    DECODED_TOPIC,
    FIELDS,
    accepted_rows_sql,
    day,
    decode_topic_sql,
    star_counts,
    star_rows,
    union,
    upsert_sql,
)
from tillstar.model import CUSTOMER, FACT, ID_DIMENSIONS, STAR_TABLES
from tillstar.sources.tables import STORED_TABLE_NAMES

_REPLAYED_TOPIC_CTES = f"{DECODED_TOPIC}, twice AS (FROM sound UNION ALL FROM sound)"

ARCHIVED_MESSAGES = "SELECT seq, sent_at, payload FROM topic_messages"
STORED_STAR_WITH_TOPIC = f"WITH {DECODED_TOPIC} {star_rows('sound', onto_stored=True)}"
REPLAYED_STAR = f"WITH {_REPLAYED_TOPIC_CTES} {star_rows('twice')}"
COUNTS_PER_LAUNCH = f"""
    WITH {_REPLAYED_TOPIC_CTES}
    SELECT 1 AS launch_no, * FROM ({star_counts("sound")}) UNION ALL SELECT 2, * FROM ({star_counts("twice")})"""
UPSERTED_CUSTOMERS = f"SELECT * EXCLUDE (seq), seq AS last_seq FROM ({upsert_sql(CUSTOMER, onto_stored=True)})"
DEAD_LETTERS = f"""
    WITH {DECODED_TOPIC} SELECT seq, reason, field_name, payload_bytes FROM messages WHERE reason IS NOT NULL"""

FLUSHED_FACTS = f"SELECT seq, * EXCLUDE (seq) FROM ({accepted_rows_sql(FACT)})"
DISTINCT_FACTS = f"""
    WITH sales AS (SELECT DISTINCT {FIELDS} FROM sale_events)
    SELECT id, * EXCLUDE (id) FROM ({accepted_rows_sql(FACT, "sales", "id")})"""

DAILY_STORE_REVENUE = f"""
    SELECT store_name, {day()} AS sale_date, count(*) AS events, coalesce(sum(sale_quantity), 0)::BIGINT AS units,
        coalesce(sum(sale_total_price), 0) AS revenue
    FROM sale_events GROUP BY 1, 2"""
MESSAGE_WINDOWS = f"""
    WITH {DECODED_TOPIC}
    SELECT to_timestamp((floor(epoch(sent_at) / 900) - back) * 900) AS window_start, count(*) AS messages,
        count(*) FILTER (reason = 'empty') AS empty_messages, count(*) FILTER (reason != 'empty') AS malformed_messages,
        sum(payload_bytes)::BIGINT AS payload_bytes
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM messages) GROUP BY 1"""
CUSTOMER_SESSIONS = """
    WITH paused AS (
        SELECT sale_customer_id AS customer_id, sent_at, sale_total_price,
            epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY sale_customer_id ORDER BY sent_at) AS pause
        FROM sale_events WHERE sale_customer_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY sent_at) AS session_no
        FROM paused)
    SELECT customer_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS events,
        coalesce(sum(sale_total_price), 0) AS revenue
    FROM numbered GROUP BY customer_id, session_no"""

NEW_KEYS = union(
    ID_DIMENSIONS,
    lambda table: f"""
        SELECT '{table.name}' AS table_name, {table.key.field} AS entity_id, min(seq) AS first_seq,
            min_by(sent_at, seq) AS first_sent_at, count(*) AS events
        FROM sale_events ANTI JOIN {STORED_TABLE_NAMES[table.name]} ON {table.key.field} = {table.key.name}
        WHERE {table.key.field} IS NOT NULL GROUP BY ALL""",
)
PRICE_CHANGES = """
    SELECT seq, sale_product_id AS product_id, lag(seq) OVER earlier AS previous_seq,
        lag(product_price) OVER earlier AS old_price, product_price AS new_price
    FROM sale_events WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL
    WINDOW earlier AS (PARTITION BY sale_product_id ORDER BY seq)
    QUALIFY new_price != old_price AND abs(new_price - old_price) >= 0.2 * abs(old_price)"""
DOUBLE_CHARGES = f"""
    WITH charges AS ({accepted_rows_sql(FACT, also="seq, sent_at")})
    SELECT a.seq AS first_seq, b.seq AS second_seq, customer_id, seller_id, product_id, total_price
    FROM charges a JOIN charges b USING (customer_id, seller_id, product_id, total_price)
    WHERE total_price > 0 AND a.seq < b.seq AND abs(epoch_us(a.sent_at) - epoch_us(b.sent_at)) <= 600000000"""

STAR_FROM_PARTITIONS = f"""
    WITH headed AS (
        SELECT *, try(decode([header.value FOR header IN headers IF header.key = 'seq'][-1])) AS number
        FROM partitioned_messages),
    ordered AS (
        SELECT payload, row_number() OVER (ORDER BY
            if(regexp_full_match(number, '[0-9]{{1,18}}'), try_cast(number AS BIGINT), NULL) NULLS FIRST,
            appended_at, partition_no, offset_no, message_id) AS seq
        FROM headed),
    {decode_topic_sql("ordered")}
    {star_rows("sound")}"""
PARTITION_LAGS = f"""
    WITH last AS (
        FROM load_commits QUALIFY 1 = row_number() OVER (
            PARTITION BY table_name, partition_no ORDER BY committed_at DESC, batch_no DESC, next_offset DESC)),
    offered AS (SELECT *, unnest({[table.name for table in STAR_TABLES]}) AS table_name FROM partitioned_messages),
    judged AS (
        SELECT *, coalesce(offset_no >= next_offset, true) AS waits, epoch_us(appended_at) AS micros
        FROM offered LEFT JOIN last USING (partition_no, table_name))
    SELECT partition_no, table_name, next_offset, count(*) FILTER (waits) AS lag_messages,
        coalesce(max(micros) - min(micros) FILTER (waits), 0) / 1e6 AS lag_seconds
    FROM judged GROUP BY ALL"""
_RANKED_STAR = union(
    STAR_TABLES,
    lambda table: f"SELECT '{table.name}' AS table_name, * FROM ({upsert_sql(table, 'sound', True)})",
)
# Expected result for a database that ignores trailing spaces when comparing keys.
STORED_STAR_WITH_LOOSE_KEYS = f"""
    WITH {DECODED_TOPIC}
    SELECT * EXCLUDE (seq) FROM ({_RANKED_STAR})
    QUALIFY coalesce(store_name, supplier_name) IS NULL OR 1 = row_number() OVER (
        PARTITION BY rtrim(store_name, ' '), rtrim(supplier_name, ' ') ORDER BY seq DESC NULLS LAST)"""
