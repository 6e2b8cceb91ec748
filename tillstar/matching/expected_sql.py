"""DuckDB reference queries that compute the expected output of the exact matching jobs from the input tables."""

import string

_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

IDENTITY_GROUPS = f"""
    WITH RECURSIVE used AS (
        SELECT DISTINCT sale_customer_id AS id, translate(customer_email, {_TO_LOWER}) AS email
        FROM sale_events WHERE sale_customer_id IS NOT NULL),
    links AS (
        SELECT a.id, b.id AS other FROM used a JOIN used b USING (email)
        WHERE email != '' AND NOT ends_with(email, '.invalid')),
    reach(customer_id, id) AS (SELECT id, id FROM used UNION SELECT customer_id, other FROM reach JOIN links USING (id))
    SELECT customer_id, min(id) AS group_id, count(DISTINCT id) AS group_size FROM reach GROUP BY customer_id"""

# DuckDB computes edit distance in bytes, so each pair of names is first re-encoded with one byte per code point.
NEAR_DUPLICATES = f"""
    WITH named AS (
        SELECT *, string_split(translate(customer_first_name || ' ' || customer_last_name, {_TO_LOWER}), '') AS letters
        FROM stored_customers WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL),
    pairs AS (
        SELECT a, b, list_distinct(a.letters || b.letters) AS alphabet
        FROM named a JOIN named b USING (customer_country, customer_postal_code) WHERE a.customer_id < b.customer_id)
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], ''))::INT AS edits
    FROM pairs WHERE edits <= 2"""
