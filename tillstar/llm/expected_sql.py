"""DuckDB reference queries for the corpus jobs. Implementation-dependent columns are omitted."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
# CRC-32 of `doc_id` as a decimal string, computed bit by bit with the standard polynomial.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(digit) >> bit FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * 3988292384)))"""

TEXTS_WITHOUT_REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, {_LOWER.format(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM lines),
widespread AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN widespread USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
wanted AS (
    SELECT DISTINCT item_id, width,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM wanted)),
hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM offered JOIN wanted USING (width, passage)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

QUALITY_COUNTS = rf"""
WITH docs AS (
    SELECT doc_id, {_WORDS.format(_TEXT)} AS words, len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM docs),
twice AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM twice) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out,
        unnest(list_append({_WORDS.format(_LOWER.format(_TEXT))}, '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS.format(_LOWER.format(_TEXT))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id"""
