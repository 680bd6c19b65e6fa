"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""WITH
    texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS run
        FROM items WHERE size > 0),
    runs AS (
        SELECT doc_id, place,
            list(word) OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
            ) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM (SELECT *, ahead[1:size] AS run FROM runs, (SELECT DISTINCT size FROM windows))
        JOIN windows USING (size, run)),
    stretches AS (
        SELECT doc_id, {{'first_word': min(word), 'last_word': max(word)}} AS span
        FROM (
            SELECT *, word - dense_rank() OVER (PARTITION BY doc_id ORDER BY word) AS gap FROM hits)
        GROUP BY doc_id, gap),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
        FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated,
    coalesce(spans, []) AS spans
FROM texts LEFT JOIN found USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS spans FROM stretches GROUP BY doc_id)
    USING (doc_id)"""

DOCUMENTS_WITHOUT_BOILERPLATE = """WITH
    lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
        FROM (
            SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
    spread AS (
        SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS goes
        FROM lines GROUP BY content),
    cleaned AS (
        SELECT doc_id,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
            count(*) FILTER (content <> '') AS n_lines, count(*) FILTER (goes) AS n_removed
        FROM lines JOIN spread USING (content) GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
    words AS (
        SELECT doc_id, len(words) AS total,
            unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(total - 3, 0)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""
