"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

from spokehouse.llm.quality import STOP_WORDS

# Use the row number as a surrogate key, because ids may be null or duplicated.
_DOCUMENT_WORDS = r"""
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

_BARE_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, {_BARE_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_BARE_WORDS} AS words FROM benchmark),
    item_windows AS (
        SELECT item_id, least(len(words), 10) AS width,
               unnest([array_to_string(words[i:i + 9], ' ')
                       FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
        FROM items WHERE len(words) > 0),
    ahead AS (
        SELECT row_no, first, list(word) OVER (
            PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first FROM docs)),
    doc_windows AS (
        SELECT row_no, first, array_to_string(words[:width], ' ') AS phrase
        FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)),
    hits AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT row_no, item_id, unnest(range(first, first + width)) AS place
              FROM doc_windows JOIN item_windows USING (phrase))
        GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
           hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (row_no)
"""

REPEATED_PASSAGES = f"""
    WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS}),
    places AS (
        SELECT row_no, len(words) AS n_words, unnest(words) AS word,
               unnest(range(len(words))) AS place
        FROM docs),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
        FROM places),
    repeats AS (
        SELECT row_no, place, word,
               place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
        FROM windows),
    marked AS (
        SELECT *, bool_or(repeated) OVER (
            PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM repeats),
    cleaned AS (
        SELECT row_no, count(*) FILTER (removed) AS n_removed,
               string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
        FROM marked GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
           sha256(coalesce(kept, '')) AS kept_sha256
    FROM docs LEFT JOIN cleaned USING (row_no)
"""

QUALITY_VERDICTS = rf"""
    WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS}),
    runs AS (
        SELECT row_no, first, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS phrase
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first FROM docs)
        WINDOW onward AS (PARTITION BY row_no ORDER BY first)),
    repeats AS (
        SELECT row_no, count(DISTINCT place) AS n_repeat_words
        FROM (SELECT row_no, unnest(range(first, first + 3)) AS place
              FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1))
        GROUP BY row_no),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len([word FOR word IN words IF lower(word) IN {STOP_WORDS}]) AS n_stop_words,
               coalesce(n_repeat_words, 0) AS n_repeat_words,
               [line FOR line IN string_split(text, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM docs LEFT JOIN repeats USING (row_no))
    SELECT doc_id, n_words, word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           NOT base_failed
               AND word_chars BETWEEN 2.5 * n_words AND 12 * n_words
               AND 10 * n_symbols <= n_words
               AND 50 * n_stop_words >= n_words
               AND 2 * n_dup_lines <= len(lines)
               AND 3 * len(lines) <= n_words
               AND len([line FOR line IN lines
                        IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')])
                   <= 0.9 * len(lines) AS kept
    FROM measured
"""
