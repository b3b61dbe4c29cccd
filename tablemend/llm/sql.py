"""DuckDB SQL reference implementations of some corpus jobs, used to verify results in tests."""

RENDERED_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, md5(text)
    ) - 1 AS position
    FROM turns
), whole AS (
    SELECT conv_id, list((role, text) ORDER BY position) AS said FROM numbered GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies
    FROM whole w
    WHERE NOT EXISTS (
        FROM whole longer
        WHERE len(longer.said) > len(w.said) AND longer.said[:len(w.said)] = w.said
    )
    GROUP BY said
), written AS (
    SELECT n.conv_id, position // 1000 AS part, n_copies, position, role,
        '<|im_start|>' || regexp_replace(role, '<([|]im_(start|end)[|]>)', '< \\1', 'g')
            || chr(10) AS head,
        regexp_replace(text, '<([|]im_(start|end)[|]>)', '< \\1', 'g')
            || '<|im_end|>' || chr(10) AS body
    FROM numbered n JOIN maximal m ON n.conv_id IS NOT DISTINCT FROM m.conv_id
), placed AS (
    SELECT *, sum(length(head || body)) OVER (PARTITION BY conv_id, part ORDER BY position) AS reach
    FROM written
)
SELECT conv_id, part, n_copies, count(*) AS n_turns,
    string_agg(head || body, '' ORDER BY position) AS text,
    coalesce(
        string_agg((reach - length(body)) || ':' || reach, ',' ORDER BY position)
            FILTER (role = 'assistant'),
        ''
    ) AS learned_spans
FROM placed GROUP BY conv_id, part, n_copies
"""

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) s(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
