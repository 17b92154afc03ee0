"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS words_covered
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
         unnest([place, place + 1, place + 2]) AS t(covered)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
           AND 100 * n_dup_lines <= 35 * len(lines)
           AND 100 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 80 * n_words
           AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 40 * word_chars
           AND 100 * len(regexp_extract_all(body, '\d')) <= 30 * word_chars
           AND len(regexp_extract_all(body, '[.!?]')) <= n_words AS kept
FROM split LEFT JOIN repeats USING (row_no)
"""
