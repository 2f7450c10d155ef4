-- uses: document_words, numbered_words
WITH phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS phrase
    FROM numbered_words
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
), lines AS (
    SELECT *,
           regexp_replace(
               trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g'
           ) AS wording
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
          FROM document_words)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT doc_id, line,
           count(DISTINCT content) OVER (PARTITION BY source, wording) AS with_line,
           count(DISTINCT content) OVER (PARTITION BY source) AS on_host,
           with_line > 50 OR with_line >= 4 AND with_line > 0.01 * on_host AS frequent
    FROM lines
), by_lines AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS copies,
           count(*) FILTER (frequent) AS lost_lines,
           sum(length(line)) FILTER (frequent) AS lost_chars
    FROM counted
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(copies, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(lost_lines, 0) AS n_removed_lines,
           coalesce(lost_chars, 0)::BIGINT AS removed_chars,
           coalesce(length(text) - lost_chars < greatest(length(text) / 2, 100), false) AS depleted
    FROM document_words LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, removed_chars, depleted),
       NOT (base_failed OR depleted) AS kept, n_removed_lines, removed_chars, depleted
FROM measured
