WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS passage
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows
    QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (100 * n_symbols > 10 * n_words)::INT
           + 8 * (100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 2)::INT
           + 16 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
           + 32 * (100 * n_letters < 80 * word_chars)::INT
           + 64 * (100 * n_capitals > 50 * n_letters)::INT
           + 128 * (n_words > 100000)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed, failures % 128 = 0 AS kept, failures, 2 AS policy
FROM ledger
