-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS phrase
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) - 1 AS copies
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM document_words)
    GROUP BY doc_id, line
), copied AS (
    SELECT doc_id, sum(copies)::BIGINT AS n, sum(copies * chars) AS chars FROM lines WHERE chars > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(copied.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 10 * coalesce(copied.chars, 0) <= 3 * word_chars AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * len(regexp_extract_all(text, '\pL')) >= word_chars
        AND 2 * len(regexp_extract_all(text, '\p{Lu}')) <= len(regexp_extract_all(text, '\pL')) AS kept
FROM document_words LEFT JOIN repeats USING (doc_id) LEFT JOIN copied USING (doc_id)
