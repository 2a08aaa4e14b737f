-- uses: document_words
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters(letter)
    WHERE NOT contains(filter_order, letter)
), judged AS (
    SELECT doc_id, concat(
        IF(len(words) < 200, 'A', ''),
        IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        IF(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS failed
    FROM document_words
), kinds AS (
    SELECT coalesce(source, '') AS part, failed, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged JOIN documents USING (doc_id) GROUP BY ALL
), outcomes AS (
    SELECT kinds.*, filter_order, step::INTEGER AS step, filter_order[step] AS letter,
        contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    sum(IF(gone OR fails, 0, n))::BIGINT AS kept,
    sum(IF(fails AND NOT gone, n, 0))::BIGINT AS removed,
    sum(IF(fails AND gone, n, 0))::BIGINT AS redundant,
    sum(IF(failed = letter, n, 0))::BIGINT AS unique_fails,
    sum(IF(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
    sum(IF(fails AND NOT gone, toxic, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM outcomes GROUP BY part, filter_order, step, letter
