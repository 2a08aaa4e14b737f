-- uses: keyword_index, parse_search_requests
WITH mean AS (SELECT sum(tf) / count(DISTINCT appid) AS length FROM keyword_index), matched AS (
    SELECT request_id, appid, sum(idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * doc_length / mean.length))) AS total
    FROM (SELECT request_id, unnest(string_split(lower(search_string), ' ')) AS term FROM parse_search_requests)
    JOIN keyword_index USING (term), mean
    GROUP BY ALL
), scored AS (
    SELECT r.request_id, g.appid, coalesce(total, 0) AS score
    FROM parse_search_requests r JOIN game_catalog g ON r.status = 'ok' AND (NOT r.free_only OR g.price = 0)
    LEFT JOIN matched m ON m.request_id = r.request_id AND m.appid = g.appid
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, appid)::INT AS rank, appid, score
FROM scored
QUALIFY rank <= 30
