-- uses: hybrid_search
WITH scored AS (
    SELECT request_id, appid, round(1 - (rank - 1) / count(*) OVER (PARTITION BY request_id), 4) AS score FROM hybrid_search
), kept AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC) AS place, score, game_catalog.*
    FROM scored JOIN game_catalog USING (appid) JOIN parse_search_requests USING (request_id)
    WHERE NOT contains(lower(raw_query), lower(name))
    QUALIFY place <= 5
)
SELECT request_id, coalesce(place, 0)::INT AS rank, status, appid, score, name, genres, tags[:8] AS tags, price,
    release_date, windows, mac, linux
FROM parse_search_requests LEFT JOIN kept USING (request_id)
