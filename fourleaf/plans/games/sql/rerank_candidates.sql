-- uses: hybrid_search
WITH directions AS MATERIALIZED (
    SELECT token, weight, embedding::DOUBLE[64] AS vector FROM text_model
), wanted AS MATERIALIZED (
    SELECT request_id, token, count(*) AS repeats
    FROM (SELECT request_id, unnest(regexp_extract_all(lower(search_string), '[\p{L}\p{Nd}]+')) AS token
          FROM parse_search_requests)
    GROUP BY ALL
), offered AS MATERIALIZED (
    SELECT DISTINCT appid, unnest(regexp_extract_all(lower(document), '[\p{L}\p{Nd}]+')) AS token FROM game_index_upsert
), closest AS (
    SELECT request_id, appid, any_value(own.weight * repeats) AS weight,
        max(array_cosine_similarity(own.vector, other.vector)) AS cosine
    FROM hybrid_search JOIN wanted USING (request_id) JOIN offered USING (appid)
    JOIN directions own ON own.token = wanted.token JOIN directions other ON other.token = offered.token
    GROUP BY request_id, appid, wanted.token
), scored AS (
    SELECT request_id, appid, rank AS fused_rank, coalesce(sum(weight * cosine) / sum(weight), 0) AS score
    FROM hybrid_search LEFT JOIN closest USING (request_id, appid)
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, fused_rank)::INT AS rank,
    appid, score, fused_rank
FROM scored
