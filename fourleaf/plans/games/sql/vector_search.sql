-- uses: game_index_upsert, parse_search_requests
WITH asked AS MATERIALIZED (
    SELECT request_id, free_only, query_vector::DOUBLE[] AS wanted
    FROM parse_search_requests JOIN search_requests USING (request_id)
    WHERE status = 'ok' AND len(query_vector) = 64 AND list_count(query_vector) = 64
        AND len(list_filter(query_vector, lambda x: x <> 0)) > 0
), scored AS (
    SELECT request_id, appid, list_cosine_similarity(wanted, embedding::DOUBLE[]) AS similarity
    FROM asked JOIN game_index_upsert ON embedding IS NOT NULL AND (NOT free_only OR price = 0)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, appid)::INT AS rank,
    appid, similarity
FROM scored
QUALIFY rank <= 30
