-- uses: vector_search, keyword_search
WITH fused AS (
    SELECT request_id, appid, coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS fused_score,
        v.rank AS vector_rank, k.rank AS keyword_rank
    FROM vector_search v FULL JOIN keyword_search k USING (request_id, appid)
)
SELECT request_id, row_number() OVER (
        PARTITION BY request_id ORDER BY round(fused_score, 12) DESC, vector_rank NULLS LAST, keyword_rank)::INT AS rank,
    appid, fused_score, vector_rank, keyword_rank
FROM fused
QUALIFY rank <= 30
