-- uses: game_index_upsert
WITH embedded AS MATERIALIZED (
    SELECT appid, embedding::DOUBLE[] AS vector FROM game_index_upsert WHERE embedding IS NOT NULL
), scored AS (
    SELECT own.appid, other.appid AS similar_appid, list_cosine_similarity(own.vector, other.vector) AS similarity
    FROM embedded own JOIN embedded other ON own.appid <> other.appid
)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY round(similarity, 9) DESC, similar_appid)::INT AS rank,
    similar_appid, similarity
FROM scored
QUALIFY rank <= 10
