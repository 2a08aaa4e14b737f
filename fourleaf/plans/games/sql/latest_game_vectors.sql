SELECT appid, embedded_at, embedding
FROM game_vectors
WHERE len(embedding) = 64 AND list_count(embedding) = 64 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY embedded_at DESC, embedding DESC) = 1
