-- uses: game_index_upsert
SELECT appid, CASE WHEN name IS NULL THEN 'orphan' WHEN embedding IS NULL THEN 'pending' ELSE 'indexed' END AS status,
    coalesce(writes, 0) AS n_writes, left(document, 100) AS snippet, count(*) OVER (PARTITION BY status) AS n_in_status
FROM game_index_upsert FULL JOIN (SELECT appid, count(*) AS writes FROM game_vectors GROUP BY appid) USING (appid)
