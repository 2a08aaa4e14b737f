-- uses: recommend_games
SELECT request_id, status, free_only,
    (SELECT count(*) FROM vector_search s WHERE s.request_id = r.request_id) AS n_vector,
    (SELECT count(*) FROM keyword_search s WHERE s.request_id = r.request_id) AS n_keyword,
    (SELECT count(*) FROM hybrid_search s WHERE s.request_id = r.request_id) AS n_fused,
    (SELECT appid FROM hybrid_search s WHERE s.request_id = r.request_id AND rank = 1) AS top_appid,
    (SELECT count(*) FROM hybrid_search s JOIN game_catalog USING (appid)
     WHERE s.request_id = r.request_id AND contains(lower(raw_query), lower(name))) AS n_excluded,
    (SELECT count(appid) FROM recommend_games s WHERE s.request_id = r.request_id) AS n_returned
FROM parse_search_requests r
