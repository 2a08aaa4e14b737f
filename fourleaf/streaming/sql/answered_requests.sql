-- uses: recommend_games
SELECT request_id, rank, status, appid, score FROM recommend_games
