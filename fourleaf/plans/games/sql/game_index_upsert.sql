-- uses: game_catalog, latest_game_vectors
SELECT appid, name, price,
    concat('Name: ', name, chr(10), 'Genres: ', array_to_string(genres, ', '), chr(10),
        'Tags: ', if(len(tag_votes) > 0, array_to_string(tags, ', '), ''), chr(10),
        'Description: ', short_description) AS document,
    embedding, embedded_at
FROM game_catalog LEFT JOIN latest_game_vectors USING (appid)
