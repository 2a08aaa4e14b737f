-- uses: recommend_games, top_game_reviews
WITH quotes AS (
    SELECT appid, string_agg('- ' || excerpt || '...', chr(10) ORDER BY rank) AS lines FROM top_game_reviews GROUP BY appid
), blocks AS (
    SELECT request_id, rank, g.name, concat_ws(chr(10),
        printf('Rank #%d (Relevance Score: %.2f)', rank, score),
        'Game: ' || g.name,
        concat('Price: ', if(g.price <> 0, '$' || g.price, 'Free/Unknown'), ' | Released: ', coalesce(g.release_date, 'Unknown')),
        concat('Top Tags: ', if(len(tag_votes) > 0, array_to_string(g.tags[:5], ', '), '')),
        printf('Reception: %d Positive vs %d Negative reviews', positive, negative),
        'Description: ' || short_description,
        'Player Reviews:',
        coalesce(lines, 'No English reviews available.')) AS block
    FROM recommend_games JOIN game_catalog g USING (appid) LEFT JOIN quotes USING (appid)
)
SELECT request_id, string_agg(block, chr(10) || chr(10) ORDER BY rank) AS context,
    string_agg(name, ', ' ORDER BY rank) FILTER (rank <= 3) AS fallback_names
FROM blocks
GROUP BY request_id
