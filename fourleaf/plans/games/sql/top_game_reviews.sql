SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY weighted_vote_score DESC NULLS LAST, review_id)::INT AS rank,
    review_id, weighted_vote_score, left(review, 200) AS excerpt
FROM game_reviews
WHERE language = 'english'
QUALIFY rank <= 3 AND review <> ''
