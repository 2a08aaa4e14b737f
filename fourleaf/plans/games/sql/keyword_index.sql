-- uses: game_catalog
WITH tokens AS (
    SELECT appid,
        unnest(string_split(lower(concat(name, ' ', short_description, ' ', array_to_string(genres, ' '))), ' ')) AS term
    FROM game_catalog
), terms AS (
    SELECT term, count(DISTINCT appid) AS doc_freq,
        ln(((SELECT count(*) FROM game_catalog) - doc_freq + 0.5) / (doc_freq + 0.5)) AS raw_idf
    FROM tokens GROUP BY term
), postings AS (
    SELECT term, appid, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY appid))::BIGINT AS doc_length
    FROM tokens GROUP BY term, appid
)
SELECT postings.*, doc_freq, if(raw_idf < 0, 0.25 * (SELECT avg(raw_idf) FROM terms), raw_idf) AS idf
FROM postings JOIN terms USING (term)
