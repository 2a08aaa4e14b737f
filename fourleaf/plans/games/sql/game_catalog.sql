WITH parsed AS (
    SELECT *, try_cast(tags_json AS JSON) AS tag_json,
        [coalesce(CASE WHEN json_type(cell) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(cell, '$[*]'))
                       THEN json_extract_string(cell, '$[*]') END, [])
         FOR cell IN [try_cast(text AS JSON) FOR text IN
             [developers_json, publishers_json, categories_json, genres_json, tags_json]]] AS lists,
        coalesce(json_type(tag_json) = 'OBJECT' AND list_has_all(['BIGINT', 'UBIGINT'], json_type(tag_json, '$.*')), false)
            AS voted,
        if(voted, json_keys(tag_json), []) AS tag_keys,
        list_filter(tag_keys, lambda tag, place: list_position(tag_keys, tag) = place) AS distinct_keys,
        json_extract(tag_json, '$.*') AS votes
    FROM games WHERE trim(name, ' ') <> ''
)
SELECT appid, name, coalesce(short_description, '') AS short_description, coalesce(about_the_game, '') AS about_the_game,
    coalesce(detailed_description, '') AS detailed_description, release_date, price, header_image,
    coalesce(windows, 0) <> 0 AS windows, coalesce(mac, 0) <> 0 AS mac, coalesce(linux, 0) <> 0 AS linux,
    coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
    lists[1] AS developers, lists[2] AS publishers, lists[3] AS categories, lists[4] AS genres,
    if(voted, distinct_keys, lists[5]) AS tags,
    [votes[-list_position(list_reverse(tag_keys), tag)]::BIGINT FOR tag IN distinct_keys] AS tag_votes
FROM parsed
