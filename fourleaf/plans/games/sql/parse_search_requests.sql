WITH trimmed AS (
    SELECT request_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS padding,
        regexp_replace(coalesce(query, ''), padding, '', 'g') AS raw_query,
        regexp_replace(rewrite_response, padding, '', 'g') AS t,
        try_cast(CASE WHEN t LIKE '```json%' THEN t[8:-4] WHEN t LIKE '```%' THEN t[4:-4] ELSE t END AS JSON) AS reply,
        if(json_type(reply, '$.search_string') = 'VARCHAR', json_extract_string(reply, '$.search_string'), raw_query) AS wanted
    FROM search_requests
)
SELECT request_id, raw_query,
    CASE WHEN raw_query = '' THEN 'empty'
         WHEN (contains(upper(t), 'NOT_RELEVANT') AND t[1] <> '{') OR wanted = 'NOT_RELEVANT' THEN 'off_topic'
         ELSE 'ok' END AS status,
    if(status = 'ok', wanted, NULL) AS search_string,
    coalesce(status = 'ok' AND json_extract(reply, '$.filters.is_free')::VARCHAR = 'true', false) AS free_only
FROM trimmed
