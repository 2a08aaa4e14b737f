WITH wanted AS (
    SELECT 'Tag' AS label, unnest(['travel', 'flight', 'aviation', 'air', 'jet']) AS term
    UNION
    SELECT label, lower(canonical) FROM name_aliases WHERE label = 'Location'
)
SELECT node_id, label, name, list(term ORDER BY term) AS terms
FROM graph_nodes JOIN wanted USING (label)
WHERE contains(lower(name), term)
GROUP BY ALL
