-- uses: visited_edges
WITH moved AS (
    SELECT entity_id, entity_name, weight, coalesce((
        SELECT min(node_id) FROM name_aliases a JOIN graph_nodes n ON n.name = a.canonical AND n.label = a.label
        WHERE a.label = 'Location' AND a.variant = location_name), location_id) AS node_id
    FROM visited_edges
)
SELECT entity_id, entity_name, node_id AS location_id, name AS location_name, sum(weight)::BIGINT AS weight
FROM moved JOIN graph_nodes USING (node_id)
GROUP BY ALL
