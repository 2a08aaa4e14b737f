-- uses: visit_network
WITH emptied AS (
    SELECT place.node_id FROM graph_nodes place
    WHERE place.label = 'Location' AND place.node_id NOT IN (SELECT location_id FROM visit_network)
        AND place.node_id <> (
            SELECT min(node_id) FROM name_aliases a JOIN graph_nodes n ON n.name = a.canonical AND n.label = a.label
            WHERE a.label = 'Location' AND a.variant = place.name)
), stored AS (
    SELECT edge_type FROM graph_edges
    ANTI JOIN visit_network ON edge_type = 'VISITED' AND src = entity_id AND dst = location_id
    WHERE src NOT IN (FROM emptied) AND dst NOT IN (FROM emptied)
    UNION ALL
    SELECT 'VISITED' FROM visit_network
)
SELECT edge_type, count(*) AS n_before, count(*) FILTER (edge_type <> 'VISITED') AS n_after, 0::BIGINT AS n_rewritten
FROM stored GROUP BY edge_type
