SELECT e.node_id AS entity_id, e.name AS entity_name, l.node_id AS location_id, l.name AS location_name,
    count(DISTINCT c.node_id) AS claims
FROM graph_nodes c
JOIN graph_edges who ON who.src = c.node_id AND who.edge_type IN ('ACTOR', 'TARGET')
JOIN graph_edges place ON place.src = c.node_id AND place.edge_type = 'AT_LOCATION'
JOIN graph_nodes e ON e.node_id = who.dst AND e.label = 'Entity'
JOIN graph_nodes l ON l.node_id = place.dst AND l.label = 'Location'
WHERE c.label = 'Claim'
GROUP BY ALL
