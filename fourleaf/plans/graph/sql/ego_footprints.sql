-- uses: visit_network
SELECT ego.node_id AS ego_id, ego.label AS ego_label, ego.name AS ego_name, other.node_id AS neighbor_id,
    other.name AS neighbor_name, weight,
    row_number() OVER (PARTITION BY ego.node_id ORDER BY weight DESC, other.node_id)::INT AS rank
FROM (SELECT unnest([entity_id, location_id]) AS here, unnest([location_id, entity_id]) AS there, weight FROM visit_network)
JOIN graph_nodes ego ON ego.node_id = here JOIN graph_nodes other ON other.node_id = there
WHERE EXISTS (SELECT 1 FROM name_aliases a WHERE a.label = ego.label AND a.canonical = ego.name)
