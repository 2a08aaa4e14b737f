-- uses: visit_network
SELECT node_id AS location_id, name, count(DISTINCT entity_id) AS unique_visitors, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM graph_nodes LEFT JOIN visit_network v ON v.location_id = node_id
WHERE label = 'Location' AND name IN (SELECT canonical FROM name_aliases WHERE label = 'Location')
GROUP BY node_id, name
