SELECT canonical, node_id, name, count(DISTINCT edge_id) AS n_edges
FROM name_aliases a
JOIN graph_nodes n ON n.label = a.label AND lower(name) IN (lower(canonical), lower(variant))
JOIN graph_edges ON edge_type = 'RELATED_TO' AND node_id IN (src, dst)
WHERE a.label = 'Entity'
GROUP BY ALL
