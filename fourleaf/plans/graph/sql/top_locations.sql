SELECT row_number() OVER (ORDER BY count(*) DESC, l.node_id)::INT AS rank, l.node_id, l.name, count(*) AS n_claims
FROM graph_edges JOIN graph_nodes c ON c.node_id = src JOIN graph_nodes l ON l.node_id = dst
WHERE edge_type = 'AT_LOCATION' AND c.label = 'Claim' AND l.label = 'Location'
GROUP BY l.node_id, l.name HAVING n_claims >= 5
QUALIFY rank <= 50
