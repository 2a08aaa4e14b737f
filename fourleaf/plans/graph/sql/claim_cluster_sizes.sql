SELECT k.node_id, k.cluster_id, count(*) AS n_claims,
    coalesce([claim.action FOR claim IN
        list_sort(list(DISTINCT {'id': c.node_id, 'action': c.action}) FILTER (c.action IS NOT NULL))[:5]], []) AS examples
FROM graph_edges JOIN graph_nodes c ON c.node_id = src JOIN graph_nodes k ON k.node_id = dst
WHERE edge_type = 'IN_CLUSTER' AND c.label = 'Claim' AND k.label = 'Cluster'
GROUP BY k.node_id, k.cluster_id
