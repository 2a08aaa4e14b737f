SELECT edge_id, src, a.name AS src_name, dst, b.name AS dst_name, e.action, e.doc_id, e.claim_id
FROM graph_edges e JOIN graph_nodes a ON a.node_id = src JOIN graph_nodes b ON b.node_id = dst
WHERE edge_type = 'RELATED_TO' AND a.label = 'Entity' AND b.label = 'Entity'
