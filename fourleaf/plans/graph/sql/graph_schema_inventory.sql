WITH items AS (
    SELECT 'node' AS kind, label AS pattern, to_json(n) AS record FROM graph_nodes n
    UNION ALL
    SELECT 'edge', concat_ws('>', coalesce(a.label, '?'), edge_type, coalesce(b.label, '?')), to_json(e)
    FROM graph_edges e LEFT JOIN graph_nodes a ON a.node_id = src LEFT JOIN graph_nodes b ON b.node_id = dst
)
SELECT kind, pattern, count(*) AS n,
    [name FOR name IN list_sort(list_distinct(flatten(list(DISTINCT json_keys(json_merge_patch('{}', record))))))
     IF name NOT IN ('node_id', 'label', 'edge_id', 'src', 'dst', 'edge_type')] AS properties
FROM items
GROUP BY kind, pattern
