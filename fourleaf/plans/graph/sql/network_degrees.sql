-- uses: network_arcs
SELECT network, node_id, label, name, count(*) FILTER (dst = node_id) AS in_degree,
    count(*) FILTER (src = node_id) AS out_degree, count(DISTINCT if(src = node_id, dst, src)) AS degree,
    sum(weight)::BIGINT AS weighted_degree
FROM (SELECT *, unnest([src, dst]) AS node_id FROM network_arcs) JOIN graph_nodes USING (node_id)
GROUP BY network, node_id, label, name
