-- uses: money_edges
SELECT edge_id, src, src_name, dst, dst_name, action, doc_id, count(*) OVER (PARTITION BY src, dst) AS pair_count
FROM money_edges WHERE by_detail
QUALIFY pair_count >= 5
