-- uses: money_edges
SELECT row_number() OVER (ORDER BY count(*) DESC, src)::INT AS rank, src AS node_id, src_name AS name, count(*) AS n_outgoing
FROM money_edges WHERE by_broad
GROUP BY src, src_name
QUALIFY rank <= 10
