-- uses: money_edges
SELECT src, src_name, dst, dst_name, count(*) AS n_transactions
FROM money_edges WHERE by_flow
GROUP BY ALL HAVING n_transactions >= 5
