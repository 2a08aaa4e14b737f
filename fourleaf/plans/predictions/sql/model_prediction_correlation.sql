-- uses: oof_pairs
WITH models AS (SELECT DISTINCT model FROM oof_pairs), common AS (
    SELECT * FROM oof_pairs QUALIFY count(*) OVER (PARTITION BY cust_id) = (SELECT count(*) FROM models)
)
SELECT x.model AS model_a, z.model AS model_b, count(a.cust_id) AS n_customers,
    CASE WHEN min(a.p) < max(a.p) AND min(b.p) < max(b.p) THEN corr(a.p, b.p) END AS correlation
FROM models x JOIN models z ON true
LEFT JOIN common a ON a.model = x.model
LEFT JOIN common b ON b.model = z.model AND b.cust_id = a.cust_id
GROUP BY x.model, z.model
